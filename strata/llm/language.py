"""Language of a text, by compression.

For each language, a sample of its texts becomes a zstandard raw-content dictionary. A text is compressed with
each dictionary, in chunks small enough for the dictionary to matter, and the language that gives the fewest
bytes wins. Where the runner-up is close, the answer is marked as not reliable.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import documents, slices

LETTER = regex.compile(r"\p{L}")
CHUNK = 2048  # characters compressed at once
SAMPLE_DOCS = 800  # documents sampled for a language, on average at most
SAMPLE_CHARS = 500  # characters taken from each of them, from any place in the text
DICTIONARY_BYTES = 200_000
NARROW = 0.01  # a lead of less than this share of the bytes isn't reliable


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A dictionary for each language from (text, lang) rows, fitted on a sample of about ``sample_docs`` rows a
    language, chosen by a hash of the text. Equal texts count once, a hash says which piece of a text is taken, and pieces
    fill the dictionary in the order of a hash. Rows without text or language are left out."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))))
    part = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1)).cast("int") + 1
    pieces = part.select("lang", F.xxhash64("text").alias("order"), F.lower(F.substr("text", start, F.lit(SAMPLE_CHARS))).alias("piece"))
    texts: dict[str, list[str]] = {}
    for row in pieces.distinct().orderBy("lang", "order", "piece").collect():
        texts.setdefault(row.lang, []).append(row.piece)
    common = sorted(texts, key=lambda lang: (-counts[lang], lang))  # of equal sizes the more common language wins
    return {lang: "\n".join(texts[lang]).encode()[-DICTIONARY_BYTES:] for lang in common}


class Compressors:
    """One compressor for each language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.languages = list(dictionaries)
        self.compress = []
        for content in dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            self.compress.append(zstandard.ZstdCompressor(
                dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False).compress)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, reliable); ``und`` for a text without a letter."""
        if not self.languages or not text or not LETTER.search(text):
            return "und", 0.0, False
        text = text.lower()
        chunks = [text[i:i + CHUNK].encode() for i in range(0, len(text), CHUNK)]
        sizes = np.array([sum(len(compress(chunk)) for chunk in chunks) for compress in self.compress])
        best = int(sizes.argmin())
        lead = (sizes - sizes[best]) / sizes[best]
        score = 1 / sum(math.exp(-min(50.0, 50 * x)) for x in lead)
        return self.languages[best], score, bool(np.delete(lead, best).min(initial=1) >= NARROW)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score, reliable) of every row, from its whole text alone.

    ``score`` is the language's share, from 0 to 1, in a comparison of all sizes. A null text, or one without a
    letter, is ``und`` with score 0; so is every text if no language is known. Of equal sizes the language first in ``dictionaries`` wins.
    """
    known = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches):
        compressors = Compressors(known.value)
        for batch in slices(batches):
            found = [compressors.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "reliable"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def held_out() -> Column:
    """A fifth of all documents, by their id, from which nothing is learned."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = documents(spark, root)
    found = identify(docs, learn(docs.where(~held_out()).select("text", "lang")))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
