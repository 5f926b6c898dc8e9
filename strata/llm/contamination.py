"""Benchmark passages in training documents, found through an FM-index of each shard of documents.

Words are runs of letters and digits, A-Z in lower case. Any 13 consecutive words of a benchmark item are a
phrase, and so is the whole of a shorter item. A shard's index holds those stretches of its documents in which
every word is one of a phrase and which are long enough for one; no phrase can lie anywhere else. Phrases are
searched backwards, occurrences located by sampled suffix positions, and their spans merged.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import documents, numbered, packed, slices, text_bytes, unpacked
from strata.llm.fmindex import Index
from strata.sources.tables import read_table

PHRASE = 13
ITEMS_AT_ONCE = 4 << 20  # bytes of benchmark text that are broadcast together: about 200 MB in the driver and in a worker
SHARD_BYTES = 8 << 20
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


class Phrases:
    """Codes of the words of a benchmark, and its distinct phrases by length with the items that hold them, in arrays."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.codes: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        found: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, (_, text) in enumerate(items):
            own = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in plain_words(text.encode() if text else None)], np.int32)
            if len(own):
                found.setdefault(min(PHRASE, len(own)), []).append((own, item))
        self.by_length = {}
        for length, parts in found.items():
            phrases = np.concatenate([np.lib.stride_tricks.sliding_window_view(own, length) for own, _ in parts])
            holders = np.repeat([item for _, item in parts], [len(own) - length + 1 for own, _ in parts]).astype(np.int32)
            order = np.lexsort([holders, *phrases.T])
            phrases, holders = phrases[order], holders[order]
            starts = np.flatnonzero(np.concatenate([[True], (phrases[1:] != phrases[:-1]).any(1)]))
            self.by_length[length] = phrases[starts], np.append(starts, len(holders)), holders

    def find(self, texts: list[bytes | None]):
        """(words, spans, items) of each text: how many words, merged spans of words in phrases, names of items found."""
        codes = self.codes
        found = [np.fromiter(map(codes.get, own := plain_words(t), repeat(0)), np.int64, len(own)) for t in texts]
        counts = list(map(len, found))
        spans, items = [[] for _ in texts], [set() for _ in texts]
        if not self.by_length or not any(counts):
            return counts, spans, items
        every = np.concatenate([x for own in found for x in (own, [0])]).astype(np.int64)
        ends = np.cumsum(np.array(counts) + 1)
        edges = np.flatnonzero(np.diff(every > 0, prepend=False, append=False)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= min(self.by_length)]
        if not len(edges):
            return counts, spans, items
        sizes = edges[:, 1] - edges[:, 0] + 1  # with the 0 after it
        places = np.repeat(edges[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        index = Index(every[places])
        cover = np.zeros(len(every) + 1, np.int64)
        for length, (phrases, cuts, holders) in self.by_length.items():
            phrase, at = index.search(phrases)
            at = places[at]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            docs = np.searchsorted(ends, at, side="right")
            for doc, p in np.unique(np.stack([docs, phrase], 1), axis=0).tolist():
                items[doc].update(self.names[k] for k in holders[cuts[p]:cuts[p + 1]].tolist())
        turns = np.flatnonzero(np.diff(np.cumsum(cover)[:-1] > 0, prepend=False, append=False)).reshape(-1, 2)
        for doc, (start, end) in zip(np.searchsorted(ends, turns[:, 0], side="right").tolist(), turns.tolist()):
            first = int(ends[doc]) - counts[doc] - 1
            spans[doc].append({"start": start - first, "end": end - first})
        return counts, spans, items


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, with ``rest`` and ``text`` for packed documents, ``n_words``, ``spans`` of words in benchmark phrases (end
    excluded, in order, merged) and ``items``, the sorted ids, as text, of the benchmark items found.

    A null text has no words; a null item_id is not named in ``items``. ``benchmark`` has item_id and text. It is
    searched in parts of a fixed size, each by a pass over the documents. Every row gives one row, whatever its id.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    turns = 1 + text_bytes(items) // ITEMS_AT_ONCE
    context = docs.sparkSession.sparkContext
    kept = ["doc_id", "rest", "text"] if "rest" in docs.columns else ["doc_id"]

    def search(docs, part, kept):
        phrases = context.broadcast(Phrases([tuple(row) for row in part.collect()]))

        def run(batches):
            for batch in slices(batches, limit=SHARD_BYTES):
                counts, spans, names = phrases.value.find(batch.column("text").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c) for c in kept), pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(n for n in own if n is not None) for own in names], pa.list_(pa.string()))],
                    [*kept, "n_words", "spans", "items"])

        return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, ", ".join(
            f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
            + ", n_words long, spans array<struct<start:int,end:int>>, items array<string>")

    if turns == 1:
        return search(docs, items, kept)
    rows = numbered(docs.select(*dict.fromkeys([*kept, "text"])))
    found = [search(rows, items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn), ["row"]) for turn in range(turns)]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))))).otherwise(F.concat(done, F.array(span))))
    every = every.groupBy("row").agg(
        F.first("n_words").alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.select("row", *kept).join(every, "row").drop("row")


def hit_words():
    """Words in benchmark phrases."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated():
    """A twentieth of the words, or more, belong to benchmark phrases."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all others stay as they are."""
    return unpacked(find_passages(packed(docs), benchmark).where(~is_contaminated()), docs.columns)


def run_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, items found and the verdict."""
    found = find_passages(documents(spark, root).select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
