"""Token-id files: documents as ids in the order of their doc_id, packed by a range coder.

A file holds blocks of whole documents. Each block is coded on its own (see ``rangecoder``), starts its model anew and
carries a checksum, so a damaged or lost block costs only its own documents. Blocks are rows of a Parquet table:
Spark commits all files of a job or none, and reads them from any store, as many at once as there are blocks.

Table: ``part`` and ``block`` (the file and the block's place in it, in the order of doc_id), ``before`` (ids in the
file's earlier blocks), ``n_ids``, ``doc_ids``, ``lengths`` (ids of each document) and ``codes``.
"""

from __future__ import annotations

import os
import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.llm.batches import documents, slices
from strata.llm.bpe import byte_characters
from strata.llm.rangecoder import decode, encode
from strata.session import scratch_root

BLOCK_IDS = 1 << 22
END = 1  # the id that ends each document
REMEMBERED = 1_000_000  # words and pieces of words kept by a Python worker from one slice of text to the next


#: The pieces into which the vocabulary's definition splits a text: letters L, numbers N and white space S.
SPLIT = r"'(?:s|t|re|ve|m|ll|d)|[{L}]+|[{N}]|[^{S}{L}{N}]+"
#: Texts of Latin characters, which normalizing leaves alone but for white space and lower case.
PLAIN = re.compile("[\t-\r -~\u00a1-\u012f\u0131-\u017f]+")
PIECES = re.compile(SPLIT.format(**{kind: "".join(re.escape(c) for c in map(chr, range(0x180)) if regex.match(name, c))
                                    for kind, name in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s"))}))


def plain(text: str) -> bool:
    """Whether a text has Latin characters only, and no ``<|``, which starts a special token."""
    return "<|" not in text and PLAIN.fullmatch(text) is not None


class Pieces(dict):
    """The ids of a piece of a plain word in lower case, as little-endian 32-bit integers, merged by the library's model."""

    def __init__(self, library):
        super().__init__()
        self.model = library.model
        self.characters = dict(enumerate(byte_characters()))
        self.written = [i.to_bytes(4, "little") for i in range(library.get_vocab_size())]

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
        written = self.written
        self[piece] = ids = b"".join([written[token.id] for token in self.model.tokenize(letters)])
        return ids


class PlainWords(dict):
    """The ids of a word of a plain text in lower case. Most words are one piece, or one with a mark after it."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        pieces = self.pieces
        if word.isalpha():
            ids = pieces[word]
        elif word[:-1].isalpha() and not word[-1].isspace():
            ids = pieces[word[:-1]] + pieces[word[-1]]
        else:
            ids = b"".join(map(pieces.__getitem__, PIECES.findall(word)))
        self[word] = ids
        return ids


class Words(dict):
    """The ids of a word, as little-endian 32-bit integers, by the tokenizers library.

    The vocabulary drops white space, so a text's ids are those of its words one after the other, and each
    different word is encoded once. Plain texts are put in lower case and split here, and the library merges each
    different piece once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.plain = PlainWords(Pieces(self.library))
        self.known = self, self.plain, self.plain.pieces

    def __missing__(self, word: str) -> bytes:
        if plain(word):
            ids = self.plain[word.lower()]
        else:
            ids = np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if plain(text):
            return b"".join(map(self.plain.__getitem__, text.lower().replace("\n", " ").split(" ")))
        return b"".join(map(self.__getitem__, text.split(" ")))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if sum(map(len, self.known)) > REMEMBERED:
            for known in self.known:
                known.clear()
        end = np.array([END], "<u4").tobytes()
        return [self.ids(text) + end if text else end for text in texts]


@lru_cache(maxsize=1)
def words(path: str) -> Words:
    return Words(path)


def write_ids(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every document to a new table at ``path``, each document ended by id 1.

    ``tokenizer`` is a file of the tokenizers library whose vocabulary drops white space, found at the same path on
    every executor; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``. A null text has no ids but the
    end. Repeated rows are documents of their own; rows under one doc_id stand in the order of their texts. Without
    documents the table has no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches):
        part, block, before = TaskContext.get().partitionId(), 0, 0
        names, found, count = [], [], 0
        size = words(tokenizer).library.get_vocab_size()

        def packed():
            ids = np.frombuffer(b"".join(found), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "before": before, "n_ids": len(ids), "doc_ids": names,
                "lengths": [len(x) // 4 for x in found], "codes": encode(ids, size)}], schema)

        for batch in slices(batches):
            for name, ids in zip(batch.column("doc_id").to_pylist(), words(tokenizer).encode(batch.column("text").to_pylist())):
                names.append(name)
                found.append(ids)
                count += len(ids) // 4
                if count >= BLOCK_IDS:
                    yield packed()
                    block, before, names, found, count = block + 1, before + count, [], [], 0
        if names:
            yield packed()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary())])
    order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    order.mapInArrow(run, "part int, block int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
                          "codes binary").write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files at ``path``: its ids, its end included, as little-endian
    unsigned 32-bit integers, and how many ids all documents before it have."""
    blocks = spark.read.parquet(path)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each file
    files = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode(row["codes"]).tobytes(), np.cumsum([0, *row["lengths"]])
                for a in range(0, len(row["doc_ids"]), 2000):
                    own = ends[a:a + 2001].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][a:a + 2000], pa.int64()), pa.array([row["start"] + x for x in own[:-1]], pa.int64()),
                        pa.array([ids[4 * x:4 * y] for x, y in zip(own, own[1:])], pa.binary())], ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(files), "part").select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "lengths", "codes")
            .mapInArrow(run, "doc_id long, start long, ids binary"))


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files, read them back, and digest each document's ids."""
    path = f"{scratch_root(spark)}/strata-llm/token-ids-{uuid.uuid4().hex}"
    write_ids(documents(spark, root), path)
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
