"""Removal of word passages that occur more than once in the corpus.

Level-wise doubling: windows of half the length are compared first, and only those that repeat are
extended to twice that length, until the asked length is reached or no window is left. At the first
length one window speaks for each longer one around it, the one with the least hash: equal passages
choose equal windows, so one in ten is enough.

Documents are dealt into blocks by their id. To learn which of its windows occur elsewhere, a block sends
the distinct hashes of its candidates, packed by hash range, and gets one bit back for each. A passage
that a third of all documents share is sent once by each block, never once by each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.batches import (blocks, documents, packed, text_bytes, unpacked, window_hashes, word_hashes,
                                words)

LONGEST = np.uint64(np.iinfo(np.uint64).max)
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ASK = "block long, level int, bucket int, hashes binary, twice binary"
ANSWER = "block long, level int, bucket int, repeated binary"


def lengths(min_words: int) -> list[int]:
    """The window lengths of all levels, each at most twice the one before, up to ``min_words``."""
    found = [min_words]
    while found[0] > 24:
        found.insert(0, (found[0] + 1) // 2)
    return found


def least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` consecutive values."""
    done = 1
    while 2 * done <= count:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (count - done)], values[count - done:]) if count > done else values


class Block:
    """The documents of one block in a fixed order, with all their words in one row."""

    def __init__(self, table: pa.Table):
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])
        self.table = table.take(order)
        self.words = [words(t) for t in self.table.column("text").cast(pa.binary()).to_pylist()]
        self.ends = np.cumsum([0, *map(len, self.words)])

    def candidates(self, levels: list[int], depth: int, answers: dict[int, dict[int, bytes]], bits: int):
        """(hashes, windows): hashes of all windows of level ``depth``, and which of them are candidates, by the answers
        to the levels before; past the last level, (None, windows): the windows of full length that repeat."""
        hashes = word_hashes([w for own in self.words for w in own])
        room = np.repeat(self.ends[1:], np.diff(self.ends)) - np.arange(self.ends[-1])  # words left in the document
        before, repeated = None, None
        for level, length in enumerate(levels):
            own = window_hashes(hashes, length)
            whole = room[:len(own)] >= length
            if level == 0 and len(levels) > 1:  # the least window in each of the next length
                span = levels[1] - length + 1
                chosen = np.zeros(len(own), bool)
                if len(own) >= span:
                    low = np.where(room[:len(own) - span + 1] >= levels[1], least(own, span), 0)
                    padded = np.concatenate([np.zeros(span - 1, np.uint64), low, np.zeros(span - 1, np.uint64)])
                    chosen = whole & (~least(~padded, span) == own)
            elif level == 0:
                chosen = whole
            elif level == 1:  # its least window repeats
                span = length - levels[0] + 1
                found = least(np.where(repeated, before, LONGEST), span) if len(own) else own
                chosen = whole & (found == (least(before, span) if len(own) else own))
            else:  # both windows that make it up repeat
                chosen = whole & repeated[:len(own)] & repeated[length - levels[level - 1]:][:len(own)]
            if level == depth:
                return own, chosen
            asked, twice = np.unique(own[chosen], return_counts=True)
            told = np.zeros(len(asked), bool)
            for bucket, start, end in parts(asked, bits):
                told[start:end] = np.unpackbits(np.frombuffer(answers[level][bucket], np.uint8), count=end - start)
            told |= twice > 1
            before, repeated = own, chosen.copy()
            if len(asked):
                repeated[chosen] = told[np.searchsorted(asked, own[chosen])]
        return None, repeated


def parts(hashes: np.ndarray, bits: int):
    """(bucket, start, end) of sorted hashes by their leading bits."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(hashes)]
    return [(int(buckets[a]), a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def answered(table: pa.Table | None) -> dict[int, dict[int, bytes]]:
    found: dict[int, dict[int, bytes]] = {}
    for row in table.to_pylist() if table is not None else ():
        found.setdefault(row["level"], {})[row["bucket"]] = row["repeated"]
    return found


def find_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """``docs`` with the words that belong to repeated passages found and cut out.

    A passage is any ``min_words`` consecutive words of one document; it repeats if the same words also start
    anywhere else, in the same document or another. Returns doc_id, ``rest`` if ``docs`` has it, ``n_words``,
    ``removed`` (spans of word positions, in order, end excluded) and ``text`` (the words left, joined by one space,
    or the text as it was if nothing is removed).
    Repeated rows are documents of their own. A null text has no words; documents shorter than a passage keep all.
    """
    size = text_bytes(docs)
    levels, count = lengths(min_words), blocks(size)
    bits = max(6, (size >> 25).bit_length())  # hash ranges: 64 at least, then one for each 32 MB of text
    columns = [c for c in ("doc_id", "text", "rest") if c in docs.columns]
    dealt = docs.select(*columns, F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).alias("block"))
    kept = [c for c in columns if c != "text"]

    def asking(depth):
        def ask(key, table, told):
            own, chosen = Block(table).candidates(levels, depth, answered(told), bits)
            hashes, copies = np.unique(own[chosen], return_counts=True)
            found = parts(hashes, bits)
            return pa.table([
                pa.array([key[0].as_py()] * len(found), pa.int64()), pa.array([depth] * len(found), pa.int32()),
                pa.array([bucket for bucket, _, _ in found], pa.int32()),
                pa.array([hashes[a:b].tobytes() for _, a, b in found], pa.binary()),
                pa.array([np.packbits(copies[a:b] > 1).tobytes() for _, a, b in found], pa.binary())],
                ["block", "level", "bucket", "hashes", "twice"])

        return ask if depth else lambda key, table: ask(key, table, None)

    def answer(table):
        hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)).astype(bool)
                 for x, h in zip(table.column("twice").to_pylist(), hashes)]
        every = np.sort(np.concatenate([*hashes, *(h[t] for h, t in zip(hashes, twice))]))
        more = np.unique(every[1:][every[1:] == every[:-1]])
        told = []
        for own in hashes:
            at = np.searchsorted(more, own)
            at[at == len(more)] = 0
            told.append(np.packbits(more[at] == own if len(more) else np.zeros(len(own), bool)).tobytes())
        return table.select(["block", "level", "bucket"]).append_column("repeated", pa.array(told, pa.binary()))

    def cut(key, table, told):
        block = Block(table)
        _, repeated = block.candidates(levels, len(levels), answered(told), bits)
        edges = np.zeros(block.ends[-1] + 1, np.int64)
        starts = np.flatnonzero(repeated)
        edges[starts] += 1
        edges[starts + min_words] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        spans, left = [], []
        for own, start, end in zip(block.words, block.ends, block.ends[1:]):
            turns = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
            stays = zip([0, *turns[1::2]], [*turns[::2], len(own)])
            left.append(b" ".join(w for a, b in stays for w in own[a:b]) if turns else None)
        text = pc.coalesce(pa.chunked_array([pa.array(left, pa.binary()).cast(pa.string())]), block.table.column("text"))
        return pa.table([*(block.table.column(c) for c in kept), pa.array(np.diff(block.ends), pa.int64()),
                         pa.array(spans, output.field("removed").type), text], schema=output)

    answers = None
    for depth in range(len(levels)):
        group = dealt.groupBy("block")
        asked = (group.cogroup(answers.groupBy("block")) if depth else group).applyInArrow(asking(depth), ASK)
        told = asked.groupBy("level", "bucket").applyInArrow(answer, ANSWER)
        answers = answers.union(told) if depth else told
    schema = T.StructType([*(dealt.schema[c] for c in kept), T.StructField("n_words", T.LongType()),
                           T.StructField("removed", SPANS), T.StructField("text", T.StringType())])
    output = to_arrow_schema(schema)
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """``docs`` without repeated passages, in the same columns. Texts without one stay as they are; documents
    that hold nothing but repeated passages go."""
    found = find_repeats(packed(docs), min_words)
    cut = F.aggregate("removed", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    return unpacked(found.where((cut == 0) | (cut < F.col("n_words"))), docs.columns)


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 35 words that repeat from every document: words before, words removed, digest of those left."""
    found = find_repeats(documents(spark, root))
    left = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", cut.alias("n_removed"), F.sha2(left, 256).alias("kept_sha256"))
