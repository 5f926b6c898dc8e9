"""Removal of byte strings that have occurred before in the corpus, by refining the buckets of a suffix array.

Suffixes that agree in their first bytes share a bucket, known by an identifier. A bucket is refined by the identifiers found
further on: two strings of 32 bytes agree if the buckets of their first and last 16 bytes do. Refined identifiers take the
place of the old ones and serve the next refinement, up to the asked length. An identifier is computed from those that it is
made of, so all tasks give equal strings the same one without asking each other, and what is sorted and compared are
identifiers, never text.

Not every suffix has to be followed. Each string of the asked length is spoken for by one q-gram in it, the one whose bucket
has the least identifier: equal strings choose equal q-grams. Neighbouring strings mostly choose the same one, and such a run of
strings is compared as a whole first. Only runs whose q-gram also occurs in other surroundings are refined string by string.

Documents are dealt into blocks by their id. To learn which of its strings occur earlier, a block sends distinct identifiers,
each with the first place in the block, packed by range, and gets one bit back for each. A string that a third of all
documents share is sent once by each block, never once by each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import blocks, documents, from_planes, planes, text_bytes
from strata.llm.repeats import answered, least, parts

GRAM = 32  # bytes in an initial bucket
PLACES = 16  # bits for a position within a segment; short segments stay in the processor's cache
RUNS, GRAMS, STRINGS = range(3)  # kinds of questions
ASK = "block long, level int, bucket int, hashes binary, notes binary, many binary"
ANSWER = "block long, level int, bucket int, repeated binary"
ONE, TWO, THREE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)


def pointers(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets that hold the members of bucket ``first`` that have ``later`` at a certain offset."""
    with np.errstate(over="ignore"):
        out = first * ONE + later
        out ^= out >> HALF
        out *= TWO
        out ^= out >> HALF
    return out


def buckets(data: np.ndarray) -> np.ndarray:
    """Identifiers of the q-gram at each position of ``data``, for all that are complete."""
    found = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))  # the first eight bytes are their own bucket
    found = pointers(found, found >> HALF)
    size = 8
    while size < GRAM:
        found = pointers(found[:-size], found[size:]) if len(found) > size else found[:0]
        size *= 2
    return found


class Block:
    """The documents of one block in order, their bytes in one row, and the runs of strings in it."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.table = table.take(pc.sort_indices(table, [("place", "ascending"), ("text", "ascending")])).combine_chunks()
        texts = [t or b"" for t in self.table.column("text").cast(pa.binary()).to_pylist()]
        self.ends = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.places = self.table.column("place").to_numpy()
        found = [self.segment(start) for start in range(0, max(1, len(self.data) - length + 1), (1 << PLACES) - length + 1)]
        self.first, self.last, self.gram = (np.concatenate(x) for x in zip(*found))
        self.run = pointers(pointers(self.string(self.first), self.string(self.last)), (self.last - self.first).astype(np.uint64))

    def segment(self, start: int):
        """(first, last, gram) of the runs of strings that begin in one segment: first and last position, and their q-gram."""
        data = self.data[start:start + (1 << PLACES)]
        grams, span = buckets(data), self.length - GRAM + 1
        if len(grams) < span:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        low = np.uint64((1 << PLACES) - 1)
        chosen = least(grams & ~low | np.arange(len(grams), dtype=np.uint64), span) & low  # the first one among equals
        whole = np.zeros(len(chosen) + 1, np.int32)  # strings that end within their document
        starts, ends = (np.clip(x - start, 0, len(chosen)) for x in (self.ends[:-1], self.ends[1:] - self.length + 1))
        np.add.at(whole, starts[ends > starts], 1)
        np.add.at(whole, ends[ends > starts], -1)
        own = np.flatnonzero(np.cumsum(whole)[:-1])
        cuts = np.flatnonzero((np.diff(own, prepend=-2) > 1) | np.diff(chosen[own], prepend=low).astype(bool))
        return own[cuts] + start, own[np.append(cuts[1:], len(own))[:len(cuts)] - 1] + start, grams[chosen[own[cuts]]]

    def string(self, at: np.ndarray) -> np.ndarray:
        """Identifiers of the strings of full length that begin at positions ``at``."""
        offsets = [*range(0, self.length - 8, 8), self.length - 8]
        eight = np.ndarray((max(0, len(self.data) - 7),), "<u8", self.data, strides=(1,))
        found = np.full(len(at), THREE)
        for offset in offsets:
            found = pointers(found, eight[at + offset])
        return found

    def place(self, at: np.ndarray) -> np.ndarray:
        """Places of the documents that hold positions ``at``."""
        return self.places[np.searchsorted(self.ends, at, "right") - 1]

    def earlier(self, told: dict, bits: int):
        """(seen, open): runs that occur earlier as a whole, and those whose strings must be compared one by one."""
        distinct, first, which = np.unique(self.run, return_index=True, return_inverse=True)
        seen = unpacked_bits(distinct, told.get(RUNS, {}), bits)[which] | (first[which] < np.arange(len(which)))
        grams, which = np.unique(self.gram, return_inverse=True)
        return seen, ~seen & unpacked_bits(grams, told.get(GRAMS, {}), bits)[which]

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Positions of all strings in the ``chosen`` runs."""
        first, count = self.first[chosen], self.last[chosen] - self.first[chosen] + 1
        return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def unpacked_bits(asked: np.ndarray, told: dict[int, bytes], bits: int) -> np.ndarray:
    """The answers for sorted distinct identifiers, from one row of bits for each range."""
    found = np.zeros(len(asked), bool)
    for bucket, start, end in parts(asked, bits):
        found[start:end] = np.unpackbits(np.frombuffer(told[bucket], np.uint8), count=end - start)
    return found


def questions(block: int, level: int, hashes: np.ndarray, notes: np.ndarray, bits: int, many: np.ndarray | None = None):
    """One row for each range of the sorted distinct ``hashes``, with the notes that go with them."""
    for bucket, a, b in parts(hashes, bits):
        yield {"block": block, "level": level, "bucket": bucket, "hashes": hashes[a:b].tobytes(), "notes": planes(notes[a:b]),
               "many": None if many is None else np.packbits(many[a:b]).tobytes()}


def answer(table: pa.Table) -> pa.Table:
    """One bit for each identifier: of a run or string, whether another block has it at an earlier place; of a q-gram, whether
    it occurs in different runs."""
    hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    notes = [from_planes(x) for x in table.column("notes").to_pylist()]
    every, note = np.concatenate(hashes), np.concatenate(notes)
    order = np.argsort(every, kind="stable")
    starts = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
    low = np.minimum.reduceat(note[order], starts)
    if table.column("level")[0].as_py() == GRAMS:
        many = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)).astype(bool)
                               for x, h in zip(table.column("many").to_pylist(), hashes)])
        split = (low < np.maximum.reduceat(note[order], starts)) | np.logical_or.reduceat(many[order], starts)
        bits = np.repeat(split, np.diff(np.append(starts, len(every))))
    else:
        bits = np.repeat(low, np.diff(np.append(starts, len(every)))) < note[order]
    found = np.empty(len(every), bool)
    found[order] = bits
    told = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(h) for h in hashes])[:-1])]
    return table.select(["block", "level", "bucket"]).append_column("repeated", pa.array(told, pa.binary()))


def find_copies(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of every row: its bytes without those that copy earlier ones.

    A byte goes if a string of ``min_bytes`` (40 at least) bytes that covers it also starts earlier: in a document with a smaller
    doc_id, or further ahead in the same one. Strings never cross documents, may overlap, and are judged on the texts as given.
    ``removed`` has spans of byte positions, in order, end excluded; ``kept`` the bytes left, which may cut a character in two.
    Ids are whole numbers. Rows with one id are ordered by their text; rows without id come last. A null text is empty.
    """
    if min_bytes < GRAM + 8:
        raise ValueError(f"min_bytes must be {GRAM + 8} or more")
    size = text_bytes(docs)
    count, bits = blocks(size), max(6, (size >> 25).bit_length())  # ranges: 64 at least, then one for each 32 MB of text
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("place"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(count)))
    asked_schema = pa.schema([("block", pa.int64()), ("level", pa.int32()), ("bucket", pa.int32()), ("hashes", pa.binary()),
                              ("notes", pa.binary()), ("many", pa.binary())])

    def ask_runs(key, table):
        own, block = Block(table, min_bytes), key[0].as_py()
        runs, first = np.unique(own.run, return_index=True)
        order = np.lexsort([own.run, own.gram])
        grams, starts = np.unique(own.gram[order], return_index=True)
        notes = own.run[order].view(np.int64)
        low, high = (f.reduceat(notes, starts) if len(starts) else notes for f in (np.minimum, np.maximum))
        return pa.Table.from_pylist([*questions(block, RUNS, runs, own.place(own.first[first]), bits),
                                     *questions(block, GRAMS, grams, low, bits, low < high)], asked_schema)

    def ask_strings(key, table, told):
        own = Block(table, min_bytes)
        at = own.strings(own.earlier(answered(told), bits)[1])
        strings, first = np.unique(own.string(at), return_index=True)
        return pa.Table.from_pylist([*questions(key[0].as_py(), STRINGS, strings, own.place(at[first]), bits)], asked_schema)

    def cut(key, table, told):
        own, told = Block(table, min_bytes), answered(told)
        seen, unsure = own.earlier(told, bits)
        at = own.strings(unsure)
        strings, first, which = np.unique(own.string(at), return_index=True, return_inverse=True)
        again = at[unpacked_bits(strings, told.get(STRINGS, {}), bits)[which] | (first[which] < np.arange(len(which)))]
        edges = np.zeros(len(own.data) + 1, np.int32)
        np.add.at(edges, np.concatenate([own.first[seen], again]), 1)
        np.add.at(edges, np.concatenate([own.last[seen], again]) + min_bytes, -1)
        gone = np.cumsum(edges)[:-1] > 0
        spans, kept = [], []
        for start, end in zip(own.ends.tolist(), own.ends[1:].tolist()):
            turns = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
            kept.append((own.data[start:end][~gone[start:end]] if turns else own.data[start:end]).tobytes())
        return pa.table([own.table.column("doc_id"), pa.array(np.diff(own.ends), pa.int64()), pa.array(spans, spans_type),
                         pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    group = dealt.groupBy("block")
    answers = group.applyInArrow(ask_runs, ASK).groupBy("level", "bucket").applyInArrow(answer, ANSWER)
    more = group.cogroup(answers.groupBy("block")).applyInArrow(ask_strings, ASK)
    answers = answers.union(more.groupBy("level", "bucket").applyInArrow(answer, ANSWER))
    return group.cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def run_copied_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Cut strings of 100 bytes that have occurred before from every document: bytes, bytes and runs removed, digest of the rest."""
    found = find_copies(documents(spark, root))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
