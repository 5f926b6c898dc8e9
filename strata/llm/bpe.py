"""Byte-pair encoding and decoding of documents with a published byte-level vocabulary.

A text is split into pieces (words with their leading space, numbers, punctuation, white space) and
the adjacent tokens of each piece are merged in the order of the vocabulary's merge ranks. A segment
tree over the ranks of adjacent pairs keeps the next merge at its root: the lowest rank, and the
leftmost pair among equals. A merge changes three pairs, each a point update in logarithmic time, so a
piece of a million letters is as safe as a word. Merged pieces are remembered, since words recur.

A null text has no tokens and decodes to the empty text. Special tokens written out in a text become
their own ids, as the vocabulary's reference library does.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import documents, slices

SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
PIECES = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=r"\s"))
EARLY = range(0x558)  # characters whose class is the same in every version of Unicode
EARLY_PIECES = re.compile(SPLIT.format(**{
    kind: "".join(re.escape(c) for c in map(chr, EARLY) if regex.match(name, c))
    for kind, name in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s"))}))  # the same split, twice as fast
LATER = re.compile(f"[^{chr(0)}-{chr(EARLY[-1])}]")
REMEMBERED = 500_000  # pieces kept by a Python worker from one slice of text to the next
MERGED_AT_ONCE = 1 << 20  # bytes of pieces whose trees are in memory together
LONG = 128  # bytes from which a piece is merged on its own
NONE = np.iinfo(np.int64).max  # no merge


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Ranks:
    """Merge ranks and merged ids of pairs of ids, looked up for whole arrays at once."""

    def __init__(self, pairs: list[tuple[int, int]], made: list[int]):
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        self.keys, self.order = np.unique(keys, return_index=True)  # the first rank of a repeated pair
        self.made = np.array(made, np.int64)
        self.one = dict(zip(self.keys.tolist(), self.order.tolist()))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where the two do not merge."""
        if not len(self.keys):
            return np.full(left.shape, NONE)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)


def merge_long(ids: list[int], ranks: Ranks) -> list[int]:
    """Merge the adjacent ids of one piece of any length, by the same tree as ``merge``."""
    n, none, one = len(ids), int(NONE), ranks.one
    size = 1 << (n - 2).bit_length()
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = one.get(ids[i] << 32 | ids[i + 1])
        if rank is not None:
            tree[size + i] = rank * n + i
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))

    def put(i: int, j: int) -> None:
        """Token j now follows token i; the end follows where j is n."""
        if 0 <= i < n - 1:
            rank = one.get(ids[i] << 32 | ids[j]) if j < n else None
            node = size + i
            tree[node] = value = none if rank is None else rank * n + i
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

    while tree[1] != none:
        rank, i = divmod(tree[1], n)
        j = after[i]
        k = after[i] = after[j]
        ids[i] = int(ranks.made[rank])
        put(j, n)
        ids[j] = -1
        if k < n:
            before[k] = i
        put(i, k)
        put(before[i], i)
    return [x for x in ids if x >= 0]


def merge(ids: np.ndarray, ranks: Ranks) -> np.ndarray:
    """Merge the adjacent ids of every row until no row has a mergeable pair; returns the rows with -1 where ids went.

    Rows are padded with -1 at their end. Each row has a segment tree whose leaf i holds the rank and
    the place of the pair that starts at token i. All rows take their next merge at the same time.
    """
    rows, n = ids.shape
    if n < 2:
        return ids
    ids = np.hstack([ids.astype(np.int64), np.full((rows, 2), -1)])  # one more for the end, one for before the start
    size = 1 << (n - 2).bit_length()
    place = np.arange(n)

    def leaf(row, i, j):
        """What leaf i holds if token j follows token i."""
        rank = ranks(ids[row, i], ids[row, j])
        return np.where(rank == NONE, NONE, rank * n + i)

    tree = np.full((rows, 2 * size), NONE)
    tree[:, size:size + n - 1] = leaf(np.arange(rows)[:, None], place[None, :-1], place[None, 1:])
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    before = np.tile(np.r_[-1, place], (rows, 1))
    after = np.tile(np.r_[place + 1, n, 0], (rows, 1))
    row = np.flatnonzero(tree[:, 1] != NONE)
    while len(row):
        rank, i = np.divmod(tree[row, 1], n)
        j = after[row, i]
        k, h = after[row, j], before[row, i]
        ids[row, i], ids[row, j] = ranks.made[rank], -1
        after[row, i], before[row, k] = k, i
        for start, value in ((j, NONE), (i, leaf(row, i, k)), (h, leaf(row, h, i))):
            kept = (start >= 0) & (start < n - 1)
            own, node = row[kept], size + start[kept]
            tree[own, node] = value[kept] if isinstance(value, np.ndarray) else value
            while len(node) and node[0] > 1:
                node = node >> 1
                tree[own, node] = np.minimum(tree[own, 2 * node], tree[own, 2 * node + 1])
        row = row[tree[row, 1] != NONE]
    return ids[:, :n]


class Vocabulary(dict):
    """A byte-level BPE vocabulary; as a dict it maps a piece to its ids, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self.definition = definition
        self.ranks = Ranks([(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs])
        characters = byte_characters()
        self.bytes = np.array([vocab[c] for c in characters])
        codes = {c: b for b, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        written = {i: bytes(codes[c] for c in token) for token, i in vocab.items()}
        written.update({i: token.encode() for token, i in self.special.items()})
        self.written = np.array([written.get(i) for i in range(max(written) + 1)], object)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def learn(self, pieces) -> None:
        """Merge those of the pieces that are not known yet, pieces of like length together."""
        if len(self) > REMEMBERED:
            self.clear()
        classes: dict[int, list[tuple[str, bytes]]] = {}
        for piece in set(pieces).difference(self):
            written = piece.encode()
            if len(written) > LONG:
                self[piece] = np.array(merge_long(self.bytes[list(written)].tolist(), self.ranks), "<i4").tobytes()
                continue
            classes.setdefault((len(written) - 1).bit_length(), []).append((piece, written))
        for power, known in classes.items():
            width = 1 << power
            for start in range(0, len(known), most := max(1, MERGED_AT_ONCE // width)):
                part = known[start:start + most]
                found = np.frombuffer(b"".join(written.ljust(width, b"\0") for _, written in part), np.uint8)
                lengths = np.array([len(written) for _, written in part])
                ids = self.bytes[found].reshape(len(part), width)
                ids[np.arange(width) >= lengths[:, None]] = -1
                ids = merge(ids, self.ranks)
                left = ids >= 0
                ends = np.cumsum(left.sum(1)) * 4
                merged = ids[left].astype("<i4").tobytes()
                self.update(zip((piece for piece, _ in part), map(merged.__getitem__, map(slice, [0, *ends], ends))))

    @property
    def library(self):
        """The reference library's tokenizer, asked only where Unicode versions disagree."""
        if not hasattr(self, "_library"):
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(self.definition)
            # Letters and numbers that the library does not know yet join a run of punctuation there.
            later = (chr(c) for c in range(EARLY.stop, 0x110000) if not 0xD800 <= c < 0xE000)
            known = regex.findall(r"[\p{L}\p{N}]", "".join(later))
            parts = self._library.pre_tokenizer.pre_tokenize_str("!" + "!".join(known) + "!")
            alone = {place for _, (place, end) in parts if end == place + 1}
            self._late = frozenset(c for k, c in enumerate(known) if 2 * k + 1 not in alone)
        return self._library

    def pieces(self, text: str) -> list[str]:
        if not LATER.search(text):
            return EARLY_PIECES.findall(text)
        library = self.library
        if self._late.isdisjoint(text):
            return PIECES.findall(text)
        return [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]

    def parts(self, text: str | None) -> list[str]:
        """The text cut into pieces and special tokens."""
        if not text:
            return []
        if not any(token in text for token in self.special):
            return self.pieces(text)
        return [x for part in self.split.split(text) if part for x in ([part] if part in self.special else self.pieces(part))]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, as little-endian 32-bit integers."""
        parts = list(map(self.parts, texts))
        self.learn(chain.from_iterable(parts))
        self.update((token, np.array([i], "<i4").tobytes()) for token, i in self.special.items())
        return [b"".join(map(self.__getitem__, own)) for own in parts]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts whose ids, so many for each, stand one after the other in ``ids``."""
        written, ends = self.written[ids].tolist(), np.cumsum([0, *lengths]).tolist()
        return [b"".join(written[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The definition in a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the token ids of its whole text, none for a null or empty text.

    The vocabulary, a few MB, is the only thing that is broadcast. Repeated rows and null ids are kept.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches):
        vocab = vocabulary(definition.value)
        for batch in slices(batches):
            found = vocab.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype="<i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with its ``ids`` replaced by the ``text`` they stand for; other columns stay. Null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def run(batches):
        vocab = vocabulary(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("ids")
                text = vocab.decode(ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(text, pa.string())], [*kept, "text"])

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("text", T.StringType())])
    return encoded.select(*kept, "ids").mapInArrow(run, schema)


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    ids = encode(documents(spark, root)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode(ids).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
