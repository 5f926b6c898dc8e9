"""A range coder for token ids that mixes what the last two, one and no ids predict.

A block is cut into lanes that are coded side by side, each with a range of its own and all with one model. The model
holds how often each id came (order 0) and which id followed last after one id and after two (orders 1 and 2). An id
that a context predicts gets the share of the range that such predictions earned so far; what is left is dealt out
by frequency. Encoder and decoder learn from each row of lanes after it is coded, and start anew with each block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SHARE_BITS = 10  # the range is dealt out among the orders in 1024 parts
SHARE = 1 << SHARE_BITS
LANES = 32768
CONTEXTS = 1 << 16
UNIT, TOP, LEAST = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 32)
WHOLE = np.iinfo(np.uint64).max
HEAD = struct.Struct("<IIII")  # ids, size of the vocabulary, lanes, checksum of the ids


class Model:
    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        # By order and context: the id that followed last, times 16, plus how often in a row it was the same.
        self.after = np.zeros(vocabulary, np.int32), np.zeros(CONTEXTS, np.int32)
        self.right, self.all = np.ones((2, 16)), np.full((2, 16), 4.0)  # by order and trust: predictions that held, and all
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.steps = 0
        self.weigh()

    def weigh(self) -> None:
        """What is learned becomes the next shares and frequencies."""
        while self.counts.sum() > 1 << 20 and self.counts.max() > 1:
            self.counts -= self.counts >> 1
        self.below = np.concatenate([[0], np.cumsum(self.counts)])
        self.size, self.total = self.counts.copy(), np.uint64(self.below[-1])
        self.found = None
        self.rate = np.maximum(1, self.right / self.all * (SHARE // 2 - 1) * [[1], [2]] - 1).astype(np.int32)

    def at(self, targets: np.ndarray) -> np.ndarray:
        """The ids whose frequencies cover the targets, which are less than the sum of all frequencies."""
        if self.found is None:
            self.found = np.repeat(np.arange(len(self.size), dtype=np.int32), self.size)
        return self.found[targets]

    def predict(self, n: int):
        """For the first n lanes: the ids after one and two ids, and the shares of the two predictions."""
        last = self.last[:n]
        self.context = last, (last * np.int32(40503) ^ self.before[:n] * np.int32(0x2C1B3C6D)) >> 7 & (CONTEXTS - 1)
        after = self.after[0][last], self.after[1][self.context[1]]
        self.trusted = after[0] & 15, after[1] & 15
        two = self.rate[1][self.trusted[1]]
        one = np.maximum(1, self.rate[0][self.trusted[0]] * (SHARE - two) >> SHARE_BITS - 1)
        return after[0] >> 4, after[1] >> 4, np.minimum(one, SHARE - 1 - two), two

    def learn(self, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """``one`` and ``two``: where the predictions held."""
        if self.steps % 8 < 2:
            for order, held, tried in ((1, two, None), (0, one, ~two)):
                trusted, held = (self.trusted[order], held) if tried is None else (self.trusted[order][tried], held[tried])
                self.all[order] += np.bincount(trusted, minlength=16)
                self.right[order] += np.bincount(trusted[held], minlength=16)
        for order, held in ((0, one), (1, two)):
            self.after[order][self.context[order]] = (ids << 4) + np.minimum(self.trusted[order] + 1, 15) * held
        self.counts += 2 * np.bincount(ids, minlength=len(self.counts))
        self.steps += 1
        if self.steps % 2 or self.steps < 8:
            self.weigh()
        self.before[:len(ids)], self.last[:len(ids)] = self.last[:len(ids)], ids


def shift(low: np.ndarray, span: np.ndarray, move) -> None:
    """Move on all lanes whose leading 16 bits are settled, or whose range has become too small."""
    lanes = np.flatnonzero(((low ^ (low + span)) < TOP) | (span < LEAST))
    while len(lanes):
        own, wide = low[lanes], span[lanes]
        wide = np.where((own ^ (own + wide)) < TOP, wide, (~own + np.uint64(1)) & (LEAST - np.uint64(1)))
        move(lanes, own)
        low[lanes], span[lanes] = own, wide = own << UNIT, wide << UNIT
        lanes = lanes[((own ^ (own + wide)) < TOP) | (wide < LEAST)]


def layout(count: int, lanes: int) -> tuple[np.ndarray, list[int]]:
    """Where each lane starts, and how many lanes each step codes."""
    length, longer = divmod(count, lanes)
    return np.arange(lanes) * length + np.minimum(np.arange(lanes), longer), [lanes] * length + [longer] * bool(longer)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block: its head, the lengths of the lanes' codes, and the codes."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = max(1, min(LANES, len(ids) // 128))
    starts, steps = layout(len(ids), lanes)
    model, written = Model(vocabulary, lanes), []
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, WHOLE)

    def write(lanes, own):
        written.append((lanes.astype(np.uint16), (own >> np.uint64(48)).astype(np.uint16)))

    with np.errstate(over="ignore"):
        for step, n in enumerate(steps):
            own = ids[starts[:n] + step].astype(np.int32)
            guess_one, guess_two, one, two = model.predict(n)
            is_one, is_two = guess_one == own, guess_two == own
            part = span[:n] >> np.uint64(SHARE_BITS)
            start, size = np.where(is_two, 0, two), np.where(is_two, two, one)
            rest = np.flatnonzero(~(is_one | is_two))
            start[rest] += one[rest]
            size[rest] = SHARE - start[rest]
            low[:n] += part * start.astype(np.uint64)
            part *= size.astype(np.uint64)
            scale = part[rest] // model.total
            low[rest] += scale * model.below[own[rest]].astype(np.uint64)
            part[rest] = scale * model.size[own[rest]].astype(np.uint64)
            span[:n] = part
            shift(low[:n], span[:n], write)
            model.learn(own, is_one, is_two)
        for _ in range(4):
            write(np.arange(lanes), low)
            low <<= UNIT
    lane, codes = (np.concatenate(x) for x in zip(*written))
    return b"".join([HEAD.pack(len(ids), vocabulary, lanes, zlib.crc32(ids)),
                     np.bincount(lane, minlength=lanes).astype("<u4").tobytes(),
                     codes[np.argsort(lane, kind="stable")].astype("<u2").tobytes()])


def decode(block: bytes) -> np.ndarray:
    """The ids of a block, checked against its checksum."""
    count, vocabulary, lanes, checksum = HEAD.unpack_from(block)
    starts, steps = layout(count, lanes)
    sizes = np.frombuffer(block, "<u4", lanes, HEAD.size)
    codes = np.frombuffer(block, "<u2", offset=HEAD.size + 4 * lanes)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    ids, model = np.empty(count, "<u4"), Model(vocabulary, lanes)
    low, span, value = np.zeros(lanes, np.uint64), np.full(lanes, WHOLE), np.zeros(lanes, np.uint64)

    def read(lanes, _):
        value[lanes] = value[lanes] << UNIT | codes[at[lanes]]
        at[lanes] += 1

    for _ in range(4):
        read(np.arange(lanes), None)
    with np.errstate(over="ignore"):
        for step, n in enumerate(steps):
            guess_one, guess_two, one, two = model.predict(n)
            part = span[:n] >> np.uint64(SHARE_BITS)
            ahead = value[:n] - low[:n]
            from_one, from_rest = part * two.astype(np.uint64), part * (one + two).astype(np.uint64)
            is_two, is_rest = ahead < from_one, ahead >= from_rest
            own = np.where(is_two, guess_two, guess_one)
            start, size = np.where(is_two, 0, from_one), np.where(is_two, from_one, from_rest - from_one)
            rest = np.flatnonzero(is_rest)
            first = from_rest[rest]
            scale = part[rest] * (SHARE - one[rest] - two[rest]).astype(np.uint64) // model.total
            target = np.minimum((ahead[rest] - first) // scale, model.total - np.uint64(1)).astype(np.int64)
            found = model.at(target)
            own[rest] = found
            start[rest] = first + scale * model.below[found].astype(np.uint64)
            size[rest] = scale * model.size[found].astype(np.uint64)
            low[:n] += start
            span[:n] = size
            shift(low[:n], span[:n], read)
            is_one = guess_one == own
            model.learn(own, is_one, guess_two == own)
            ids[starts[:n] + step] = own
    if zlib.crc32(ids) != checksum:
        raise ValueError("the block is damaged: its ids do not match their checksum")
    return ids
