"""Groups of near-duplicate documents, by an LSH forest over MinHash signatures.

A document's set holds its distinct windows of five words. Each tree of the forest sorts all distinct sets by
a signature of its own. Sets that share a long prefix of a signature stand together, and a set's candidates
are its longest-common-prefix neighbours: from the depth at which it has company, up to the least depth, it is
compared with one fixed member of each region, the one with the least id. Regions thus adapt their depth to
how crowded they are, and a group of any size gives a few candidates for each member, never all pairs.
Candidates are confirmed on the full sets, and confirmed links are joined into components.

The forest finds most links at little cost, but not all where many sets are almost alike. An exact search adds those
missing between components: sets sort their shingles by one common order, rare ones first, and two sets that
are alike enough share one among the first of each. All pairs that do, and lie in different components, are compared.

Each set has a small bitmap that tells how many shingles two sets differ in, at least. It rules out nearly all pairs that are
not alike, exactly, before any text is read: those of the search where they meet in a task, so that they never become rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import (documents, from_planes, numbered, packed, planes, slices, stored, text_bytes, unpacked,
                                window_hashes, word_hashes, words)

TREES = 24
DEPTH = 8  # values in a tree's signature
LEAST_DEPTH = 3  # a pair that is 75 % alike shares so many in one tree with probability 0.42, in any of 24 with 0.999998
REACH = 2  # rows before it in sorted order with which a set is compared
SHINGLE = 5
COUNTERS = 1 << 20  # for the frequency of shingles
PARTS = 64  # in which the counters of all tasks are added up
SLOTS = 1 << 26  # for the ids whose texts are wanted: 8 MB of bits at any size of the corpus


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct windows of ``size`` words, A-Z in lower case; a shorter text is one window."""
    found = words(text.lower()) if text else []
    return np.unique(window_hashes(word_hashes(found), min(size, len(found)))) if found else np.empty(0, np.uint64)


def factors() -> np.ndarray:
    """One odd multiplier for each value of each tree."""
    return np.random.default_rng(20).integers(0, 2**63, (TREES * DEPTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def signature(values: np.ndarray, factor: np.ndarray) -> bytes:
    """The least hash under each factor, 16 bits of each in the order of bytes."""
    low = np.full(len(factor), np.iinfo(np.uint64).max)
    with np.errstate(over="ignore"):
        for start in range(0, len(values), 1024):
            low = np.minimum(low, (values[start:start + 1024] * factor).min(1))
    return (low >> np.uint64(16)).astype(">u2").tobytes()


def bitmap(values: np.ndarray) -> bytes:
    """Whether the number of hashes in each of a few slots is odd; the slots are a power of two, 2 to 4 for each hash."""
    slots = max(64, 2 << (len(values) - 1).bit_length()) if len(values) else 64
    return np.packbits(np.bincount((values & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1).tobytes()


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (one row each) brought down to ``words`` words, as if they had had so few slots from the start."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def alike(one: np.ndarray, other: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets may have ``percent`` of their union in common, by their bitmaps and ``total`` sizes.

    A shingle that only one of the two has flips one slot, so they differ in as many shingles as slots, at least.
    """
    differ = np.bitwise_count(one ^ other).sum(-1, dtype=np.int64)
    return (100 + percent) * differ <= (100 - percent) * total


def sketches(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, same, signature, bits) of every row; ``same`` is equal for equal sets. Of the rows without
    words, only those under one id have it in common."""
    def run(batches):
        factor = factors()
        for batch in slices(batches):
            sets = [shingles(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            with np.errstate(over="ignore"):
                same = [len(s).to_bytes(4) + s.sum(dtype=np.uint64).tobytes()
                        + ((s ^ (s >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64).tobytes()
                        if len(s) else (f"row {row}" if own is None else f"id {own}").encode()
                        for s, row, own in zip(sets, batch.column("row").to_pylist(), batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.binary()),
                pa.array([signature(s, factor) if len(s) else None for s in sets], pa.binary()),
                pa.array(map(bitmap, sets), pa.binary())],
                ["row", "doc_id", "n_shingles", "same", "signature", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", "text").mapInArrow(
        run, f"row long, doc_id {kind}, n_shingles long, same binary, signature binary, bits binary")


def neighbours(batches):
    """(a, b) candidates from rows (tree, key, id) in sorted order; also (first, last, part) of the partition."""
    heads, last, first, before = None, None, None, np.empty(0, np.int64)  # least id of the region that is still open, at each depth
    depths = range(LEAST_DEPTH, DEPTH + 1)
    for batch in batches:
        ids, n = batch.column("id").to_numpy(), batch.num_rows
        if not n:
            continue
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2").reshape(n, -1)
        joined = keys if last is None else np.vstack([last, keys])
        common = np.cumprod(joined[1:] == joined[:-1], axis=1).sum(1) - 1  # the first value is the tree
        common = common if last is not None else np.concatenate([[-1], common])
        pairs, now = [], []
        for k, depth in enumerate(depths):
            starts = np.flatnonzero(common < depth)
            starts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts]).astype(int)
            low = np.minimum.reduceat(ids, starts)
            if common[0] >= depth:
                low[0] = min(low[0], heads[k])
                pairs.append(([low[0]], [heads[k]]))
            head = np.repeat(low, np.diff([*starts, n]))
            pairs.append((head, ids))
            now.append(head[-1])
        heads = now
        around, company = np.concatenate([before, ids]), np.concatenate([np.full(len(before), DEPTH), common])
        for back in range(1, REACH + 1):  # rows that share enough with all rows up to the one so many before
            run = company[1:] if back == 1 else np.minimum(run[:-1], company[back:])
            near = np.flatnonzero(run >= LEAST_DEPTH)
            pairs.append((around[near], around[near + back]))
        last, before = keys[-1], around[-REACH:]
        first = ids[0] if first is None else first
        found = np.unique(np.concatenate([np.stack(p, 1).astype(np.int64) for p in pairs]), axis=0)
        found = found[found[:, 0] != found[:, 1]]
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), pa.nulls(len(found), pa.int32())],
                                         ["a", "b", "part"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([ids[-1]], pa.int64()),
                                          pa.array([TaskContext.get().partitionId()], pa.int32())], ["a", "b", "part"])


def candidates(sets: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of ids from (id, signature), with both ends of neighbouring partitions paired too."""
    width = 2 * DEPTH
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.concat(
        F.unhex(F.lpad(F.hex(t), 4, "0")), F.substring("signature", t * width + 1, F.lit(width))))
    rows = sets.select("id", F.explode(trees).alias("key"))
    order = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    found = stored(order.mapInArrow(neighbours, "a long, b long, part int"), "candidates")
    ends = found.where("part IS NOT NULL")  # one row for each partition
    ends = ends.select(F.lag("b").over(Window.orderBy("part")).alias("a"), F.col("a").alias("b"))
    pairs = found.where("part IS NULL").select("a", "b").union(ends.where("a IS NOT NULL"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that the bitmaps of ``sets`` (id, n_shingles, bits) don't rule out."""
    both = pairs
    for c in "ba":
        both = both.join(sets.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")).hint("merge"), c)

    def run(batches):
        for batch in slices(batches, "bits_a"):
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            words = [np.array(pc.binary_length(batch.column(c))) // 8 for c in ("bits_a", "bits_b")]
            keep = np.zeros(batch.num_rows, bool)
            for sizes in np.unique(np.stack(words), axis=1).T.tolist():
                own = np.flatnonzero((words[0] == sizes[0]) & (words[1] == sizes[1]))
                one, other = (folded(np.frombuffer(b"".join(batch.column(c).take(pa.array(own)).to_pylist()), np.uint64).reshape(len(own), -1),
                                     min(sizes)) for c in ("bits_a", "bits_b"))
                keep[own] = alike(one, other, total[own], percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return both.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(run, "a long, b long")


def wanted(docs: DataFrame, named: DataFrame) -> DataFrame:
    """Rows of ``docs`` (id, text) that may be among the ids of ``named``: all that are, and few others, found before any text is sent.

    Each id marks one bit of a bitmap of fixed size, which goes to every task.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    marks = named.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("bucket")).where(
        F.getbit(byte, (place % 8).cast("int")) == 1).select("id", "text")


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of row numbers whose full sets have ``percent`` of their union in common, at least."""
    pairs = stored(pairs, "pairs")
    # The ids grow with the corpus, so they are never broadcast themselves, and the plan is the same at any size.
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = wanted(docs.select(F.col("row").alias("id"), "text"), named)
    texts = stored(texts.join(named.hint("merge"), "id"), "texts")  # Spark would move a semi join to before the bitmap's
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))

    def run(batches):
        for batch in slices(batches, "text_a", 1 << 21):
            keep, known = [], {}
            for a, x, y in zip(batch.column("a").to_pylist(), *(
                    batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))):
                if a not in known:
                    known = {a: shingles(x)}
                one, other = known[a], shingles(y)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def frequencies(docs: DataFrame) -> np.ndarray:
    """Counts of the shingles of all rows by the last bits of their hashes, which put rare shingles first."""
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            found = np.concatenate([shingles(t) for t in batch.column("text").cast(pa.binary()).to_pylist()])
            total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(map(planes, total.reshape(PARTS, -1)), pa.binary())],
                                         ["part", "counts"])

    def add(table):
        total = sum(from_planes(c.as_py()) for c in table.column("counts"))
        return pa.table([table.column("part").slice(0, 1), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    kind = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    found = {row["part"]: np.frombuffer(row["counts"], np.int64) for row in rows}
    return np.concatenate([found[k] for k in range(PARTS)]) if found else np.zeros(COUNTERS, np.int64)


def mixed(hashes: np.ndarray, groups: np.ndarray):
    """(order, start, end) of the entries that share a hash but are not all of one group."""
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order], prepend=-1))
    own = groups[order]
    among = np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts)
    return order, starts[among], np.append(starts[1:], len(hashes))[among]


def meetings(hashes, which, ids, groups, sizes, bits, percent):
    """(a, b) arrays of ids that share a hash, lie in different groups and may be alike enough by sizes and bitmaps.

    Entries are (hash, which): ``which`` is the place of a set in ``ids``, ``groups``, ``sizes`` and ``bits``, doubled; its last bit tells
    whether the hash is among those that the smaller set of a pair must share.
    """
    order, starts, ends = mixed(hashes, groups[which >> 1])
    widths = np.fromiter(map(len, bits), np.int64, len(bits)) // 8
    maps = {w: np.frombuffer(b"".join(bits[k] for k in np.flatnonzero(widths == w)), np.uint64).reshape(-1, w) for w in np.unique(widths).tolist()}
    place = np.zeros(len(ids), np.int64)  # within the bitmaps of equal width
    for w in maps:
        place[widths == w] = np.arange(len(maps[w]))
    for start, end in zip(starts.tolist(), ends.tolist()):
        members = which[order[start:end]]
        own, first = members >> 1, (members & 1).astype(bool)
        for w in np.unique(widths[own]).tolist():
            small = own[first & (widths[own] == w)]  # the smaller set of a pair has the narrower bitmap, or an equal one
            for v in (w, 2 * w):  # one more doubling would be too large a set
                large = own[widths[own] == v]
                if not len(small) or not len(large):
                    continue
                wide = folded(maps[v][place[large]], w)
                step = max(1, (1 << 20) // (len(large) * w))
                for k in range(0, len(small), step):
                    x = small[k:k + step, None]
                    fits = (groups[x] != groups[large]) & (100 * sizes[x] >= percent * sizes[large]) & (
                        (sizes[x] < sizes[large]) | (sizes[x] == sizes[large]) & (ids[x] < ids[large]))
                    if fits.any():
                        a, b = np.nonzero(fits & alike(maps[w][place[x]], wide, sizes[x] + sizes[large], percent))
                        yield ids[x[a, 0]], ids[large[b]]


def missing(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a < b) of ``sets`` (id, component, n_shingles, bits) in different components, with all those that have
    ``percent`` of their union in common."""
    counts = docs.sparkSession.sparkContext.broadcast(frequencies(docs))
    bits = max(6, (text_bytes(docs) >> 25).bit_length())  # hash ranges: 64 at least, then one for each 32 MB of text

    def rarest(batches):
        """The rare shingles by which a set may be found, 40 bits of each: far less to send than the text."""
        for batch in slices(batches):
            found = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = shingles(text)
                every = len(own) + 1 + -percent * len(own) // 100  # a smaller set has the rest in common, at least
                order = np.argsort(counts.value[(own % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:every]
                found.append(planes(own[order] >> np.uint64(24), 5))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())], ["row", "rare"])

    def dealt(batches):
        for batch in slices(batches, "rare"):
            found = [from_planes(x, 5) for x in batch.column("rare").to_pylist()]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            n = batch.column("n_shingles").to_numpy()
            first = n + 1 + -2 * percent * n // (100 + percent)  # a larger set has the rest of n in common, at least
            firsts = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) < np.repeat(first, lengths)
            ids, own = (np.repeat(batch.column(c).to_numpy(), lengths) for c in ("row", "component"))
            hashes = np.concatenate(found)
            order = np.argsort(hashes)
            hashes, ids, own = hashes[order], 2 * ids[order] + firsts[order], own[order]
            buckets = hashes >> (40 - bits)
            cuts = [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(hashes)]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array([buckets[a] for a, _ in spans], pa.int64()),
                pa.array([planes(hashes[a:b], 5) for a, b in spans], pa.binary()),
                *(pa.array([planes(x[a:b]) for a, b in spans], pa.binary()) for x in (ids, own ^ (ids >> 1)))],
                ["bucket", "hashes", "ids", "groups"])

    def meet(key, table):
        """The sets that share a hash with one of another component, each with all such hashes of the range."""
        hashes = np.concatenate([from_planes(x, 5) for x in table.column("hashes").to_pylist()])
        ids, own = (np.concatenate([from_planes(x) for x in table.column(c).to_pylist()]) for c in ("ids", "groups"))
        order, starts, ends = mixed(hashes, own ^ (ids >> 1))
        counts = ends - starts
        found = order[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        found = found[np.argsort(ids[found] >> 1, kind="stable")]
        named, cuts = np.unique(ids[found] >> 1, return_index=True)
        entries = np.split(2 * hashes[found] + (ids[found] & 1), cuts[1:]) if len(named) else []
        return pa.table([pa.array(np.full(len(named), key[0].as_py()), pa.int64()), pa.array(named, pa.int64()),
                         pa.array([planes(x, 6) for x in entries], pa.binary())], ["bucket", "id", "entries"])

    def compare(table):
        entries = [from_planes(x, 6) for x in table.column("entries").to_pylist()]
        which = np.repeat(np.arange(len(entries)), [len(x) for x in entries])
        entries = np.concatenate(entries)
        found = [np.empty((0, 2), np.int64)]
        for a, b in meetings(entries >> 1, 2 * which + (entries & 1), *(table.column(c).to_numpy() for c in ("id", "component", "n_shingles")),
                             table.column("bits").to_pylist(), percent):
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b)], 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rare = docs.select("row", "text").mapInArrow(rarest, "row long, rare binary")
    rows = rare.join(sets.select(F.col("id").alias("row"), "component", "n_shingles"), "row").mapInArrow(
        dealt, "bucket long, hashes binary, ids binary, groups binary")
    met = stored(rows.groupBy("bucket").applyInArrow(meet, "bucket long, id long, entries binary"), "met")
    return met.join(sets.hint("merge"), "id").groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component): every id named by ``links`` (a, b), with the least id that it is connected to.

    Each turn points every id at its least neighbour and then joins ids that point at one another, which at
    least halves the ids of each component that is not done.
    """
    links = stored(links.select("a", "b"), "links")
    labels = None
    while not links.isEmpty():
        ways = links.union(links.select("b", "a"))
        lower = stored(ways.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                       .select("id", F.least("id", "to").alias("to")), "lower")
        onward = lower.select(F.col("id").alias("to"), F.col("to").alias("further"))
        lower = stored(lower.join(onward, "to").select("id", F.col("further").alias("to")), "lower")
        if labels is None:
            labels = lower.select("id", F.col("to").alias("component"))
        else:
            moved = lower.select(F.col("id").alias("component"), "to")
            labels = stored(labels.join(moved, "component", "left")
                            .select("id", F.coalesce("to", "component").alias("component")), "labels")
        of_a, of_b = (lower.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        links = stored(links.join(of_a, "a").join(of_b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def grouped(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``near_duplicates`` of numbered documents, with ``row``."""
    known = stored(sketches(docs), "sketches")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")  # the least id, then the least row
    sets = stored(known.groupBy("same").agg(F.min(first).alias("head"), *[F.first(c).alias(c) for c in ("signature", "n_shingles", "bits")])
                  .select("same", "head", F.col("head.row").alias("id"), "signature", "n_shingles", "bits"), "sets")
    filled = sets.where("signature IS NOT NULL")
    found = stored(components(confirmed(plausible(candidates(filled), filled, percent), docs, percent)), "components")
    groups = filled.select("id", "n_shingles", "bits").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = stored(confirmed(missing(docs, groups, percent), docs, percent), "more")
    if not more.isEmpty():
        known_links = found.where("id <> component").select(F.col("component").alias("a"), F.col("id").alias("b"))
        found = stored(components(known_links.union(more)), "components")
    heads = sets.select("id", "head").join(found, "id").groupBy("component").agg(F.min("head").alias("least"))
    named = sets.select("same", "id", "head").join(found, "id", "left").join(heads, "component", "left").select(
        "same", F.coalesce("least", "head").alias("head"))
    return known.drop("signature", "bits").join(named, "same").select(
        "row", "doc_id", "n_shingles", F.col("head.doc_id").cast("long").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("kept"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two rows are linked if their sets have ``percent`` of their union in common; a component is all that links
    connect, named after its least doc_id, and one row of that id is kept. Ids are whole numbers. Rows without id
    are linked like all others; a component of nothing else has no name, and one of its rows is kept. Rows without
    words are linked only with those under the same id.
    """
    return grouped(numbered(docs.select("doc_id", "text")), percent).drop("row")


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the least doc_id."""
    rows = numbered(packed(docs))
    return unpacked(rows.join(grouped(rows).where("kept").select("row"), "row", "left_semi"), docs.columns)


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents: size of each document's set, its component, and whether it is the one kept."""
    return near_duplicates(documents(spark, root))
