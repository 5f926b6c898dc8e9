"""Which columns identify a row: the smallest column sets in which no two different rows agree.

A set fails as a key if two different rows agree in all its columns. The columns in which two rows agree rule out each set
within them, so few such pairs tell most candidates apart. Candidates that share a column are tested together: rows that agree
in one of them agree in that column too, so rows are dealt by it once, and each task tests all these candidates on its own rows.
What a task finds rules out candidates everywhere. The search ends when every candidate has been tested on all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import ident
from strata.sources.tables import settled

FIRST_ROWS = 20_000  # rows that give the first candidates; any number gives the same keys
ROWS_TOGETHER = 1 << 17  # rows that a task compares, on average
RANGES = 1024  # ranges of values in which rows are counted, for each column
EVEN = 0.005  # share of all rows in one range up to which a column deals them out well


def smallest(sets: set[frozenset]) -> set[frozenset]:
    """The sets that contain no other."""
    return {s for s in sets if not any(other < s for other in sets)}


def ruled_out(candidates: set[frozenset], agree: frozenset, columns: frozenset) -> set[frozenset]:
    """The smallest sets that hold a candidate and aren't within ``agree``."""
    failed = {s for s in candidates if s <= agree}
    return smallest((candidates - failed) | {s | {c} for s in failed for c in columns - agree}) if failed else candidates


def agreements(values: np.ndarray, candidates: set[frozenset]) -> set[frozenset]:
    """Sets of columns in which two of these rows agree, enough of them to rule out every candidate that fails on these rows.

    ``values`` has two hashes for each column, one row of the array for each: first all long ones, then all short ones.
    """
    count = len(values) // 2
    columns, found, tested = frozenset(range(count)), set(), set()
    while candidates - tested:
        own = min(candidates - tested, key=lambda s: (len(s), sorted(s)))
        tested.add(own)
        keys = values[sorted(own)].sum(0, dtype=np.uint64)
        order = np.argsort(keys)
        equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        if not len(equal):
            continue
        same = values[:, order[equal]] == values[:, order[equal + 1]]
        for agree in np.unique(np.packbits(same[:count] & same[count:], axis=0), axis=1).T:
            agree = frozenset(np.flatnonzero(np.unpackbits(agree, count=count)).tolist())
            if agree != columns and any(s <= agree for s in candidates):
                found.add(agree)
                candidates = ruled_out(candidates, agree, columns)
    return found


def together(candidates: set[frozenset], crowds: dict[int, float]) -> list[set[frozenset]]:
    """The candidates in few groups that share a column each; ``crowds`` has the largest share of rows in one range of each column.

    Each candidate goes by a column that deals rows out well, or else by the best that it has.
    """
    fit = {s: {c for c in s if crowds[c] <= max(EVEN, min(crowds[c] for c in s))} for s in candidates}
    groups = []
    while fit:
        best = max(sorted(crowds), key=lambda c: sum(c in own for own in fit.values()))
        groups.append({s for s, own in fit.items() if best in own} or set(fit))  # the empty set, if there is just one row
        fit = {s: own for s, own in fit.items() if s not in groups[-1]}
    return groups


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """All smallest sets of columns that tell different rows apart, in table order; NULL agrees with NULL only.

    Repeated rows count once. With fewer than two different rows the empty set is the only key.
    """
    names = df.columns
    columns = frozenset(range(len(names)))
    # 96 bits stand for each value, so that long texts are neither sent nor compared.
    hashes = [f"{kind}({i}, {ident(c)} IS NULL, {ident(c)}) AS {kind}_{i}" for kind in ("xxhash64", "hash") for i, c in enumerate(names)]
    rows = settled(df.selectExpr(*hashes).distinct())

    def compared(candidates: set[frozenset]):
        def run(batches):
            parts = [np.stack([np.asarray(c).astype(np.int64).view(np.uint64) for c in batch.columns]) for batch in batches if batch.num_rows]
            found = agreements(np.concatenate(parts, 1), candidates) if parts else []
            yield pa.RecordBatch.from_arrays([pa.array(map(sorted, found), pa.list_(pa.int32()))], ["agree"])
        return run

    def agreed(dealt: DataFrame, candidates: set[frozenset]) -> list[frozenset]:
        return [frozenset(row["agree"]) for row in dealt.mapInArrow(compared(candidates), "agree array<int>").distinct().collect()]

    ranges = ", ".join(f"struct({i} AS column, pmod(xxhash64_{i}, {RANGES}) AS range)" for i in columns)
    counts = rows.selectExpr(f"inline(array({ranges}))").groupBy("column", "range").count().groupBy("column").agg(
        F.max("count").alias("most"), F.sum("count").alias("total")).collect()
    crowds = {row["column"]: row["most"] / row["total"] for row in counts}
    if not crowds:
        return [[]]
    parts = max(1, counts[0]["total"] // ROWS_TOGETHER)
    candidates, tested = {frozenset()}, set()
    found = agreed(rows.limit(FIRST_ROWS).coalesce(1), candidates)
    while True:
        for agree in found:
            candidates = ruled_out(candidates, agree, columns)
        if not candidates - tested:
            return sorted(([names[i] for i in sorted(s)] for s in candidates), key=lambda own: (len(own), own))
        group = max(together(candidates - tested, crowds), key=len)
        shared = sorted(frozenset.intersection(*group))
        found = agreed(rows.repartition(parts, *[f"xxhash64_{i}" for i in shared]) if shared else rows.coalesce(1), group)
        tested |= group
