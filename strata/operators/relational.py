"""Relational shaping: renames, typing, slicing, star joins, orphans and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import ident, parse_date_formats, parse_decimal_text, parse_int_text, parse_ymd


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def conform(df: DataFrame, mapping: Sequence[tuple[str, str]], strict: bool = True) -> DataFrame:
    """Rename and order columns by a ``(source, target)`` map in one projection.

    Unmapped columns are dropped. A source column that is absent raises with
    ``strict=True`` and is skipped otherwise. Renames are applied side by side, so a
    map a->b, b->c never turns a into c.
    """
    present = set(df.columns)
    missing = [src for src, _ in mapping if src not in present]
    if missing and strict:
        raise ValueError(f"columns missing from input: {missing}")
    return df.selectExpr(*[f"{ident(src)} AS {ident(dst)}" for src, dst in mapping if src in present])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns, keep the others in place; absent names are ignored."""
    return df.selectExpr(*[f"{ident(c)} AS {ident(mapping.get(c, c))}" for c in df.columns])


CASTS = {
    "int": parse_int_text,
    "double": parse_decimal_text,
    "date": parse_ymd,
    "date_formats": parse_date_formats,
}


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Type text columns in place: 'int', 'double', 'date' (year-month-day) or 'date_formats'.

    Text that does not fit its type becomes NULL. With ``strict=True`` such text fails the
    job instead, naming the column and the value, whatever the session's ANSI setting.
    """
    unknown = set(types.values()) - set(CASTS)
    if unknown:
        raise ValueError(f"unknown types {sorted(unknown)}")
    if strict:
        def checked(c: str, t: str) -> Column:
            parsed = CASTS[t](c)
            message = F.concat(F.lit(f"column {c} is not {t}: "), _c(c))
            return F.when(_c(c).isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
        return df.withColumns({c: checked(c, t) for c, t in types.items()})
    return df.withColumns({c: CASTS[t](c) for c, t in types.items()})


def with_literal(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


def stamp(df: DataFrame, name: str, ts) -> DataFrame:
    """Add a processing-time column; pass one timestamp per run so every table of the run agrees."""
    return df.withColumn(name, F.lit(ts).cast("timestamp"))


def require(df: DataFrame, columns: Sequence[str], present: bool = True) -> DataFrame:
    """Rows where every listed column is present (or, with ``present=False``, where any is NULL)."""
    test = F.lit(True)
    for c in columns:
        test = test & _c(c).isNotNull()
    return df.filter(test if present else ~test)


def slice_by(df: DataFrame, **params) -> DataFrame:
    """Keep rows equal to each scalar parameter, or in each list parameter (AND of all).

    Parameters compare as exact values; a NULL column value never matches.
    """
    predicate = F.lit(True)
    for name, value in params.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            predicate = predicate & _c(name).isin(list(value))
        else:
            predicate = predicate & (_c(name) == F.lit(value))
    return df.filter(predicate)


def unique_dimension(dim: DataFrame, key: str, attributes: Iterable[str] = ()) -> DataFrame:
    """One row per non-NULL key, each attribute its smallest non-NULL value.

    Joining a fact to this never multiplies fact rows, whatever repeats the dimension has.
    """
    aggs = [F.min(_c(a)).alias(a) for a in attributes]
    keyed = dim.filter(_c(key).isNotNull())
    if not aggs:
        return keyed.select(_c(key).alias(key)).distinct()
    return keyed.groupBy(_c(key).alias(key)).agg(*aggs)


KEY_RANGES = 16384  # ranges of key hashes in which rows are counted
ROWS_TOGETHER = 1 << 18  # rows that a task may well join or group alone
PARTS = 200  # up to so many parts, Spark deals rows out without holding them in memory
HASHED_TYPES = ("int", "bigint", "string", "date")  # equal keys of these types have equal hashes


@dataclass(frozen=True)
class Crowd:
    """Over how many tasks to deal the rows of each range of keys, and in how many parts to join all rows."""

    tasks: list[int]
    parts: int


def parts_for(rows: int) -> int:
    """In how many parts to deal so many rows: ``PARTS``, fewer if parts would be tiny, more if they would be very large."""
    return max(1, min(PARTS, 4 * rows // ROWS_TOGETHER), rows // (8 * ROWS_TOGETHER))


def crowded(fact: DataFrame, columns: Sequence[str]) -> dict[str, Crowd]:
    """How to deal the rows of a join, for each of the key ``columns`` with crowded ranges of keys.

    All rows are counted, in one pass over the key columns that sends a row for each range from each task. A stream is
    joined a little at a time and never counted. Crowded ranges are dealt in shares smaller than a part, since several may fall into one.
    """
    if fact.isStreaming:
        return {}
    ranges = [F.struct(F.lit(i).alias("column"), F.pmod(F.xxhash64(_c(c)), F.lit(KEY_RANGES)).alias("range")) for i, c in enumerate(columns)]
    counts = fact.select(F.inline(F.array(*ranges))).groupBy("column", "range").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("column"))
    most = F.max("n").over(Window.partitionBy("column"))
    share = F.greatest(F.lit(ROWS_TOGETHER / 4), 4 * total / KEY_RANGES)
    found: dict[str, Crowd] = {}
    for row in counts.select("column", "range", total.alias("total"), most.alias("most"), F.ceil(F.col("n") / share).alias("tasks")).filter(
            (F.col("tasks") > 1) & (F.col("most") > ROWS_TOGETHER)).collect():
        crowd = found.setdefault(columns[row["column"]], Crowd([1] * KEY_RANGES, parts_for(row["total"])))
        crowd.tasks[row["range"]] = row["tasks"]
    return found


def dealt(fact: DataFrame, column: str, dim: DataFrame, key: str, crowd: Crowd | None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of a join of ``column`` to ``key``, and the further column names in which rows must agree.

    Rows of crowded keys get one of several numbers, by the hash of the whole row, and the dimension's rows for them are
    repeated under every number. So each fact row still meets each of its dimension rows once, but a key that holds a
    large share of all rows is joined, and sorted for it, by many tasks. ``crowd`` is what ``crowded`` found for ``column``.
    The number of parts is explicit, since adaptive execution would merge parts by their compressed size, which says
    little about the memory that their rows take.
    """
    own, other = dict(fact.dtypes)[column], dict(dim.dtypes)[key]
    if not crowd or own != other or own not in HASHED_TYPES:
        return fact, dim, []

    def count(c: str) -> str:
        return f"cast(split('{','.join(map(str, crowd.tasks))}', ',') AS array<int>)[int(pmod(xxhash64({ident(c)}), {KEY_RANGES}))]"

    whole = F.xxhash64(*[_c(c) for c, kind in fact.dtypes if "map<" not in kind and "variant" not in kind])
    rows = fact.withColumn("__share", F.pmod(whole, F.expr(count(column))).cast("int"))
    return (rows.repartition(crowd.parts, _c(column), "__share"),
            dim.withColumn("__share", F.explode(F.expr(f"sequence(0, {count(key)} - 1)"))), ["__share"])


def lookup(fact: DataFrame, column: str, dim: DataFrame, how: str, crowd: Crowd | None = None) -> DataFrame:
    """Join ``column`` to the column ``__key`` of ``dim``, which is dropped; ``crowd`` as for ``dealt``."""
    rows, dim, more = dealt(fact, column, dim, "__key", crowd)
    same = _c(column) == F.col("__key")
    if more:
        dim = dim.withColumnRenamed("__share", "__number")
        same = same & (F.col("__share") == F.col("__number"))
    return rows.join(dim, same, how).drop("__key", "__share", "__number")


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], how: str = "inner",
           source: DataFrame | None = None) -> DataFrame:
    """Join a fact to dimensions on single key columns, fact first.

    Plain equi-join semantics: a NULL key never matches and a repeated dimension key
    multiplies fact rows. Spark chooses broadcast or sort-merge per join from measured
    sizes, and the rows of crowded keys are dealt over several tasks. Keys are counted in ``source``, if given: the
    table that the fact's rows were taken from, where counting them in the fact itself would compute it twice.
    """
    out, source = fact, fact if source is None else source
    crowds = crowded(source, [key for _, key in dims if key in source.columns]) if how in ("inner", "left") else {}
    for dim, key in dims:
        rows, dim, more = dealt(out, key, dim, key, crowds.get(key))
        out = rows.join(dim, on=[key, *more], how=how).drop(*more)
    return out


def orphans(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key is NULL or found in no dimension row.

    A left join to the distinct keys, since Spark would move an anti join to before the rows of crowded keys are dealt out.
    """
    keys = unique_dimension(dim, dim_key or key).select(_c(dim_key or key).alias("__key"), F.lit(True).alias("__found")).hint("rebalance")
    return lookup(fact, key, keys, "left", crowded(fact, [key]).get(key)).filter(F.col("__found").isNull()).drop("__found")


def widen(base: DataFrame, key: str, satellites: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Add the chosen columns of same-grain tables to ``base`` by left joins on ``key``.

    The key column is kept once. Keys repeated in a satellite multiply base rows,
    as an equi-join does; keys only in a satellite are dropped.
    """
    out = base
    for sat, cols in satellites:
        out = out.join(sat.select(_c(key), *[_c(c) for c in cols]), on=key, how="left")
    return out


def ordering(spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort columns from ``(column, direction)`` pairs; a direction is a Column method
    name such as 'asc', 'desc', 'asc_nulls_last' or 'desc_nulls_last'."""
    return [getattr(_c(name), direction)() for name, direction in spec]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of an ordering; Spark plans it as a bounded top-k per task."""
    return df.orderBy(*order).limit(k)
