"""Quality rules: a decision list learned from labelled documents, run as one Spark conditional expression.

Text statistics are computed with built-in functions. Sequential covering learns the list: a rule grows by the
threshold that helps most, is pruned on labels it has not seen, and the documents it covers are set aside before
the next one is grown. What the learner sees is a table of counts whose size does not depend on the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import documents, stored
from strata.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: What rules are about, as expressions over the text statistics.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "cast(n_dup_lines as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "length": "cast(n_words as double)",
}
BINS = 8  # of each measure: the learner sees 8 ** 5 rows at most
MIN_PRECISION = 0.9  # of a rule, on labels that it has not seen
MIN_COVER = 5  # labelled documents that a rule must reject
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row; all 0 for a null text.

    To find repeated windows of three words, their 64-bit hashes are sorted together with their places, so the cost
    grows with n log n for a text of any length.
    """
    steps = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = steps.select("doc_id", "text", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    steps = steps.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    steps = steps.withColumn("windows", F.expr("""sort_array(transform(
        slice(hashes, 1, greatest(size(hashes) - 2, 0)),
        (h, i) -> struct(xxhash64(h, hashes[i + 1], hashes[i + 2]) AS hash, i AS place)))"""))
    steps = steps.withColumn("starts", F.expr("""sort_array(transform(filter(windows, (w, i) ->
        (i > 0 AND w.hash = windows[greatest(i - 1, 0)].hash)
        OR (i < size(windows) - 1 AND w.hash = windows[least(i + 1, size(windows) - 1)].hash)), w -> cast(w.place AS long)))"""))
    repeated = F.expr("""aggregate(transform(starts, (s, i) -> if(i = 0, 3L, least(3L, s - starts[greatest(i - 1, 0)]))),
        0L, (total, s) -> total + s)""")
    # Stored, since a filter on the counts would else be pushed below the steps and repeat all of them.
    return stored(steps.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               repeated.alias("n_repeat_words")), "statistics")


def grow(cells: list[tuple], bounds: dict[str, list[float]]) -> list[list[tuple[str, str, float]]]:
    """The list of rules, each a list of (measure, ``>=`` or ``<``, threshold), that find documents to reject.

    ``cells``: (bins, (bad, good) to grow on, (bad, good) to prune on); a bin is the number of bounds at or under the value.
    """
    tests = [(k, side, bin_) for k, name in enumerate(bounds) for bin_ in range(1, len(bounds[name]) + 1) for side in (">=", "<")]

    def holds(bins, test):
        k, side, bin_ = test
        return bins[k] >= bin_ if side == ">=" else bins[k] < bin_

    def counts(rule, part):
        own = [c[part] for c in cells if all(holds(c[0], t) for t in rule)]
        return sum(x[0] for x in own), sum(x[1] for x in own)

    def worth(bad, good):
        return (bad + 1) / (bad + good + 2)

    rules = []
    while len(rules) < 16:
        rule, (bad, good) = [], counts([], 1)
        while good and len(rule) < 4:
            now = math.log2(worth(bad, good))
            gains = []
            for test in tests:
                b, g = counts([*rule, test], 1)
                if b:
                    gains.append((b * (math.log2(worth(b, g)) - now), -len(gains), test, b, g))
            if not gains or max(gains)[0] <= 0:
                break
            _, _, test, bad, good = max(gains)
            rule.append(test)
        if not rule:
            break
        # Drop the last conditions while the rest does as well on the other half of the labels.
        versions = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(versions, key=lambda r: (round(worth(*counts(r, 2)), 3), -len(r)))
        (bad, good), (grown_bad, grown_good) = counts(rule, 2), counts(rule, 1)
        if grown_bad + bad < MIN_COVER or worth(bad, good) < MIN_PRECISION or worth(grown_bad, grown_good) < MIN_PRECISION:
            break
        rules.append([(list(bounds)[k], side, bounds[list(bounds)[k]][bin_ - 1]) for k, side, bin_ in rule])
        cells = [c for c in cells if not all(holds(c[0], t) for t in rule)]
    return rules


def learn(stats: DataFrame, labels: DataFrame) -> list[list[tuple[str, str, float]]]:
    """Rules that tell documents of ``quality`` 0 from those of quality 1; none if there are no labels of both kinds."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(stats.where(f"NOT ({BASE_FAILED})").join(known, "doc_id").select(
        "quality", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"), *(F.expr(e).alias(m) for m, e in MEASURES.items())), "labelled")
    edges = rows.where("quality = 0").agg(*(F.percentile_approx(m, [0.02, 0.1, 0.5]) for m in MEASURES)).first()
    others = rows.where("quality <> 0").agg(*(F.percentile_approx(m, [0.01, 0.5, 0.9, 0.99]) for m in MEASURES)).first()
    if edges[0] is None or others[0] is None:
        return []
    bounds = {m: sorted({*edges[k], *others[k]})[:BINS - 1] for k, m in enumerate(MEASURES)}
    bins = [reduce(lambda a, b: a + b, ((F.col(m) >= b).cast("int") for b in own)).alias(m) for m, own in bounds.items()]
    of = [F.count_if((F.col("quality") == 0) == bad) if half is None else
          F.count_if(((F.col("quality") == 0) == bad) & (F.col("half") == half)) for half in (0, 1) for bad in (True, False)]
    table = rows.select("quality", "half", *bins).groupBy(*MEASURES).agg(*of).collect()
    n = len(MEASURES)
    return grow([(tuple(r[:n]), tuple(r[n:n + 2]), tuple(r[n + 2:])) for r in sorted(table)], bounds)


def verdict(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The list as one conditional expression: the number of the first rule that rejects a document, else null."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        tests = [F.expr(MEASURES[m]) >= x if side == ">=" else F.expr(MEASURES[m]) < x for m, side, x in rule]
        found = F.when(reduce(lambda a, b: a & b, tests), F.lit(number)).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every row with ``base_failed``, ``rule`` (the learned rule that rejects it, or null) and ``kept``.

    Null labels are ignored. Without labels of both kinds no rule is learned, and ``base_failed`` alone decides; without
    documents there are no rows.
    """
    stats = statistics(docs)
    return stats.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("rule", verdict(learn(stats, labels))).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and what the fixed and the learned rules make of them."""
    return judge(documents(spark, root), read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
