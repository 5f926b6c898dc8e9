"""The load log: one row per file delivered to a landing area, checked by five rules before loading.

Rules in order: a readable date, a known two-letter country, a '.csv' file name, a
positive record count and a known status. Except for the date, a NULL value passes
its rule (the comparison is unknown), so required columns are checked separately by
the column contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import null_column_names
from strata.functions.text import parse_date_formats
from strata.operators import quality as Q
from strata.session import lake_root
from strata.sources.csv import read_csv
from strata.sources.lake import Lake, RunStamp
from strata.sources.tables import read_table

LOG_COLUMNS = ["load_id", "load_date", "country", "file_name", "records", "status"]
EXPECTED_COLUMNS = ["load_date", "country", "file_name", "records", "status"]
COUNTRIES = ["MX", "US", "BR"]
STATUSES = ["OK", "ERROR"]
HIGH_VOLUME_THRESHOLD = 20000


# The log's declared schema: the load id is required, every other field may be missing.
LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType(), nullable=False),
    T.StructField("load_date", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("status", T.StringType()),
])


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the log from headered CSV under its declared schema (no inference pass).

    File sources do not enforce non-nullable fields; ``required_nulls`` reports them.
    """
    return read_csv(spark, path, schema=LOG_SCHEMA, multiline=True)


def required_nulls(df: DataFrame, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """(column_name, null_count) for the schema's non-nullable fields, in one pass."""
    required = [f.name for f in schema.fields if not f.nullable]
    report = Q.check_contract(df.select(*required), required)
    return report.select("column_name", "null_count")


def load_log_rules() -> list[Q.Rule]:
    """The five load-log rules, in gate order."""
    return [
        Q.Rule("valid_date", parse_date_formats("load_date").isNull()),
        Q.Rule("country_code", ~F.col("country").isin(COUNTRIES) | (F.length("country") != 2)),
        Q.Rule("file_suffix", ~F.col("file_name").endswith(".csv")),
        Q.Rule("positive_records", F.col("records") <= 0),
        Q.Rule("allowed_status", ~F.col("status").isin(STATUSES)),
    ]


def rule(name: str) -> Q.Rule:
    """The load-log rule of that name."""
    return next(r for r in load_log_rules() if r.name == name)


def enriched(log: DataFrame) -> DataFrame:
    """Every row plus the load year and the record count in thousands."""
    return log.withColumns({
        "load_year": F.year(parse_date_formats("load_date")),
        "records_thousands": F.col("records") / F.lit(1000.0),
    })


def by_country(log: DataFrame) -> DataFrame:
    """Files and total records per country."""
    return log.groupBy("country").agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("total_records"))


def by_status(log: DataFrame) -> DataFrame:
    """Files per status."""
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("files"))


def by_day(log: DataFrame) -> DataFrame:
    """Files per load day read from either accepted date format."""
    day = parse_date_formats("load_date").alias("load_day")
    return log.groupBy(day).agg(F.count(F.lit(1)).alias("files"))


def high_volume(log: DataFrame, threshold: int = HIGH_VOLUME_THRESHOLD) -> DataFrame:
    """Countries whose records total more than ``threshold``."""
    totals = log.groupBy("country").agg(F.sum("records").alias("total_records"))
    return totals.filter(F.col("total_records") > threshold)


def open_failures(log: DataFrame) -> DataFrame:
    """Files whose latest finished load failed: their last good load and the failed ones since, by load id.

    A file is a country and a file name; a NULL country is one of its own. Rows with one load id are copies of one load.
    """
    file = ["country", "file_name"]
    loads = log.filter(F.col("file_name").isNotNull() & F.col("status").isin(STATUSES)).select(*file, "load_id", "status")
    good = loads.filter(F.col("status") == "OK").groupBy(*file).agg(F.max("load_id").alias("last_ok_load")).alias("g")
    failed = loads.filter(F.col("status") == "ERROR").select(*file, "load_id").distinct().alias("f")
    same = F.col("f.country").eqNullSafe(F.col("g.country")) & (F.col("f.file_name") == F.col("g.file_name"))
    since = failed.join(good, same, "left").filter("last_ok_load IS NULL OR load_id > last_ok_load")
    return since.groupBy("f.country", "f.file_name").agg(
        F.max("last_ok_load").alias("last_ok_load"), F.min("load_id").alias("first_failed_load"),
        F.max("load_id").alias("last_failed_load"), F.count(F.lit(1)).alias("failed_loads"))


def log_table(spark: SparkSession, root: str) -> DataFrame:
    """The load log under ``root``."""
    return read_table(spark, root, "load_log")


def _rule_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Q.violations(log_table(spark, root), rule(name))

    job.__name__ = f"run_rule_{name}"
    job.__doc__ = f"Load-log rows that break the {name} rule, all columns unchanged."
    return job


run_rule_valid_date = _rule_job("valid_date")
run_rule_country_code = _rule_job("country_code")
run_rule_file_suffix = _rule_job("file_suffix")
run_rule_positive = _rule_job("positive_records")
run_rule_allowed_status = _rule_job("allowed_status")


def load_if_valid(log: DataFrame, lake: Lake, run: RunStamp, fail_fast: bool = True,
                  expected: Sequence[str] = LOG_COLUMNS) -> int:
    """Store the log in silver only if its columns are as ``expected`` and every rule passes; returns rows stored.

    A missing or extra column stops the load first. With ``fail_fast`` the first broken rule
    stops it; otherwise one error names every broken rule. Nothing is written when the load stops.
    """
    Q.enforce_contract(Q.check_contract(log.limit(0), expected))
    report = Q.validate(log, load_log_rules())
    if fail_fast:
        Q.gate(report)
    else:
        Q.enforce(report)
    return lake.write(log, "silver", "load_log", run)


def load_in_two_attempts(log: DataFrame, lake: Lake) -> list[tuple[int, str, int, str, int]]:
    """Offer the whole log, then the rows that break no rule; rows that do are stored in ``load_log_quarantine``.

    Returns (attempt, outcome, offered rows, broken rules, rows in the target afterwards). A log with a missing or extra column
    is stopped both times: without its columns the rules can't tell its rows apart, so the second attempt offers them all.
    """
    attempts = []
    for attempt in (1, 2):
        offered, broken, outcome = log, (), "stored"
        if attempt == 2 and set(log.columns) == set(LOG_COLUMNS):
            flagged = log.withColumn("broken_rules", Q.broken_rules(load_log_rules()))
            lake.write(flagged.filter("broken_rules <> ''"), "silver", "load_log_quarantine", RunStamp.now())
            offered = flagged.filter("broken_rules = ''").drop("broken_rules")
        try:
            load_if_valid(offered, lake, RunStamp.now(), fail_fast=False)
        except Q.DataQualityError as error:
            broken, outcome = error.rules, "stopped"
        stored = lake.read("silver", "load_log").count() if lake.exists("silver", "load_log") else 0
        attempts.append((attempt, outcome, offered.count(), ", ".join(broken), stored))
    return attempts


def run_load_log_gated_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the log behind its gate into a new lake: all of it if it is clean, else the rows that pass."""
    lake = Lake(spark, f"{lake_root(spark)}/gated-{RunStamp.now().tag}")
    return spark.createDataFrame(load_in_two_attempts(log_table(spark, root), lake),
                                 "attempt int, outcome string, offered_rows long, broken_rules string, stored_rows long")


def run_load_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each rule from one pass; ``strata.operators.quality.enforce`` raises on it."""
    return Q.validate(log_table(spark, root), load_log_rules())


def run_gate_first_failure(spark: SparkSession, root: str) -> DataFrame:
    """The first broken rule, or no row; ``strata.operators.quality.gate`` stops a load on it."""
    return Q.first_failure(Q.validate(log_table(spark, root), load_log_rules()))


def run_schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """The log's column names checked against the expected set, with NULL counts."""
    return Q.check_contract(log_table(spark, root), EXPECTED_COLUMNS)


def run_loads_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every load with its year and records in thousands."""
    return enriched(log_table(spark, root))


def run_loads_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered and total records per country."""
    return by_country(log_table(spark, root))


def run_loads_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Files per status."""
    return by_status(log_table(spark, root))


def run_loads_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files per load day, oldest first, the unreadable day first of all."""
    return by_day(log_table(spark, root)).orderBy(F.col("load_day").asc_nulls_first())


def run_open_load_failures(spark: SparkSession, root: str) -> DataFrame:
    """Files that still need a new delivery."""
    return open_failures(log_table(spark, root))


def run_high_volume_countries(spark: SparkSession, root: str, threshold: int = HIGH_VOLUME_THRESHOLD) -> DataFrame:
    """Countries whose records total more than the threshold, largest first."""
    return high_volume(log_table(spark, root), threshold).orderBy(
        F.col("total_records").desc(), F.col("country").asc_nulls_last())


# -- expected results as DuckDB SQL, used by the tests to check the jobs above -------
_SQL_DATE = ("coalesce(CASE WHEN regexp_matches(load_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
             "THEN TRY_CAST(try_strptime(load_date, '%Y-%m-%d') AS DATE) END, "
             "CASE WHEN regexp_matches(load_date, '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') "
             "THEN TRY_CAST(try_strptime(load_date, '%Y/%m/%d') AS DATE) END)")
_SQL_RULES = [
    ("valid_date", f"{_SQL_DATE} IS NULL"),
    ("country_code", "country NOT IN ('MX', 'US', 'BR') OR length(country) <> 2"),
    ("file_suffix", "NOT ends_with(file_name, '.csv')"),
    ("positive_records", "records <= 0"),
    ("allowed_status", "status NOT IN ('OK', 'ERROR')"),
]
_LOG = ", ".join(LOG_COLUMNS)

RULE_VALID_DATE_SQL = f"SELECT {_LOG} FROM load_log WHERE {_SQL_RULES[0][1]}"
RULE_COUNTRY_CODE_SQL = f"SELECT {_LOG} FROM load_log WHERE {_SQL_RULES[1][1]}"
RULE_FILE_SUFFIX_SQL = f"SELECT {_LOG} FROM load_log WHERE {_SQL_RULES[2][1]}"
RULE_POSITIVE_SQL = f"SELECT {_LOG} FROM load_log WHERE {_SQL_RULES[3][1]}"
RULE_ALLOWED_STATUS_SQL = f"SELECT {_LOG} FROM load_log WHERE {_SQL_RULES[4][1]}"

LOAD_LOG_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS rule, CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations "
    "FROM load_log" for i, (name, pred) in enumerate(_SQL_RULES))

GATE_FIRST_FAILURE_SQL = (f"SELECT * FROM ({LOAD_LOG_VALIDATION_SQL}) WHERE violations > 0 "
                          "ORDER BY position LIMIT 1")

LOAD_LOG_GATED_LOAD_SQL = f"""
WITH b AS (SELECT coalesce(string_agg(rule, ', ' ORDER BY position) FILTER (WHERE violations > 0), '') AS broken
           FROM ({LOAD_LOG_VALIDATION_SQL})),
n AS (SELECT count(*) AS offered, count(*) FILTER (WHERE NOT ({" OR ".join(f"coalesce({p}, FALSE)" for _, p in _SQL_RULES)})) AS clean
      FROM load_log)
SELECT 1 AS attempt, CASE WHEN broken = '' THEN 'stored' ELSE 'stopped' END AS outcome, CAST(offered AS BIGINT) AS offered_rows,
       broken AS broken_rules, CAST(CASE WHEN broken = '' THEN offered ELSE 0 END AS BIGINT) AS stored_rows FROM b, n
UNION ALL SELECT 2, 'stored', CAST(clean AS BIGINT), '', CAST(clean AS BIGINT) FROM n
"""

SCHEMA_CONTRACT_SQL = """
SELECT 'load_id' AS column_name, 'extra' AS status, CAST(count(*) FILTER (WHERE load_id IS NULL) AS BIGINT) AS null_count FROM load_log
UNION ALL SELECT 'load_date', 'present', CAST(count(*) FILTER (WHERE load_date IS NULL) AS BIGINT) FROM load_log
UNION ALL SELECT 'country', 'present', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM load_log
UNION ALL SELECT 'file_name', 'present', CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) FROM load_log
UNION ALL SELECT 'records', 'present', CAST(count(*) FILTER (WHERE records IS NULL) AS BIGINT) FROM load_log
UNION ALL SELECT 'status', 'present', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM load_log
"""

LOADS_ENRICHED_SQL = (f"SELECT {_LOG}, CAST(year({_SQL_DATE}) AS INTEGER) AS load_year, "
                      "records / 1000.0 AS records_thousands FROM load_log")
LOADS_BY_COUNTRY_SQL = ("SELECT country, CAST(count(*) AS BIGINT) AS files, CAST(sum(records) AS BIGINT) AS total_records "
                        "FROM load_log GROUP BY country")
LOADS_BY_STATUS_SQL = "SELECT status, CAST(count(*) AS BIGINT) AS files FROM load_log GROUP BY status"
LOADS_BY_DAY_SQL = (f"SELECT {_SQL_DATE} AS load_day, CAST(count(*) AS BIGINT) AS files FROM load_log "
                    "GROUP BY load_day ORDER BY load_day NULLS FIRST")
HIGH_VOLUME_COUNTRIES_SQL = ("SELECT country, CAST(sum(records) AS BIGINT) AS total_records FROM load_log "
                             "GROUP BY country HAVING sum(records) > 20000 ORDER BY total_records DESC, country")


# -- single-operator views of the log ----------------------------------------------------------------
def run_null_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Every load with the names of its empty (NULL) columns, in column order; '' when complete."""
    return log_table(spark, root).select("load_id", null_column_names(EXPECTED_COLUMNS).alias("missing_columns"))


def run_table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Store the log, then replace it with its enriched form; the stored table takes the new schema."""
    lake, first, second = Lake(spark, lake_root(spark)), RunStamp.now(), RunStamp.now()
    lake.write(log_table(spark, root), "silver", "load_log", first)
    lake.write(enriched(lake.read("silver", "load_log", first)), "silver", "load_log", second)
    return lake.read("silver", "load_log", second)


NULL_COLUMN_NAMES_SQL = ("SELECT load_id, concat_ws(', ', " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in EXPECTED_COLUMNS) + ") AS missing_columns FROM load_log")
TABLE_OVERWRITE_SQL = LOADS_ENRICHED_SQL

OPEN_LOAD_FAILURES_SQL = """
WITH l AS (SELECT DISTINCT country, file_name, load_id, status FROM load_log WHERE file_name IS NOT NULL AND status IN ('OK', 'ERROR')),
o AS (SELECT *, max(load_id) FILTER (WHERE status = 'OK') OVER (PARTITION BY country, file_name) AS ok FROM l)
SELECT country, file_name, any_value(ok) AS last_ok_load, min(load_id) AS first_failed_load, max(load_id) AS last_failed_load,
  count(*) AS failed_loads
FROM o WHERE status = 'ERROR' AND load_id > coalesce(ok, load_id - 1) GROUP BY country, file_name
"""
