"""Reading the raw Parquet tables that feed the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import scratch_root


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: one ``<name>.parquet`` file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read table ``name`` from ``root``; with ``schema`` the file is read under that schema.

    Filters and projections applied later reach the Parquet scan, so callers read
    only the columns and row groups they use.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def all_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names and order kept: the raw-feed contract of bronze."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def text_schema(columns: list[str]) -> T.StructType:
    """A nullable all-string schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared scratch folder and read back.

    Jobs that go over a table again and again start from what is stored: neither a lost executor nor the next turn computes
    the earlier ones anew.
    """
    path = f"{scratch_root(df.sparkSession)}/strata-settled/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
