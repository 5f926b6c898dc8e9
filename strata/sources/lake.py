"""A layered lake of Parquet tables with all-or-nothing table replacement.

Each write of a table goes to a new version folder, ``<root>/<layer>/<table>/<version>``.
Spark's file committer only writes the ``_SUCCESS`` marker once every task of the
job has committed, and readers only ever open the newest version that carries the
marker. A job that stops half-way therefore leaves the previous version in place,
and a rerun simply writes another version: no table is ever seen half-written, and
a replacement may change the schema. Old versions are kept for audit and rollback;
retention is left to the operator of the storage.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")  # the tournament layers; other jobs add their own


@dataclass(frozen=True)
class RunStamp:
    """One timestamp for every table written by a run, and the run's version name."""

    ts: _dt.datetime
    tag: str

    @staticmethod
    def now() -> "RunStamp":
        ts = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        return RunStamp.at(ts)

    @staticmethod
    def at(ts: _dt.datetime) -> "RunStamp":
        """A run at ``ts``. Version names sort by run time, then by creation time."""
        return RunStamp(ts, f"{ts:%Y%m%dT%H%M%SZ}-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}")

    def column(self):
        """The run timestamp as a literal column; a naive ``ts`` is read as UTC, so the stored
        instant does not depend on the time zone of the machine that starts the run."""
        ts = self.ts if self.ts.tzinfo else self.ts.replace(tzinfo=_dt.timezone.utc)
        return F.lit(ts).cast("timestamp")


class Lake:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # -- paths -----------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        if not (layer.replace("_", "").isalnum() and name.replace("_", "").isalnum()):
            raise ValueError(f"layer and table names must be simple identifiers: {layer!r}, {name!r}")
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(conf), hpath

    def _candidates(self, layer: str, name: str):
        """(file system, version folder paths newest first) of a table, committed or not."""
        fs, base = self._fs(self.table_dir(layer, name))
        if not fs.exists(base):
            return fs, []
        folders = [st.getPath() for st in fs.listStatus(base) if st.isDirectory()]
        return fs, sorted(folders, key=lambda p: p.getName(), reverse=True)

    def _committed(self, fs, folder) -> bool:
        return fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, folders = self._candidates(layer, name)
        return sorted(f.getName() for f in folders if self._committed(fs, f))

    def current_version(self, layer: str, name: str) -> str | None:
        """The newest committed version; checks markers from the newest folder down, so a long
        history costs one listing, not one check per version."""
        fs, folders = self._candidates(layer, name)
        return next((f.getName() for f in folders if self._committed(fs, f)), None)

    def current_path(self, layer: str, name: str) -> str:
        version = self.current_version(layer, name)
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return f"{self.table_dir(layer, name)}/{version}"

    # -- reads and writes --------------------------------------------------------
    def read(self, layer: str, name: str, run: RunStamp | None = None) -> DataFrame:
        """The version of ``layer.name`` that ``run`` wrote, or without a run the newest one.

        A run that reads its own tables back stays whole while other runs write the same tables. Asking for a table that
        the run has not written is an error, never answered with another run's rows.
        """
        if run is None:
            return self.spark.read.format(self.fmt).load(self.current_path(layer, name))
        path = f"{self.table_dir(layer, name)}/{run.tag}"
        if not self._committed(*self._fs(path)):
            raise FileNotFoundError(f"run {run.tag} has not written {layer}.{name} under {self.root}")
        return self.spark.read.format(self.fmt).load(path)

    def last_complete_run(self, layer: str, names: list[str]) -> RunStamp | None:
        """The newest run that has written all of the named tables; None if there is none."""
        common = set.intersection(*(set(self.versions(layer, name)) for name in names))
        return RunStamp(_dt.datetime.strptime(max(common).split("-")[0], "%Y%m%dT%H%M%SZ"), max(common)) if common else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def view_name(self, layer: str, name: str, run: RunStamp | None = None) -> str:
        """The SQL name of a table; a run's own version has a name of its own."""
        return f"{layer}_{name}" + (f"_{run.tag.replace('-', '_')}" if run else "")

    def register_view(self, layer: str, name: str, run: RunStamp | None = None) -> str:
        """Expose a table, in the version that ``run`` wrote or the newest one, to SQL; returns the view's name."""
        view = self.view_name(layer, name, run)
        self.read(layer, name, run).createOrReplaceTempView(view)
        return view

    def register_views(self, layers: list[str] | None = None) -> list[str]:
        """Expose the current version of every table as a temporary view ``<layer>_<table>``,
        so SQL can read it by name (``spark.table`` or ``SELECT ... FROM gold_team_performance``)."""
        return [self.register_view(layer, name) for layer in layers or list(LAYERS) for name in self.tables(layer)]

    def tables(self, layer: str) -> list[str]:
        """Names of the tables of ``layer`` that have a committed version."""
        fs, base = self._fs(f"{self.root}/{layer}")
        if not fs.exists(base):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()]
        return sorted(n for n in names if self.current_version(layer, n) is not None)

    def audit(self, layers: list[str] | None = None) -> DataFrame:
        """(layer, table_name, rows) of the current version of every table, in one Spark job."""
        parts = [
            self.read(layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
            for layer in (layers or list(LAYERS)) for name in self.tables(layer)
        ]
        if not parts:
            raise FileNotFoundError(f"no tables under {self.root}")
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def write(self, df: DataFrame, layer: str, name: str, run: RunStamp, partition_by: list[str] | None = None,
              metrics: list | None = None) -> int | dict:
        """Replace ``layer.name`` with ``df`` and return the number of rows written.

        The count, and any extra aggregate ``metrics`` (then a dict is returned), are
        observed while the rows are written, so they cost no extra scan. The observation
        sits at the top of the write plan, in the job's final stage, where Spark applies a
        partition's metrics once even when tasks are retried after an executor is lost.
        """
        observation = Observation(f"{layer}_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"), *(metrics or []))
        writer = counted.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.table_dir(layer, name)}/{run.tag}")
        observed = observation.get
        return dict(observed) if metrics else int(observed["rows"])
