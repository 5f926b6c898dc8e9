"""Session helpers: a tuned local session for command-line use, and the shared scratch folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "strata.lake.root"
SCRATCH_KEY = "strata.scratch.root"


def build_session(app: str = "strata", master: str | None = None, partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster the master, memory and shared checkpoint folder come from the
    cluster's own configuration; only the knobs below are set here.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must see this folder, so it is read from the session. Only a
    local session without the setting gets a fresh private folder, which is then
    also registered as the checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir") or _conf(spark, SCRATCH_KEY)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    # spark.checkpoint.dir cannot change in a running session; remember the folder under our own key.
    spark.conf.set(SCRATCH_KEY, root)
    return root


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables.

    ``strata.lake.root`` wins; otherwise the lake lives under the shared scratch folder.
    """
    root = _conf(spark, LAKE_ROOT_KEY)
    if root:
        return root.rstrip("/")
    return scratch_root(spark) + "/strata-lake"
