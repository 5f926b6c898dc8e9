"""Where stored tables go: the session's shared folder, or a private folder for a local session without one."""

import os
import subprocess
import sys
import tempfile

from strata.session import lake_root, scratch_root

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_shared_folder_comes_from_the_session(spark):
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert scratch_root(spark) == shared.rstrip("/")
    assert lake_root(spark) == spark.conf.get("strata.lake.root")


def test_local_session_without_a_shared_folder_gets_a_private_one():
    empty_conf = tempfile.mkdtemp(prefix="run-")  # no spark-defaults.conf here
    code = (
        "from pyspark.sql import SparkSession\n"
        "from strata.session import scratch_root, lake_root\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "a = scratch_root(s); b = scratch_root(s)\n"
        "assert a == b and lake_root(s) == a + '/strata-lake', (a, b)\n"
        "assert s.sparkContext.getCheckpointDir() is not None\n"
        "print('ok')\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf, PYTHONPATH=ROOT)
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=240)
    assert out.returncode == 0 and "ok" in out.stdout, out.stderr[-2000:]
