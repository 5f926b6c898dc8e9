"""The command-line runner finds every job and runs one into a new folder."""

import os
import tempfile

from strata.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    assert {"team_performance", "tournament_refresh", "sales_validation_run", "load_log_validation",
            "seller_sales_report", "quarantine_release", "player_history", "group_tables", "sales_drift"} <= set(found)


def test_run_writes_the_result(spark, data_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "summary")
    assert main(["run", "tournament_summary", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["run", "no_such_job", "."]) == 2
    assert "unknown job" in capsys.readouterr().err


def test_audit_lists_current_tables(spark, capsys):
    from strata.sources.lake import Lake, RunStamp

    root = tempfile.mkdtemp(prefix="run-")
    Lake(spark, root).write(spark.range(3), "gold", "numbers", RunStamp.now())
    assert main(["audit", root]) == 0
    out = capsys.readouterr().out
    assert "numbers" in out and "gold" in out
