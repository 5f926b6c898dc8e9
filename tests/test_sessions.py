"""User sessions over a stream that stops and goes on. The events are made up for the tests."""

import datetime as dt
import os
import tempfile

from strata.streaming import sessions as S
from strata.streaming.sources import file_stream

SCHEMA = "event_id long, user_id long, ts timestamp_ntz, event_type string"


def at(hour, minute=0, micro=0):
    return dt.datetime(2024, 3, 31) + dt.timedelta(hours=hour, minutes=minute, microseconds=micro)


def test_late_events_join_sessions(spark):
    base = tempfile.mkdtemp(prefix="run-")
    landing, table, checkpoint = (os.path.join(base, name) for name in ("landing", "slots", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        S.track_sessions(file_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema), table, checkpoint)
        return sorted((r.user_id, r.session_start, r.session_end, r.events, r.event_types) for r in S.sessions(spark, table).collect())

    found = arrive((1, 7, at(0), "view"), (2, 7, at(12), "buy"), (3, 8, at(1), None), (4, None, at(1), "view"), (5, 7, None, "view"))
    assert found == [(7, at(0), at(0), 1, ["view"]), (7, at(12), at(12), 1, ["buy"]), (8, at(1), at(1), 1, [])]
    # A late event closes the gap; the first one is delivered again, with another type.
    found = arrive((6, 7, at(6), "click"), (1, 7, at(0), "open"), (7, 8, at(9), "view"), (8, 8, at(17, 0, 1), "view"))
    assert found == [(7, at(0), at(12), 3, ["buy", "click", "open", "view"]), (8, at(1), at(9), 2, ["view"]),
                     (8, at(17, 0, 1), at(17, 0, 1), 1, ["view"])]
