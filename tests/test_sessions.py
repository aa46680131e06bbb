"""Sessions from the stream's stored counts against a plain walk over all messages."""

import datetime

import pytest
from scanvox.sources.messages import MESSAGE_SCHEMA, MessageSource
from scanvox.sources.tables import read_table
from scanvox.streaming.cleaner import run_until_caught_up
from scanvox.streaming.sessions import read_cells, sessions, start_cells
from tests.message_model import decide


def expected(rows, gap=60):
    """``rows`` holds (partition, offset, timestamp, value)."""
    once = {(p, o): (t, *decide(v)) for p, o, t, v in rows}
    found = []
    for t, reason, fields in sorted(once.values(), key=lambda m: m[0]):
        if not found or (t - found[-1][1]).total_seconds() > gap:
            found.append([t, t, 0, 0, []])
        found[-1][1] = t
        found[-1][2] += 1
        if reason == "valid":
            found[-1][3] += 1
            found[-1][4].append(fields[:2])
    side = lambda points, k, f: f(p[k] for p in points) if points else None
    return [(a, b, n, ok, n - ok, side(p, 0, min), side(p, 0, max), side(p, 1, min), side(p, 1, max)) for a, b, n, ok, p in found]


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_table(spark, odd, "lidar_messages").where("topic = 'lidar-stream'")


def test_arrival_in_any_order_with_repeats_and_restarts(spark, raw, tmp_path):
    want = expected(map(tuple, raw.select("partition", "offset", "timestamp", "value").collect()))
    landing, store = f"{tmp_path}/landing", f"{tmp_path}/cells"
    source = MessageSource(folder=landing, max_files_per_trigger=1)
    for part in ("offset % 3 = 2", "offset % 3 >= 1", "offset % 2 = 0", "true"):
        raw.where(part).coalesce(2).write.mode("append").parquet(landing)
        run_until_caught_up([start_cells(spark, source, store, f"{tmp_path}/checkpoint", True)])
    assert found(sessions(read_cells(spark, store))) == want


def test_a_late_message_joins_two_sessions(spark, tmp_path):
    at = lambda s: datetime.datetime(2026, 3, 2, 10, 0, 0) + datetime.timedelta(seconds=s)
    landing, store = f"{tmp_path}/landing", f"{tmp_path}/cells"
    counts = []
    for offset, second in enumerate([0, 60, 180, 240.000001, 120]):
        spark.createDataFrame([("lidar-stream", 0, offset, at(second), None)], MESSAGE_SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up([start_cells(spark, MessageSource(folder=landing), store, f"{tmp_path}/checkpoint", True)])
        counts.append([r.messages for r in sessions(read_cells(spark, store)).orderBy("session_start").collect()])
    assert counts == [[1], [2], [2, 1], [2, 1, 1], [4, 1]]
