"""Routing, capping, message building and ordering of published tables."""

import json
import math
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from scanvox.operators import publish as PB
from scanvox.plans import publish as plans
from tests.oracle import check


def _stem_name(source_file):
    name = source_file.rsplit("/", 1)[-1]
    return (name.rsplit(".", 1)[0] if "." in name else name) + ".parquet"


def _topic(file_name):
    return "lidar-metadata" if ("metadata" in file_name or "colorscale" in file_name) else "lidar-stream"


@pytest.mark.parametrize("table", ["odd", "medium"])
def test_cap_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    check(plans.cap_rows_per_file(spark, folder), folder, plans.CAP_ROWS_PER_FILE_SQL)


@pytest.mark.parametrize("n", [1, 7, 100])
def test_cap_small_n_matches_brute_force(spark, odd, n):
    pdf = pd.read_parquet(f"{odd}/scan_points.parquet", columns=["source_file", "vertex_index"])
    want = Counter()
    for f, g in pdf.groupby("source_file"):
        rows = sorted(g.vertex_index.tolist())
        if _topic(_stem_name(f)) == "lidar-stream":
            rows = rows[:n]
        want.update((f, v) for v in rows)
    got = Counter(tuple(r) for r in plans.cap_rows_per_file(spark, odd, n).collect())
    assert got == want


def test_cap_splits_buckets_exactly(spark):
    # Many copies and a bucket edge falling inside a run of equal rows.
    rows = [("a/f.ply", v) for v in range(50) for _ in range(3)] + [("b/g_metadata.ply", v) for v in range(9)]
    df = spark.createDataFrame(rows, "source_file string, vertex_index bigint")
    from scanvox.operators.ranking import first_n_per_group
    got = Counter(tuple(r) for r in first_n_per_group(df, "source_file", "vertex_index", 10, width=4).collect())
    kept = [v for (f, v), c in got.items() for _ in range(c) if f == "a/f.ply"]
    assert sorted(kept) == sorted([v for v in range(50) for _ in range(3)])[:10]
    capped = Counter(tuple(r) for r in PB.cap_rows_per_file(df, 10).collect())
    assert sum(c for (f, _), c in capped.items() if f == "b/g_metadata.ply") == 9


@pytest.mark.parametrize("table", ["odd", "medium"])
def test_publish_order_matches_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    check(plans.publish_order(spark, folder), folder, plans.PUBLISH_ORDER_SQL)


def test_capped_positions_skip_the_rows_past_the_cap(spark):
    from scanvox.operators.ranking import global_position
    rows = [(k, v) for k in "abc" for v in range(0, 40, 3)] + [("b", 3)]
    df = spark.createDataFrame(rows, "k string, v long")
    found = global_position(df, "k", "v", width=4, n=5, capped=df.k != "c").collect()
    kept = sorted(r for r in rows if r[0] == "a")[:5] + sorted(r for r in rows if r[0] == "b")[:5] + [r for r in rows if r[0] == "c"]
    assert [(r.k, r.v) for r in sorted(found, key=lambda r: r.seq)] == kept
    assert sorted(r.seq for r in found) == list(range(len(kept)))


def test_global_position_across_buckets(spark):
    from scanvox.operators.ranking import global_position
    rows = [(k, v) for k in ("b", "a") for v in (5, 1, 9, 1, 300, 2)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    out = sorted((r.seq, r.k, r.v) for r in global_position(df, "k", "v", width=4).collect())
    assert [s for s, _, _ in out] == list(range(len(rows)))
    assert [(k, v) for _, k, v in out] == sorted(rows)


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) if isinstance(a, float) and math.isnan(a) else a == b


def test_messages_carry_stored_values(spark, odd):
    stored = {}
    for r in pq.read_table(f"{odd}/scan_points.parquet").to_pylist():
        want = {k: float(r[k]) for k in PB.POINT_PROPERTIES if r[k] is not None}
        stored.setdefault((r["source_file"], r["vertex_index"]), []).append(want)
    rows = plans.publish_messages(spark, odd).collect()
    assert rows
    for m in rows:
        got = {k: float(v) for k, v in json.loads(m.value).items()}
        assert m.topic == _topic(_stem_name(m.source_file))
        assert any(got.keys() == w.keys() and all(_same(got[k], w[k]) for k in w)
                   for w in stored[(m.source_file, m.vertex_index)]), m.value
    for r in plans.union_messages(spark, odd).collect():
        assert r["keys"] is not None and r["keys"] == sorted(r["keys"]) and {"x", "y", "z"} <= set(r["keys"])


def test_route_files(spark, medium):
    routes = {r.file_name: r.topic for r in plans.route_files(spark, medium).collect()}
    names = {_stem_name(r.source_file) for r in
             spark.read.parquet(f"{medium}/scan_points.parquet").select("source_file").distinct().collect()}
    assert names <= set(routes)
    for name, topic in routes.items():
        assert topic == _topic(name)
    assert routes.get("L00002_Metadata.parquet", "lidar-stream") == "lidar-stream"


def test_publish_report_delivers_everything(spark, odd):
    report = plans.publish_report(spark, odd).collect()
    assert report
    for r in report:
        assert r.rows_delivered == r.rows_selected and r.rows_failed == 0
        assert r.rows_selected <= r.rows_available
    sent = plans.publish_scan_messages(spark, odd)
    assert sent.count() == sum(r.rows_delivered for r in report)


@pytest.mark.parametrize("table", ["odd", "medium"])
@pytest.mark.parametrize("name", ["route_files", "union_messages"])
def test_routes_and_keys_match_sql(spark, request, table, name):
    folder = request.getfixturevalue(table)
    sql = {"route_files": plans.ROUTE_FILES_SQL, "union_messages": plans.UNION_MESSAGES_SQL}[name]
    check(getattr(plans, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("n", [1, 100])
def test_report_selected_rows_equal_the_cap(spark, odd, n):
    from pyspark.sql import functions as F
    report = {r.file_name: r.rows_selected for r in plans.publish_report_of(spark, odd, n, None).collect()}
    capped = PB.cap_rows_per_file(spark.read.parquet(f"{odd}/scan_points.parquet"), n)
    counts = capped.groupBy(PB.table_name(F.col("source_file")).alias("f")).agg(F.count(F.lit(1)).alias("c"))
    for r in counts.collect():
        assert report[r.f] == r.c
