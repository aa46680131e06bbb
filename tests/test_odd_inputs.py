"""Odd inputs that once stopped a job or lost data; all are made up here."""

import numpy as np
import pytest

from scanvox.functions.features import voxel_index
from scanvox.plans import  ply, scan_points, streams

POINT = '{"x": NaN, "y": 1, "z": 1, "intensity": 1, "classification": 1, "note": "%s"}'


@pytest.fixture()
def landed(spark, tmp_path):
    """A messages table that is a folder of several part files."""
    rows = [("lidar-stream", 0, k, None, v) for k, v in enumerate(
        [POINT % ("n" * 300_000), '{"x": 1, "y": 1, "z": 1, "intensity": 1, "classification": 1, "X": 2}', "{broken"])]
    rows.append(("lidar-metadata", 0, 9, None, '{"r": 1, "g": 2, "b": 3, "position": NaN}'))
    schema = "topic string, partition int, offset bigint, timestamp timestamp, value string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/lidar_messages.parquet")
    return str(tmp_path)


def test_streams_read_a_folder_table(spark, landed):
    assert streams.stream_source(spark, landed).count() == 3
    assert {(r.offset, r.branch) for r in streams.stream_clean_split(spark, landed).collect()} == {
        (0, "dirty"), (1, "clean"), (2, "dirty")}


def cloud(properties, count, body=b""):
    head = ["ply", "format binary_little_endian 1.0", f"element vertex {count}", *properties, "end_header", ""]
    return "\n".join(head).encode() + body


@pytest.fixture()
def scans(spark, tmp_path):
    """One good file beside damaged ones, a shared stem, a list property and a very long header."""
    xyz = ["property double x", "property double y", "property double z"]
    body = np.array([[1, 2, 3], [4, 5, 6]], "<f8").tobytes()
    ascii_list = "\n".join(["ply", "format ascii 1.0", "element vertex 2", *xyz, "property list uchar int echoes", "end_header",
                            "1 2 3 2 7 8", "4 5 6 0", ""]).encode()
    files = {"a/good.ply": cloud(xyz, 2, body), "b/good.ply": cloud(xyz, 2, body[:10]),
             "twice.ply": cloud(xyz + xyz[:1], 2, body), "huge.ply": cloud(xyz, 10 ** 20, body), "bare.ply": cloud([], 5),
             "lists.ply": ascii_list,
             "long.ply": cloud(["comment " + "c" * 70_000, *xyz, "property double gps_time"], 1, np.arange(4.0).tobytes())}
    rows = [(f"file:/landing/{k}", None, len(v), bytearray(v)) for k, v in files.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary").write.parquet(
        f"{tmp_path}/ply_files.parquet")
    return str(tmp_path)


def test_damaged_headers_are_reported_and_others_go_on(spark, scans):
    status = {r.path.removeprefix("file:/landing/"): r.status for r in ply.ingest_ply_files(spark, scans).collect()}
    assert {k for k, v in status.items() if v == "ok"} == {"a/good.ply", "lists.ply", "long.ply"} and len(status) == 7
    assert ply.ply_scan(spark, scans).count() == 5
    assert tuple(ply.ingest_report(spark, scans).first()) == (7, 3, False)
    assert ply.scan_to_voxels(spark, scans).columns[0] == "voxel_id"


def test_ingested_tables_hold_all_properties(spark, scans, tmp_path):
    files = ply._files(spark, scans)
    ply.write_point_tables(spark, ply.scan_files(files), ply.file_report(files), f"{tmp_path}/out")
    table = lambda name: [r.asDict() for r in spark.read.parquet(f"{tmp_path}/out/{name}.parquet").orderBy("vertex_index").collect()]
    assert table("good") == [{"vertex_index": 0, "x": 1.0, "y": 2.0, "z": 3.0}, {"vertex_index": 1, "x": 4.0, "y": 5.0, "z": 6.0}]
    assert [r["echoes"] for r in table("lists")] == [[7, 8], []]
    assert table("long") == [{"vertex_index": 0, "x": 0.0, "y": 1.0, "z": 2.0, "gps_time": 3.0}]


def test_voxel_table_is_replaced(spark, small, tmp_path):
    first = scan_points.voxel_parquet_sink(spark, small, f"{tmp_path}/v").count()
    assert scan_points.voxel_parquet_sink(spark, small, f"{tmp_path}/v").count() == first > 0


def test_voxel_just_inside_the_half(spark):
    values = [-0.049999999999999996, 0.049999999999999996, -0.05, 0.05, -0.25, 0.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(voxel_index("x")).collect()] == [0, 0, -1, 1, -3, 3]
