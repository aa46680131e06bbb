"""PLY decoding: round trips through every encoding, split sizes and bad files."""

import struct

import numpy as np
import pytest
from scanvox.plans import ply as plans

PROPS = [("x", "double"), ("y", "double"), ("z", "double"), ("intensity", "float"),
         ("red", "uchar"), ("green", "uchar"), ("blue", "uchar"), ("classification", "uchar")]
CODES = {"double": "d", "float": "f", "uchar": "B", "int": "i"}
NAMES = [n for n, _ in PROPS]


def pick(row, props):
    return [row[NAMES.index(n)] for n, _ in props]


def make_rows(n, seed=0):
    rng = np.random.default_rng(seed)
    return [(float(rng.integers(-2000000, 2000000)) / 1000, float(rng.integers(-2000000, 2000000)) / 1000,
             0.25 * i, float(np.float32(rng.random() * 65535)), int(rng.integers(0, 256)),
             int(rng.integers(0, 256)), int(rng.integers(0, 256)), int(rng.integers(0, 12))) for i in range(n)]


def encode(rows, fmt="binary_little_endian", props=PROPS, faces=0, truncate=0):
    head = ["ply", f"format {fmt} 1.0", "comment made up for the test", f"element vertex {len(rows)}"]
    head += [f"property {t} {n}" for n, t in props]
    if faces:
        head += [f"element face {faces}", "property list uchar int vertex_indices"]
    head.append("end_header")
    data = ("\n".join(head) + "\n").encode()
    if fmt == "ascii":
        body = "".join(" ".join(repr(v) if isinstance(v, float) else str(v) for v in pick(r, props)) + "\n"
                       for r in rows)
        body += "".join("3 0 1 2\n" for _ in range(faces))
        data += body.encode()
    else:
        order = "<" if fmt == "binary_little_endian" else ">"
        code = order + "".join(CODES[t] for _, t in props)
        data += b"".join(struct.pack(code, *pick(r, props)) for r in rows)
        data += b"".join(struct.pack(order + "Biii", 3, 0, 1, 2) for _ in range(faces))
    return data[:len(data) - truncate] if truncate else data


def files_df(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


def test_stored_ply_files(spark, medium):
    report = {r.path: r for r in plans.file_report(plans._files(spark, medium)).collect()}
    decoded = plans.ply_scan(spark, medium).groupBy("path").count().collect()
    for r in decoded:
        assert report[r.path].status == "ok" and report[r.path].vertices == r["count"]
    summary = plans.ingest_report(spark, medium).first()
    assert summary.files == len(report)
    assert summary.converted == sum(r.status == "ok" for r in report.values())
    assert summary.success == (summary.files > 0 and summary.converted == summary.files)


def test_properties_named_like_other_columns_are_written(spark, tmp_path):
    names = ["x", "X", "path", "vertex_index", "file_name", "row_index", "a`b", "x_2"]
    head = "ply\nformat binary_little_endian 1.0\nelement vertex 2\n" + "".join(f"property int {n}\n" for n in names) + "end_header\n"
    odd = head.encode() + struct.pack(f"<{2 * len(names)}i", *range(2 * len(names)))
    scans = plans.scan_files(files_df(spark, {"odd.ply": odd, "good.ply": encode(make_rows(5))}))
    tables = plans.write_point_tables(spark, scans, plans.report_of(scans), f"{tmp_path}/out")
    assert {r.file_name: r.vertices for r in tables.collect()} == {"odd.parquet": 2, "good.parquet": 5}
    written = spark.read.parquet(f"{tmp_path}/out/odd.parquet").orderBy("vertex_index")
    assert written.columns == ["vertex_index", "x", "X_2", "path", "vertex_index_2", "file_name_2", "row_index_2", "a`b", "x_2_2"]
    assert [tuple(r) for r in written.collect()] == [(0, *range(8)), (1, *range(8, 16))]
    assert spark.read.parquet(f"{tmp_path}/out/good.parquet").count() == 5


def test_scan_to_voxels_matches_points_path(spark, medium):
    from scanvox.operators import points as P
    from scanvox.operators import voxels as V
    direct = V.voxel_means(P.clean_points(plans.ply_scan(spark, medium)))
    written = plans.scan_to_voxels(spark, medium)
    assert direct.count() == written.count() > 0
    assert direct.exceptAll(written.select(direct.columns)).count() == 0


def test_tasks_run_without_the_package_on_executor_paths(tmp_path, small):
    import os
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from scanvox.plans import ply, lookups\n"
        "print('rows', ply.ply_scan(spark, %r).count(), lookups.color_scale_scan(spark, %r).count())\n"
    ) % (repo, small, small)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout
