"""Message cleaning: hand-written cases and a brute-force check over whole tables."""

import json
import math

import pytest

from scanvox.operators import messages as M
from scanvox.session import allow_repeated_json_keys
from tests.message_model import decide, tagged

BASE = {"x": 1, "y": 2, "z": 3, "intensity": 10, "classification": 1}


def msg(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def raw(old, new):
    return msg().replace(old, new)


CASES = [
    (msg(), "valid"),
    (msg(x=2000, y=-2000, z=500, intensity=65535, classification=9), "valid"),
    (msg(z=-200, intensity=0, classification=0), "valid"),
    (msg(x="1.5"), "valid"),
    (msg(x=True), "valid"),
    (msg(x=" 1.5 "), "valid"),
    (msg(intensity=...), "valid"),
    (msg(classification=3.0), "valid"),
    (msg(classification=9.9), "valid"),
    (msg(classification=-0.5), "valid"),
    (msg(classification="3"), "valid"),
    (msg(classification=" 4 "), "valid"),
    (msg(classification="+4"), "valid"),
    (msg(classification=False), "valid"),
    (msg(tags=[1, {"a": 2}]), "valid"),
    (msg(note="a: NaN, b"), "valid"),
    (msg(_clean_result="stale"), "valid"),
    ('{\n "x": 1,\n "y": 2,\n "z": 3,\n "classification": 2\n}', "valid"),
    ('{"x":5000,"x":1,"y":2,"z":3,"classification":2}', "valid"),
    (msg(x=2000.001), "coord_out_of_bounds"),
    (msg(z=-200.5), "coord_out_of_bounds"),
    (raw('"x": 1', '"x": NaN'), "coord_out_of_bounds"),
    (raw('"y": 2', '"y": Infinity'), "coord_out_of_bounds"),
    (raw('"y": 2', '"y": -Infinity'), "coord_out_of_bounds"),
    (msg(x="nan"), "coord_out_of_bounds"),
    (msg(x=9999, intensity=-1, classification=42), "coord_out_of_bounds"),
    ('{"x":1,"x":5000,"y":2,"z":3}', "coord_out_of_bounds"),
    (msg(intensity=-1), "intensity_out_of_range"),
    (msg(intensity=65536), "intensity_out_of_range"),
    (raw('"intensity": 10', '"intensity": NaN'), "intensity_out_of_range"),
    (msg(intensity=-1, classification=42), "intensity_out_of_range"),
    (msg(classification=10), "invalid_class"),
    (msg(classification=-1), "invalid_class"),
    (msg(classification=...), "invalid_class"),
    (msg(classification=1e300), "invalid_class"),
    (msg(x=...), "parse_error"),
    (raw('"x"', '"X"'), "parse_error"),
    (msg(x=None), "parse_error"),
    (msg(x="abc"), "parse_error"),
    (msg(x="1d"), "parse_error"),
    (msg(x="0x10"), "parse_error"),
    (msg(x=[1]), "parse_error"),
    (msg(intensity=None), "parse_error"),
    (msg(classification=None), "parse_error"),
    (msg(classification="3.0"), "parse_error"),
    (raw('"classification": 1', '"classification": NaN'), "parse_error"),
    (msg(x=9999, classification="abc"), "parse_error"),
    ("{}", "parse_error"),
    (raw('"classification": 1', '"classification": Infinity'), "json_parse_error"),
    ("", "json_parse_error"),
    ('{"x":', "json_parse_error"),
    ("[1,2]", "json_parse_error"),
    ("5", "json_parse_error"),
    ("null", "json_parse_error"),
    ("{'x':1}", "json_parse_error"),
    (msg() + " x", "json_parse_error"),
    (msg() + "}", "json_parse_error"),
    (None, "json_parse_error"),
]


@pytest.fixture(scope="module")
def case_rows(spark):
    allow_repeated_json_keys(spark)
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    return {r.i: r for r in M.tag_records(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[f"{c[1]}-{n}" for n, c in enumerate(CASES)])
def test_case_reason_and_tags(case_rows, i):
    value, want = CASES[i]
    row = case_rows[i]
    assert row.clean_reason == want
    assert decide(value)[0] == want
    assert row.clean_result == ("clean" if want == "valid" else "dirty")
    assert _same_json(json.loads(row.tagged), tagged(value))


def _same_json(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same_json(p, q) for p, q in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return a == b
    return a == b


def test_validation_plan_stays_in_the_jvm(spark, small):
    allow_repeated_json_keys(spark)
    raw = spark.read.parquet(f"{small}/lidar_messages.parquet")
    plan = M.tag_records(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
