"""Random messages: the Spark cleaner and the plain-Python model must agree."""

import json
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from scanvox.operators import messages as M
from scanvox.session import allow_repeated_json_keys
from tests.message_model import decide, tagged

WS = st.sampled_from(["", " ", "\t", "\n", " \u00a0", "\u2003"])
NUMBER = st.one_of(
    st.integers(min_value=-10**40, max_value=10**40),
    st.integers(min_value=-3000, max_value=70000),
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-2500, max_value=2500),
)
NUMBER_TEXT = st.builds(lambda a, n, b: f"{a}{n}{b}", WS, st.one_of(
    st.integers(-100, 100).map(str), st.floats(-3000, 3000).map(repr),
    st.sampled_from(["nan", "inf", "-Infinity", "1d", "0x10", "1_0", "3.0", "+4", "05", "", "abc", "true"])), WS)
VALUE = st.one_of(NUMBER, st.booleans(), st.none(), NUMBER_TEXT, st.lists(st.integers(0, 3), max_size=2),
                  st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2))
KEYS = ("x", "y", "z", "intensity", "classification")
MESSAGE = st.builds(
    lambda fields, extra: {**extra, **fields},
    st.fixed_dictionaries({}, optional={k: VALUE for k in KEYS}),
    st.dictionaries(st.sampled_from(["note", "X", "tags", "_clean_result", "é"]), VALUE, max_size=2),
)
# Whole-text damage applied to some messages (made-up faults for the test).
DAMAGE = st.sampled_from(["none", "none", "none", "truncate", "trailing", "single_quotes", "array", "repeat_key", "after"])
# What may follow a whole message: text that closes or continues anything a parser could have put around it.
AFTER = st.one_of(
    st.sampled_from(["]", "] junk", "]]", "],[1", "}", "},{", "}]", ",", ",1", ",1]", ", {}", "\n{}", " \n\t", ""]),
    st.text("]}{[,:\"1 ax\n", max_size=6))


def render(msg, damage, after):
    text = json.dumps(msg)
    if damage == "after":
        return text + after
    if damage == "truncate":
        return text[: max(1, len(text) // 2)]
    if damage == "trailing":
        return text + " x"
    if damage == "single_quotes":
        return text.replace('"', "'")
    if damage == "array":
        return "[" + text + "]"
    if damage == "repeat_key" and msg:
        k = next(iter(msg))
        return text[:-1] + (", " if len(text) > 2 else "") + json.dumps(k) + ": 7}"
    return text


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(p, q) for p, q in zip(a, b))
    if isinstance(a, str) and isinstance(b, float) and math.isinf(b):
        return a in ("Infinity", "-Infinity")
    return a == b


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(MESSAGE, DAMAGE, AFTER), min_size=30, max_size=80))
def test_random_messages_agree_with_model(spark, batch):
    allow_repeated_json_keys(spark)
    texts = [render(*parts) for parts in batch]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = {r.i: r for r in M.tag_records(df).collect()}
    for i, text in enumerate(texts):
        want = decide(text)[0]
        assert rows[i].clean_reason == want, (text, rows[i].clean_reason, want)
        assert _same(json.loads(rows[i].tagged), tagged(text)), (text, rows[i].tagged)


def test_text_after_a_message_makes_it_malformed(spark):
    point = '{"x": 1, "y": 2, "z": 3, "classification": 2}'
    endings = ["]", "] junk", "]]", "],[1", "}", "},{", "}]", ",", ",1", ",1]", ',"a"', "{}", "\n" + point, "x", "//", " \r\n\t", ""]
    df = spark.createDataFrame([(k, point + end) for k, end in enumerate(endings)], "k int, value string")
    reasons = {r.k: r.reason for r in M.validate_messages(df).collect()}
    assert reasons == {k: decide(point + end)[0] for k, end in enumerate(endings)}
    assert [reasons[k] for k in range(len(endings))].count("valid") == 2
