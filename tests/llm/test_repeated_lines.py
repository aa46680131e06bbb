import hashlib
import random
from collections import defaultdict

import pytest

from scanvox.llm import repeated_lines
from scanvox.llm.repeated_lines import documents_without_repeated_lines, drop_repeated_lines
from scanvox.sources.tables import read_table
from tests.llm.reference import lower


def key(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def expected(rows, documents=5, length=40):
    """``(id, text, lines, dropped)`` of every row, by a plain search."""
    holders = defaultdict(set)
    for k, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if k is None else k)
    gone = {line: max(ids) for line, ids in holders.items() if len(line) >= length and len(ids) >= documents}
    found = []
    for k, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), k) == (-1 if k is None else k) or (k is None and key(x) not in gone)]
        found.append((k, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


def found(df):
    return sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(df).collect()), key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdé ÀB", k=rng.choice([38, 39, 40, 41, 90]))) for _ in range(12)]
    line = lambda: rng.choice(["", " ", "\t\x0b"]) + rng.choice([*shared, f"own line {rng.random()}", "short"]).swapcase() + rng.choice(["", "\r", "  "])
    return [(k, "\n".join(line() for _ in range(rng.randrange(1, 7)))) for k in range(60)]


@pytest.mark.parametrize("seed", range(3))
def test_random_lines_match_a_plain_search(spark, seed):
    rows = made_up_rows(seed)
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == expected(rows)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    # So few bits that nearly every line is suspected.
    monkeypatch.setattr(repeated_lines, "MOST_BITS", 64)
    monkeypatch.setattr(repeated_lines, "SEGMENT", 8)
    rows = made_up_rows(9)
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_odd_rows(spark):
    line = "a line that is long enough to be dropped when it repeats"
    rows = [(k, f"{line}\n\n{k}\n{line}") for k in range(4)] + [(3, line), (3, f"{line}\nx"), (None, line), (None, None), (7, ""), (8, None),
                                                               (9, "word " * 300_000)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    df = spark.createDataFrame([(1, "a", "x", 7)], "doc_id long, text string, line string, N_lines int")
    out = drop_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"] and out.first() == (1, "a", "x", 1, 0)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_stored_documents(spark, medium):
    rows = [(r.doc_id, r.text) for r in read_table(spark, medium, "documents").select("doc_id", "text").collect()]
    want = [(k, n, gone, hashlib.sha256((text or "").encode()).hexdigest()) for k, text, n, gone in expected(rows)]
    assert sorted(map(tuple, documents_without_repeated_lines(spark, medium).collect())) == sorted(want)
    assert any(w[2] for w in want)
