import random

import pyarrow as pa

from scanvox.llm import near_duplicates as nd
from scanvox.llm.words import WordSplitter
from tests.llm.reference import components, words


def sets(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else ({text} if text else set())


def expected(rows):
    found = {i: sets(t) for i, t in rows}
    pairs = [(a, b) for a in found for b in found
             if a < b and found[a] and found[b] and len(found[a] & found[b]) / len(found[a] | found[b]) >= 0.8]
    name = components(list(found), pairs)
    return {i: (name[i], sum(i in p for p in pairs)) for i in found}


def corpus():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 7, 60, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return list(enumerate(texts + ["", None, None, "?!", "?!", "!?", "One two", "one, TWO", "é ü"]))


def found(df):
    return {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(df).collect()}


def test_groups_and_links_match_all_pairs(spark):
    rows = corpus()
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 7)
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(base[:i % 30] + [f"x{i}"] + base[i % 30:])) for i in range(40)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_blocks_of_long_texts_may_be_empty(spark, monkeypatch):
    # A pair of long texts asks for more blocks than it has texts.
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 50)
    rows = [(2 * i + j, " ".join(f"w{i}-{k}" for k in range(j, 200))) for i in range(12) for j in range(2)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_null_ids_repeated_rows_and_other_columns(spark):
    rows = [(1, "a b c", 5), (1, "a b c", 5), (None, "a b c", 6), (4, "a b c", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id long")
    assert sorted(map(tuple, nd.near_duplicates(df).collect()), key=str) == [
        (1, 1, 2), (1, 1, 2), (4, 1, 2), (None, None, 0)]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_reaches_the_target_recall():
    assert nd.prefix_length(0.8, 16, 8, 0.995) == 5
    assert nd.prefix_length(0.99, 16, 8, 0.995) == 8


def test_long_text_is_hashed_in_pieces():
    texts = pa.array(["a" * 3000 + " b c", None, "b c", ""])
    whole, pieces = WordSplitter()(texts), WordSplitter(piece=64)(texts)
    assert (whole.hashes == pieces.hashes).all() and (whole.first == pieces.first).all()
    assert whole.counts().tolist() == [3, 0, 2, 0]
