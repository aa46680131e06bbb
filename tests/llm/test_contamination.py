import os
from collections import defaultdict

from scanvox.llm.contamination import contamination
from scanvox.sources.tables import read_table
from tests.llm.reference import words


def expected(documents, items):
    known, out = defaultdict(set), []
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            known[tuple(w[a:a + n])].add(item)
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in known}:
            for a in range(len(w) - n + 1):
                if (run := tuple(w[a:a + n])) in known:
                    hit |= set(range(a, a + n))
                    found |= known[run]
        out.append((doc, len(w), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    return sorted(out)


def run(spark, documents, items):
    df = contamination(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, df.collect()))


def test_windows_and_short_items(spark):
    documents = [(1, "a b c d e f g h i j k l"), (2, "the cat"), (3, None), (4, ""), (5, "The CAT sat. the cat"),
                 (6, "x b c d e f g h i j k y"), (7, "b c d e f g h i j"), (2, "the cat")]
    items = [(1, "b c d e f g h i j k"), (2, "the cat"), (2, "the cat"), (3, ""), (4, None), (5, "cat"), (None, "sat"),
             (11, "a b c d e f g h i j")]
    assert run(spark, documents, items) == expected(documents, items)


def test_no_items_and_no_documents(spark):
    assert run(spark, [(1, "a b")], []) == [(1, 2, 0, [], False)]
    assert run(spark, [], [(1, "a b")]) == []


def test_stored_documents(spark, odd):
    documents = [(r.doc_id, r.text) for r in read_table(spark, odd, "documents").collect()]
    items = [tuple(r) for r in read_table(spark, odd, "benchmark").select("item_id", "text").collect()]
    assert os.path.isdir(odd)
    assert run(spark, documents, items) == expected(documents, items)
