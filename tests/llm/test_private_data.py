import re

from scanvox.llm import private_data
from scanvox.llm.private_data import find_private_data, remove_private_data
from scanvox.sources.tables import read_table

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * 2 - 9 * (int(d) > 4) if k % 2 else int(d) for k, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text or "") if valid(k, m[0])]


def found(df):
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"]) for r in find_private_data(df).collect()]


def test_forms_match_plain_search(spark):
    # Made-up addresses and numbers, and runs that make careless patterns slow.
    texts = ["a@b.c@d.ef x_@q.w-e.r.", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1111-",
             "+1 (017) 555-7713 ++49 30 12345678", "é a.b@c.de", "a@b.c_x@d.e", "0001.002.3.4", "x" * 30000 + "@", "1" * 30000,
             "1 " * 20000, "+1" + " " * 30000, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(found(df)) == [(k, expected(t)) for k, t in enumerate(texts)]


def test_stored_documents_match_plain_search(spark, odd):
    rows = read_table(spark, odd, "documents")
    assert sorted(found(rows)) == sorted((r.doc_id, expected(r.text)) for r in rows.collect())


def test_words_that_disclose_a_value_are_replaced(spark):
    # A made-up name that stands with one made-up address in many surroundings.
    rows = [(k, f"{a} Zorblat {b} zorb@example.com") for k, (a, b) in enumerate([("he", "in"), ("she", "on"), ("it", "by")])]
    rows += [(9, "left with zorblat."), (10, None), (11, "he in she")] + [(20 + k, f"filler {k}") for k in range(30)]
    clean = {r.doc_id: r.text for r in remove_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "he [TERM] in [EMAIL]" and clean[9] == "left with [TERM]."
    assert clean[10] is None and clean[11] == "he in she" and clean[20] == "filler 0"


def test_names_on_other_lines_and_in_repeated_signatures_are_replaced(spark):
    # Made-up people: one has a name above the address, the other the same signature under unrelated texts.
    above = [(k, f"{k} first{k} second{k}\nBo Zorblat\n\nzorb@example.com") for k in range(4)]
    signed = [(10 + k, f"{k} third{k} fourth{k}\nQuux Varn quux@example.org") for k in range(4)]
    rows = [*above, *signed, (90, "met Bo and Varn"), *[(100 + k, f"filler {k}") for k in range(60)]]
    clean = {r.doc_id: r.text for r in remove_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "0 first0 second0\n[TERM] [TERM]\n\n[EMAIL]"
    assert clean[10] == "0 third0 fourth0\n[TERM] [TERM] [EMAIL]"
    assert clean[90] == "met [TERM] and [TERM]" and clean[100] == "filler 0"


def test_copies_do_not_make_words_disclosing(spark):
    rows = [(k, "some rare wording zorb@example.com") for k in range(20)] + [(99, "rare wording")]
    clean = remove_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in clean} == {"some rare wording [EMAIL]", "rare wording"}


def test_near_copies_do_not_make_words_disclosing(spark):
    # A long made-up text whose copies each differ in one word, and unrelated texts.
    body = [f"word{k}" for k in range(200)]
    near = [(k, " ".join([*body[:k * 9], f"new{k}", *body[k * 9 + 1:], "zorb@example.com"])) for k in range(20)]
    rows = near + [(100 + k, f"filler {k}") for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in remove_private_data(df).collect()}
    assert all(clean[k] == text.replace("zorb@example.com", "[EMAIL]") for k, text in near)
    counted = {r.doc_id: r.text for r in remove_private_data(df, copies=False).collect()}
    assert counted[0].count("[TERM]") > 100


def test_no_python_runs_on_the_executors(spark, odd):
    plan = find_private_data(read_table(spark, odd, "documents"))._jdf.queryExecution().toString()
    source = open(private_data.__file__).read()
    assert "Python" not in plan and "Arrow" not in plan and "mapIn" not in source and "udf" not in source


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, spans int")
    assert find_private_data(df).count() == 0 and remove_private_data(df).columns == df.columns
