from scanvox.llm.url_templates import judge_urls


def judged(spark, urls):
    return {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}


def test_hosts_paths_and_rules(spark):
    cases = [
        ("http://WWW.Example.ORG/es/1?x=/y#z", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        ("x://a.com/de/b://c", "a.com", "/de/b://c", "com/de/", "block"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://a.org?q", "a.org", "", None, None), ("http://a.org#/", "a.org", "", None, None),
        ("no scheme/es/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ]
    rows = judged(spark, [c[0] for c in cases])
    for k, (_, host, path, rule, verdict) in enumerate(cases):
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule)
        assert rows[k].verdict == (verdict or rows[k].verdict) and rows[k].verdict in ("allow", "block")


def test_templates_learn_from_ruled_urls(spark):
    urls = [f"http://shop.com/de/{k}" for k in range(40)] + [f"http://shop.com/fr/{k}" for k in range(40)]
    urls += [f"http://other.net/{lang}/{k}" for lang in ("de", "fr") for k in range(40)]
    rows = [r for r in judged(spark, urls).values() if r.host == "other.net"]
    assert {(r.template, r.verdict) for r in rows} == {("/de/*", "block"), ("/fr/*", "allow")}


def test_empty_table(spark):
    assert judged(spark, []) == {}
