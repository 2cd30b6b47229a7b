"""Pages against lists that change over time. Hosts and lists are made up for the test."""

from cinemetrics.llm import urls


def test_lists_in_force_at_fetch_time(spark):
    changes = spark.createDataFrame(
        [("bad.example", 10, True), ("BAD.example", 20, False), ("bad.example", 30, True), ("x.bad.example", 5, True), ("x.bad.example", 5, False), (None, 1, True), ("z", None, True)],
        "domain string, changed_at long, listed boolean",
    )
    pages = [
        (1, "http://bad.example/a", 9), (2, "http://bad.example/a", 10), (3, "https://www.Bad.example:80/", 19), (4, "http://bad.example", 20),
        (5, "http://bad.example", 99), (6, "http://x.bad.example/", 12), (7, "http://notbad.example", 12), (8, None, 12), (9, "::not a url", 12), (10, "http://bad.example", None), (2, "http://bad.example/a", 10),
    ]
    captures = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, fetched_at long, listed string")
    rows = urls.judged(captures, changes).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: r.listed_domain for r in rows if r.blocked} == {2: "bad.example", 3: "bad.example", 5: "bad.example", 6: "x.bad.example"}
    assert urls.judged(captures.limit(0), changes).count() == 0
    assert not any(r.blocked for r in urls.judged(captures, changes.limit(0)).collect())


def test_urls_that_break_the_strict_rules(spark):
    changes = spark.createDataFrame([("bad.example", 1, True), ("my_shop.example", 1, True)], "domain string, changed_at long, listed boolean")
    bad = [
        "http://bad.example/a b", "http://bad.example/a|b", "http://bad.example/100%", "http://my_shop.example/", "//bad.example/x",
        "https://me:pass@word@bad.example.:80?q=[", "http://a_b.bad.example#x y", " http://BAD.example\\x",
    ]
    good = ["http://good.example/http://bad.example/", "http://good.example?@bad.example", "http://good.example#@bad.example", "bad.example", "http:///bad.example", "http://[::1]:80/ x"]
    captures = spark.createDataFrame([(k, url, 5) for k, url in enumerate(bad + good)], "page_id long, url string, fetched_at long")
    rows = {r.page_id: r for r in urls.judged(captures, changes).collect()}
    assert [rows[k].blocked for k in range(len(rows))] == [True] * len(bad) + [False] * len(good)
    assert [rows[k].host for k in range(len(bad), len(rows))] == ["good.example"] * 3 + [None, None, "[::1]"]
