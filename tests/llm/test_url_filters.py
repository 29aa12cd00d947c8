"""URL filter on a small, made-up list."""

from __future__ import annotations

from jamlens.llm.url_filters import filter_captures


def test_captures_see_the_list_of_their_time(spark):
    entries = spark.createDataFrame(
        [
            ("bad", "Shop.example.com", "add", "2020-01-10"), ("bad", "shop.example.com", "remove", "2020-02-01"), ("bad", "shop.example.com", "add", "2020-03-01"),
            ("bad", "shop.example.com", "add", "2020-03-01"), ("ads", "example.com", "add", "2020-01-20"), ("ads", "tie.net", "add", "2020-01-01"),
            ("ads", "tie.net", "remove", "2020-01-01"), ("ads", None, "add", "2020-01-01"), ("ads", "x.net", "add", None), ("ads", "x.net", "note", "2020-01-01"),
        ],
        "list_name string, domain string, action string, dated string",
    )
    rows = [
        (1, "http://shop.example.com/a", "2020-01-09"), (2, "HTTPS://a.SHOP.example.com:8080/a?b#c", "2020-01-10"), (3, "http://shop.example.com", "2020-02-01"),
        (4, "http://shop.example.com.", "2021-01-01"), (5, "http://notexample.com", "2021-01-01"), (6, None, "2021-01-01"), (7, "http://example.com", None),
        (8, "no url at all", "2021-01-01"), (9, "http://tie.net", "2021-01-01"), (10, "http://x.net", "2021-01-01"), (2, "HTTPS://a.SHOP.example.com:8080/a?b#c", "2020-01-10"),
    ]
    captures = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, fetched_at string, domain string")
    got = {r.page_id: (r.blocked, r.lists) for r in filter_captures(captures, entries).collect()}
    blocked = {2: ["bad"], 3: ["ads"], 4: ["ads", "bad"]}
    assert got == {i: (i in blocked, blocked.get(i, [])) for i in range(1, 11)}
    assert filter_captures(captures.limit(0), entries).collect() == []
    assert filter_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_urls_that_break_the_uri_rules_are_blocked(spark):
    entries = spark.createDataFrame([("bad", d, "add", "2020-01-01") for d in ("bad.example", "bücher.example", "[::1]")], "list_name string, domain string, action string, dated string")
    blocked = [
        "http://my_site.bad.example/x", "http://bad.example/a|b", "http://bad.example/a b", "http://bad.example/100%", "http://bad.example?q={x}", "http://bad.example/a[1]",
        "http://www.Bücher.example/", "https://me:pass@word@bad.example:81/", " http://bad.example", "//bad.example/x", "http:\\\\bad.example\\x", "http://[::1]:80/a|b", "http://bad.example#a@b.c",
    ]
    free = ["http://good.example/http://bad.example/", "http://good.example/@bad.example", "http://good.example?u=//x@bad.example", "http://bad.example@good.example/", "bad.example", "file:///bad.example"]
    captures = spark.createDataFrame([(i, u, "2021-01-01") for i, u in enumerate(blocked + free)], "page_id bigint, url string, fetched_at string")
    got = {r.page_id for r in filter_captures(captures, entries).filter("blocked").collect()}
    assert got == set(range(len(blocked)))
