"""URL rules and aliases on made-up pages."""

from __future__ import annotations

import pytest

from salesengine.llm.url_filter import judge_urls


def verdicts(spark, pages: list[tuple]) -> dict:
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(table).collect()}


@pytest.mark.parametrize(
    ("link", "verdict"),
    [
        ('<link rel="canonical" href="//b.com/de/1">', "block"),
        ('<link href="https://b.com/de/1" rel="canonical">', "block"),
        ('<meta http-equiv="refresh" content="0; url=c">', "block"),
        ('<meta http-equiv="refresh" content="0; url=./x/../c">', "block"),
        ('<meta http-equiv="refresh" content="0;url=/here/c?">', "block"),
        ('<meta property="og:url" content="../here/c">', "block"),
        ('<meta http-equiv="refresh" content="5">', "allow"),
        ('<link rel="canonical" href="mailto:c">', "allow"),
        ('<link rel="stylesheet" href="c">', "allow"),
        ("", "allow"),
    ],
)
def test_addresses_are_resolved_against_their_page(spark, link, verdict):
    pages = [("http://a.net/here/page", link), ("http://a.net/here/c", '<link rel="canonical" href="http://b.com/de/9">')]
    assert verdicts(spark, pages)[0] == (None, verdict)


def test_the_longest_rule_wins_and_an_allowed_alias_clears(spark):
    clear = '<link rel="canonical" href="http://x.org/ok">'
    pages = [
        ("http://EXAMPLE.org/es/1", ""), ("http://www.example.org/en/17", ""), ("http://example.org/en/2", ""), ("http://badexample.org/es/1", ""),
        ("http://a.com/de/1", clear), ("http://a.net/1", clear), ("http://a.net/1#part", None), (None, clear), ("no address", clear),
    ]
    got = verdicts(spark, pages)
    assert [got[i] for i in range(9)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"),
        ("com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
