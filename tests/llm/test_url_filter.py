"""URL verdicts against plain rules and SQL; the odd URLs are made up."""

from __future__ import annotations

import os

from tests.compare import duck_connection, rows_of_duck, rows_of_spark, same_rows
from voltstar.llm.url_filter import HOST_WORD_RULES, PAGE_VERDICTS_SQL, SITE_RULES, judge_urls, page_verdicts, site_rule

URLS = {
    None: ("", "", None, "allow"), "": ("", "", None, "allow"), "example.net/es/1": ("", "", None, "allow"),
    "http://WWW.Example.COM/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://example.com/en": ("example.com", "/en", "com/", "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
    "https://b.example.com/en/x#/": ("b.example.com", "/en/x", "example.com/en/", "block"),
    "x://y://n.net/es/": ("y:", "//n.net/es/", None, "allow"), "http://net/fr/\nq": ("net", "/fr/\nq", "net/fr/", "block"),
    "http://m.spam-farm.example.net/en/1": ("m.spam-farm.example.net", "/en/1", None, "block"),
    "http://m.spam-farms.example.net/en/1": ("m.spam-farms.example.net", "/en/1", None, "allow"),
    "http://ü.net/es/" + "a" * 9000: ("ü.net", "/es/" + "a" * 9000, "net/es/", "block"),
    "http://spam-farm?": ("spam-farm", "", None, "block"),
}


def test_odd_urls(spark):
    pages = spark.createDataFrame([(u, "h", "r", 1) for u in [*URLS, None, "http://net/fr/\nq"]],
                                  "url string, host string, rule string, number int")
    got = judge_urls(pages, SITE_RULES + HOST_WORD_RULES).select("page.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(URLS) + 2 and {r.url: tuple(r)[1:] for r in got} == URLS
    assert {r.verdict for r in judge_urls(pages, ()).collect()} == {"allow"}
    assert judge_urls(pages.where("false"), SITE_RULES).collect() == []


def test_rule_tokens_are_whole_in_every_match():
    assert site_rule("a.com/x/yy", "block").tokens == ("a", "com", "x")
    assert site_rule("a.com", "block").tokens == ("a", "com")


def test_verdicts_equal_sql(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    assert same_rows(rows_of_spark(page_verdicts(spark, source)), rows_of_duck(duck_connection(source), PAGE_VERDICTS_SQL)) is None
