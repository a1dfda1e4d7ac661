"""Allowing and blocking pages by rules on their URLs.

A rule is a regular expression with the literal tokens that every URL it fits
must contain. Each rule is filed under its rarest token, counted over the
pages themselves. The tokens of a URL fetch the rules filed under them, and
only those rules run their expressions, so the work grows with the matches and
not with pages times rules.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

_TOKEN_BREAK = r"[^a-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is matched against host and path together. A site rule
    overrules every other; among equals the longest rule wins."""

    rule: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool


def site_rule(rule: str, verdict: str) -> UrlRule:
    """A rule ``host/path``: that host and its subdomains, and paths that
    start with the rule's."""
    host, slash, path = rule.partition("/")
    # What follows the last delimiter of the path may go on in a URL.
    whole = re.split(_TOKEN_BREAK, (host + "/" + path).lower())[:-1]
    return UrlRule(rule, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}",
                   tuple(t for t in whole if t), True)


def host_word_rule(words: str, verdict: str) -> UrlRule:
    """A rule on a label of the host that is ``words``, joined by hyphens."""
    return UrlRule(words, verdict, rf"^(?:[^/]*\.)?{re.escape(words)}(?:\.[^/]*)?(?:/|$)",
                   tuple(re.split(_TOKEN_BREAK, words)), False)


SITE_RULES = (site_rule("com/", "allow"), site_rule("example.com/en/", "block"), site_rule("www.example.com/en/", "allow"),
              site_rule("net/es/", "block"), site_rule("net/fr/", "block"))

#: Host labels of advertising, gambling, pharmacy, adult and link-farm sites.
HOST_WORD_RULES = tuple(host_word_rule(words, "block") for words in (
    "ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return (F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(text, parts, 2))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], otherwise: str = "allow", url_column: str = "url") -> DataFrame:
    """``page`` (the whole row of ``pages``), ``host``, ``path``, ``rule`` (the
    site rule that decided, or null), ``verdict`` and ``decided_by`` (the rule
    of either kind that decided, or null).

    A null URL or one without :// has an empty host and path, and like any URL
    that no rule fits gets ``otherwise``. Repeated rows are judged alike.
    Without rules every page gets ``otherwise``.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "url-rules")
    host, path = host_and_path(url_column)
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    addresses = scratch.store(judged.select("host", "path").distinct().where("host <> '' or path <> ''"))
    # Every URL has the empty token, under which rules without tokens are filed.
    tokens = addresses.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split(F.lower(F.concat("host", "path")), _TOKEN_BREAK)))).alias("token"))

    listed = spark.createDataFrame(
        [(i, *r[:3], r.site, t) for i, r in enumerate(rules) for t in r.tokens or ("",)],
        "number int, rule string, verdict string, pattern string, site boolean, token string")
    known = bounded_broadcast(listed.select("token").distinct(), len(rules) * 8)
    counts = tokens.join(known, "token").groupBy("token").agg(F.count(F.lit(1)).alias("pages"))
    rarest = Window.partitionBy("number").orderBy(F.coalesce("pages", F.lit(0)), "token")
    filed = scratch.store(listed.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest))
                          .where("place = 1").drop("place", "pages"))

    fits = tokens.join(bounded_broadcast(filed, len(rules)), "token").where(
        F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    order = F.struct("site", F.length("rule"), F.col("rule"), F.col("number"))
    decided = scratch.store(fits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict", "site"), order).alias("by")))
    return judged.join(decided, ["host", "path"], "left").select(
        "page", "host", "path", F.when(F.col("by.site"), F.col("by.rule")).alias("rule"),
        F.coalesce("by.verdict", F.lit(otherwise)).alias("verdict"), F.col("by.rule").alias("decided_by"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every crawled page, with the rule behind it."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + HOST_WORD_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict", "decided_by")


PAGE_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), '') AS raw_host,
    coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages
), urls AS (
  SELECT page_id, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
), rules(rule, verdict, rule_host, rule_path) AS (
  VALUES ('com/', 'allow', 'com', '/'), ('example.com/en/', 'block', 'example.com', '/en/'),
    ('www.example.com/en/', 'allow', 'www.example.com', '/en/'),
    ('net/es/', 'block', 'net', '/es/'), ('net/fr/', 'block', 'net', '/fr/')
), best AS (
  SELECT page_id, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
  FROM urls JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY page_id
), words(word) AS (
  VALUES ('ads-track'), ('adult-x'), ('casino-win'), ('cheap-pills'), ('free-bets'), ('spam-farm')
), labelled AS (
  SELECT page_id, max(word) AS word FROM urls JOIN words ON list_contains(string_split(host, '.'), word) GROUP BY page_id
)
SELECT u.page_id, u.host, u.path, b.rule, coalesce(b.verdict, CASE WHEN l.word IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
  coalesce(b.rule, l.word) AS decided_by
FROM urls u LEFT JOIN best b USING (page_id) LEFT JOIN labelled l USING (page_id)
"""
