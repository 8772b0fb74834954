"""URL rules that also reach a page's aliases.

A page names its aliases by canonical links, by ``og:url`` and by redirects in ``meta refresh``. URLs
that such links connect, however long the chain, are one document. A URL without a rule of its own takes
the decision of its aliases: allow if any of them is allowed, or else block if any is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.components import components
from salesengine.session import save


class Rule(NamedTuple):
    """A decision for a host with its subdomains, and for paths that begin in a certain way."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_ALIAS_TAG = r"""(?i)<(?:link|meta)\s[^>]*(?:rel\s*=\s*["']?canonical|og:url|http-equiv\s*=\s*["']?refresh)[^>]*>"""
_REFRESH = r"""(?i)http-equiv\s*=\s*["']?refresh"""
_REFRESH_TARGET = r"""(?i)content\s*=\s*["']?\s*[\d.]+\s*[;,]\s*url\s*=\s*["']?\s*([^"'\s>]+)"""
_TARGET = r"""(?i)(?:href|content)\s*=\s*["']?\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The host in ASCII lower case; empty if the url is null or has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def query_of(url: Column) -> Column:
    """The query string with its question mark; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Rules are a short list that is written into the plan.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(here, found).otherwise(fits)
    return fits


def _node(host: Column, path: Column, query: Column) -> Column:
    """One id for all spellings of a location: without protocol, fragment and closing slash.

    The query stays, as many sites tell their pages apart only by it.
    """
    return F.xxhash64(host, F.regexp_replace(path, "/+$", ""), F.when(query != "?", query).otherwise(""))


def _resolved(target: Column) -> tuple[Column, Column, Column]:
    """Host, path and query that an address on the page ``host``, ``path``, ``query`` leads to.

    It may be whole, or leave out the protocol, the host, or the folders of the page. Other protocols than those of
    web pages give an empty host.
    """
    whole = F.when(target.startswith("//"), F.concat(F.lit("https:"), target)).otherwise(target)
    absolute, other = whole.rlike("(?i)^https?://"), whole.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    own = F.regexp_extract(target, "^([^?#]*)", 1)
    folder = F.regexp_replace("path", "[^/]*$", "")
    joined = F.when(own.startswith("/"), own).when(own == "", F.col("path")).otherwise(F.concat(folder, own))
    steps = F.aggregate(
        F.filter(F.split(joined, "/"), lambda part: part != "."), F.array().cast("array<string>"),
        lambda found, part: F.when(part != "..", F.concat(found, F.array(part))).otherwise(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(1)))),
    )
    host = F.when(absolute, host_of(whole)).when(other, "").otherwise(F.col("host"))
    query = F.when((own == "") & ~target.contains("?"), F.col("query")).otherwise(query_of(target))
    return host, F.when(absolute, path_of(whole)).otherwise(F.array_join(steps, "/")), query


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, default: str = "allow") -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits (null if none does) and the ``verdict``:
    the rule's, or else that of the url's aliases, or else ``default``. A null url, or one without ``://``, has
    an empty host and path, no rule and no aliases. Null or empty html names no aliases. Repeated rows are
    judged alike. An empty table gives an empty one.
    """
    tags = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_ALIAS_TAG), F.lit(0))

    def address(tag: Column) -> Column:
        refresh = F.regexp_extract(tag, _REFRESH_TARGET, 1)
        return F.when(tag.rlike(_REFRESH), refresh).otherwise(F.regexp_extract(tag, _TARGET, 1))

    targets = F.transform(tags, lambda tag: F.regexp_replace(address(tag), "(?i)&(amp|#38|#x26);", "&"))
    url = F.col("url")
    parsed = pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"), query_of(url).alias("query"), targets.alias("targets")
    )
    parsed = parsed.withColumn("own", matched_rule(F.col("host"), F.col("path"), rules))
    parsed = parsed.withColumn("node", F.when(F.col("host") != "", _node(F.col("host"), F.col("path"), F.col("query"))))
    parsed, _ = save(parsed, "judged-urls")

    named = parsed.where("node is not null").select("node", "host", "path", "query", F.explode("targets").alias("target")).where("target <> ''")
    host, path, query = _resolved(F.col("target"))
    named = named.select("node", host.alias("host"), path.alias("path"), query.alias("query")).where("host <> ''")
    named = named.withColumn("own", matched_rule(F.col("host"), F.col("path"), rules))
    named = named.withColumn("alias", _node(F.col("host"), F.col("path"), F.col("query")))

    groups = components(named.select(F.col("node").alias("a"), F.col("alias").alias("b")))
    judged = parsed.select("node", "own").union(named.select("alias", "own")).where("own is not null and node is not null")
    judged = judged.select("node", F.col("own.verdict").alias("verdict")).distinct()
    judged = judged.join(groups, "node", "left").select(F.coalesce("component", "node").alias("group"), "verdict")
    decided = judged.groupBy("group").agg(F.min("verdict").alias("decided"))  # "allow" comes before "block"
    open_urls = parsed.where("own is null and node is not null").select("node").distinct()
    open_urls = open_urls.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    inherited = open_urls.join(decided, "group").select("node", "decided")
    return parsed.join(inherited, "node", "left").select(
        "page_id", "host", "path", "own.rule", F.coalesce("own.verdict", "decided", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its url and its aliases."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
