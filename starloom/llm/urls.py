"""Allow or block web pages by the rules that their URLs fit.

A rule is a regular expression over host, path and query. Lists hold many thousand rules, so
they can't all run on every URL. Each rule is filed under its rarest literal token, counted
over all URLs. The tokens of a URL fetch the few rules filed under them, and only those run.

A site rule such as ``example.com/en/`` fits its host with all subdomains and every path that
begins with its own; the longest one that fits decides. Where none fits, pattern rules do: an
allowing pattern wins over a blocking one, and a URL that fits no rule at all is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for the URLs that ``pattern`` fits.

    ``tokens`` are words that every such URL has between separators; a rule without tokens
    runs on all URLs. Higher ``rank`` wins.
    """

    rule: str
    verdict: str
    pattern: str
    tokens: list[str]
    rank: int


_RULE = pa.schema([("rule", pa.string()), ("verdict", pa.string()), ("pattern", pa.string()),
                   ("tokens", pa.list_(pa.string())), ("rank", pa.int32())])
#: Above all patterns, so that any site rule outranks them.
_SITE_RANK = 1_000_000


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and all paths that begin with the given one."""
    host, slash, path = site.partition("/")
    escaped = re.escape(host) + re.escape(slash + path)
    # The last part of the path may go on in a longer word, so it is no token of its own.
    tokens = host.split(".") + path.lower().split("/")[:-1]
    return Rule(site, verdict, rf"^(?:[^/?#]*\.)?{escaped}", [t for t in tokens if t.isalnum()],
                _SITE_RANK + 1000 * len(site) + len(host))


def pattern_rule(words: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold these words one after another, with a separator at each end."""
    tokens = words.split()
    body = r"[^\p{L}\p{N}]".join(map(re.escape, tokens))
    return Rule(words, verdict, rf"(?i)(?<![\p{{L}}\p{{N}}]){body}(?![\p{{L}}\p{{N}}])", tokens, int(verdict == "allow"))


SITE_RULES = (
    site_rule("com/", "allow"), site_rule("example.com/en/", "block"), site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"), site_rule("net/fr/", "block"),
)
# Pages that hold no prose worth training on, and unwanted trades.
PATTERN_RULES = (
    *map(pattern_rule, (
        "wp login", "wp admin", "cgi bin", "ads", "adserver", "banner", "login", "signin", "signup", "logout",
        "cart", "checkout", "captcha", "unsubscribe", "viewtopic", "feed xml", "sitemap xml", "robots txt",
        "casino", "poker", "viagra", "porn", "xxx", "escort", "torrent", "warez", "keygen", "payday loans")),
    pattern_rule("wiki", "allow"), pattern_rule("docs", "allow"),
)


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def _tokens(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))


def judge(urls: DataFrame, rules: Iterable[Rule] = (*SITE_RULES, *PATTERN_RULES)) -> DataFrame:
    """Each distinct ``url`` with ``host``, ``path``, the site ``rule`` that decided, and ``verdict``.

    ``rule`` is null where no site rule fits. A null url is a row too, with empty parts.
    """
    spark = urls.sparkSession
    # One row per URL however many pages share it; hot URLs merge before they are shuffled.
    urls = with_host_and_path(urls.select("url").distinct())
    query = F.regexp_extract("url", r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    urls = urls.withColumn("tested", F.concat("host", "path", F.coalesce(query, F.lit(""))))
    # Every URL also has the token of the rules that have none of their own.
    words = urls.select("url", "tested", F.explode(F.array_append(_tokens("tested"), "*")).alias("token"))

    # The rule list is given by the caller, not by the data, so it is small enough to send along.
    rules = F.broadcast(spark.createDataFrame(pa.Table.from_pylist([r._asdict() for r in rules], _RULE)))
    known = rules.select(F.explode("tokens").alias("token")).distinct()
    counts = words.join(F.broadcast(known), "token").groupBy("token").count()
    rarest = (rules.select("rule", "verdict", "pattern", "rank", F.explode_outer("tokens").alias("token"))
              .join(F.broadcast(counts), "token", "left")
              .groupBy("rule", "verdict", "pattern", "rank")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
              .withColumn("token", F.coalesce("token", F.lit("*"))))
    fetched = words.join(F.broadcast(rarest), "token").filter(F.expr("tested rlike pattern"))
    best = fetched.groupBy("url").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    site = F.when(F.col("best.rank") >= _SITE_RANK, F.col("best.rule"))
    return (urls.join(best, "url", "left")
            .select("url", "host", "path", site.alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def filter_urls(pages: DataFrame, rules: Iterable[Rule] = (*SITE_RULES, *PATTERN_RULES)) -> DataFrame:
    """``page_id`` with the judgement of its ``url``; one row per row of ``pages``.

    Other columns are ignored. A null url, or one without ``://``, has empty parts, fits no
    site rule and is allowed.
    """
    judged = judge(pages, rules).withColumnRenamed("url", "_url")
    pages = pages.select(F.col("page_id").cast("long"), "url")
    return (pages.join(judged, F.col("url").eqNullSafe(F.col("_url")), "left")
            .select("page_id", "host", "path", "rule", "verdict"))


def filter_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return filter_urls(read_table(spark, folder, "pages"))
