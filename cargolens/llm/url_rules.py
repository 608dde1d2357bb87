"""Judging page addresses by pattern rules, fetched through their rarest literal token.

Every rule names whole tokens that any address it fits must hold. The rule
is filed under the one of them that the fewest addresses have, so an
address runs only the regular expressions filed under its own tokens. All
work is DataFrame expressions.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.tables import pages

#: The rule table is broadcast; a longer one is joined by shuffle instead.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """One rule: ``pattern`` is searched in host + path; of the rules that fit, the highest rank wins."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host, its subdomains and all paths that start with ``path``; longer rules rank higher."""
    closed = path if path.endswith("/") else path.rpartition("/")[0]
    literals = tuple(t for t in re.split(r"[\W_]+", f"{host}/{closed}".lower()) if t)
    return UrlRule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", literals, 1000 + len(host + path))


def topic_rule(word: str) -> UrlRule:
    """Blocks hosts that carry ``word`` as a whole name part; any site rule outranks it."""
    return UrlRule(f"*{word}*", "block", rf"^[^/]*(?<![^.-]){re.escape(word)}(?![^./-])", (word,), 0)


SITE_RULES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)

#: Name parts of hosts that sell, track or advertise rather than publish.
TOPIC_RULES = tuple(topic_rule(w) for w in ("ads", "adserver", "bets", "betting", "casino", "doubleclick", "pills", "porn", "tracker", "viagra", "xxx"))


def host_and_path() -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of column ``url``; both empty if it is null or has no ``://``."""
    rest = F.expr("if(instr(url, '://') > 0, substr(url, instr(url, '://') + 3), '')")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_rows(spark: SparkSession, rules: tuple[UrlRule, ...]) -> DataFrame:
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("rule_verdict"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.literals)).alias("literals"), F.lit(r.rank).alias("rank")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow") -> DataFrame:
    """Columns page_id, host, path, rule, verdict, one row per row of ``pages``.

    ``rule`` is the fitting rule of the highest rank (ties: the smaller
    name), null if none fits; the verdict is then ``default``. Null ids,
    null addresses and repeated rows are judged like any other row.
    """
    spark = pages.sparkSession
    small = F.broadcast if len(rules) <= BROADCAST_RULES else (lambda df: df)
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    places = judged.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), r"[^\p{L}\p{N}]+"))).alias("token"))
    literals = _rule_rows(spark, rules).select("*", F.explode("literals").alias("token"))
    seen = tokens.join(small(literals.select("token").distinct()), "token").groupBy("token").count()
    index = (
        literals.join(seen, "token", "left")
        .groupBy("rule", "rule_verdict", "pattern", "rank")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).token.alias("token"))
    )
    fits = tokens.join(small(index), "token").where(F.expr("rlike(concat(host, path), pattern)"))
    best = fits.groupBy("host", "path").agg(F.min(F.struct((-F.col("rank")).alias("order"), "rule", "rule_verdict")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's address by the site rules, then by the topic rules."""
    judged = judge_urls(pages(spark, source_dir), SITE_RULES + TOPIC_RULES)
    site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("topic_rule"))
