"""URL allow and block rules, looked up by hashed expressions.

A rule is a host and the start of a path.  It fits a URL when the URL's host is
the rule's host or one of its subdomains and the URL's path starts with the
rule's.  Each URL is expanded into the (host suffix, path prefix) expressions
that rules could hold; expressions meet rules in an equi-join on the first 32
bits of their digest, and the full digest confirms the hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_DIGITS = 8  # hex digits of the digest that form the join key


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict for every row.

    ``rules`` has the columns host, path and verdict.  Of the rules that fit, the
    longest (host and path together) wins, then the one with the longer host; of
    equal rules with different verdicts, ``block`` wins.  Without a fitting rule,
    rule is null and verdict is ``default``.  URLs that are null or lack ``://``
    have an empty host and path.  Rules with a null field are ignored.  Columns
    of ``pages`` named like a result column are replaced; repeated rows stay.
    """
    rules = _prepared(rules)
    shapes = rules.agg(F.collect_set(F.struct(_labels("rule_host").alias("labels"), F.length("rule_path").alias("chars")))).scalar()
    judged = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))}).drop("rule", "verdict")

    # Every distinct host and path is looked up once, however many pages share it.
    places = judged.select("host", "path").distinct()
    shaped = places.select("host", "path", F.explode(shapes).alias("shape"))
    fitting = (F.col("shape.labels") <= _labels("host")) & (F.col("shape.chars") <= F.length("path"))
    expressions = shaped.where(fitting).select(
        "host", "path",
        F.sha2(_expression(_last_labels("host", "shape.labels"), F.substring("path", F.lit(1), F.col("shape.chars"))), 256).alias("digest"),
    )
    hits = (
        expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .join(rules, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
    )
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *judged.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def _prepared(rules: DataFrame) -> DataFrame:
    """One row per distinct rule, with its digest and the digest's prefix."""
    host = F.translate("host", UPPER, UPPER.lower())
    distinct = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(host.alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    digest = F.sha2(_expression(F.col("rule_host"), F.col("rule_path")), 256)
    return distinct.withColumns({
        "rule": F.concat("rule_host", "rule_path"),
        "rule_digest": digest,
        "prefix": F.substring(digest, 1, PREFIX_DIGITS),
    })


def _expression(host: Column, path: Column) -> Column:
    """Host and path as one string; a space, which no host holds, keeps them apart."""
    return F.concat_ws(" ", host, path)


def _labels(host: str) -> Column:
    return F.size(F.split(host, r"\.", -1))


def _last_labels(host: str, count: str) -> Column:
    """The last ``count`` dot-separated labels of a host."""
    return F.expr(f"substring_index({host}, '.', -{count})")
