"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into every combination of a host suffix (whole labels) and a path
prefix (at the lengths that rules use).  Expressions meet rules in an equi-join on a
short hash prefix; the full digest confirms a match and the longest rule decides.
All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ("host", "path", "verdict")

#: Hex digits of the digest that the equi-join compares.
PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    """The host and each of its parent domains, by whole labels."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` as a struct column ``judged``.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when
    the path starts with the rule's path.  The longest rule (host and path together)
    wins; among equally long ones the longer host, then ``block``.  Rules are
    lower-cased like hosts; a rule with a null host is ignored, a null path is empty.
    Without a fitting rule, and for null URLs or URLs without ``://``, ``rule`` is null
    and the verdict is ``default``.  Each distinct URL is judged once, however many rows
    carry it.
    """
    listed = rules.where(F.col("host").isNotNull()).select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    )
    listed = listed.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_DIGITS)
    )
    lengths = listed.agg(F.collect_set(F.length("rule_path")))

    known = pages.where(F.col(url).isNotNull()).select(F.col(url).alias("key")).distinct()
    parts = known.select("key", host_of(F.col("key")).alias("h"), path_of(F.col("key")).alias("p"))
    expressions = (
        parts.where("h <> ''")
        .withColumn("lengths", lengths.scalar())
        .select("key", "p", "lengths", F.explode(_host_suffixes(F.col("h"))).alias("suffix"))
        .select("key", "suffix", F.explode(
            F.transform(
                F.filter("lengths", lambda n: n <= F.length("p")), lambda n: F.substr(F.col("p"), F.lit(1), n)
            )
        ).alias("start"))
        .withColumn("full", _digest(F.col("suffix"), F.col("start")))
        .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
    )
    hits = expressions.join(
        listed, (F.col("short") == F.col("prefix")) & (F.col("full") == F.col("digest"))
    )
    best = hits.groupBy("key").agg(
        F.max(
            F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("size"),
                F.length("rule_host").alias("host_size"),
                F.col("rule_verdict").alias("verdict"),
                F.concat("rule_host", "rule_path").alias("rule"),
            )
        ).alias("best")
    )
    found = best["best"]
    return pages.join(best, pages[url] == best["key"], "left").select(
        *[pages[c] for c in pages.columns],
        F.struct(
            host_of(pages[url]).alias("host"),
            path_of(pages[url]).alias("path"),
            found["rule"].alias("rule"),
            F.coalesce(found["verdict"], F.lit(default)).alias("verdict"),
        ).alias("judged"),
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A small rule list, as (host, path, verdict), as a table."""
    rows = [F.struct(*(F.lit(v).cast("string").alias(k) for k, v in zip(RULE_COLUMNS, rule))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))
