"""Allow and block rules for web addresses, found by a sorted sweep.

A host is written back to front, label by label, so a host and all its subdomains lie next to each
other in sort order and each rule's host is an interval. Intervals only nest. In one pass through
addresses and interval ends in sort order, the rules in force are those that the last end passed has
on its stack; among them, the longest whose path begins the address's path decides.

Addresses are dealt over many shares at random and each share sweeps past all intervals, so one popular
host does not gather in one task, and nothing is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.llm.tables import free_name
from snapcast.sources.tables import read_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels back to front, each followed by a full stop: ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def interval_ends(rules: DataFrame) -> DataFrame:
    """The sorted ends of all rule hosts' intervals with the rules in force from there on. A slash sorts
    right after the full stop, so a key with its last stop replaced by one ends the interval."""
    hosts = rules.groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_set(F.struct(F.length(F.concat("host", "path")).alias("size"), "host", "path", "verdict")).alias("own")
    )
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    pairs = hosts.select("key", F.explode(above).alias("outer"))
    pairs = pairs.join(hosts.select(F.col("key").alias("outer"), "own"), "outer")
    stacks = pairs.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("after"),
    )
    end = F.expr("concat(substring(key, 1, length(key) - 1), '/')")
    return stacks.select("key", F.col("inside").alias("stack")).unionByName(stacks.select(end.alias("key"), F.col("after").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", shares: int | None = None) -> DataFrame:
    """``pages`` with host, path, rule and verdict; existing columns with these names are replaced.

    ``rules`` has verdict, host and path; rows with a null are left out. A rule fits its host and all
    subdomains where the path starts with the rule's path. The longest fitting rule, host and path
    together, decides; of equally long ones the later in text order. ``rule`` is its host and path. Where none fits, and for an
    address that is null or has no ``://``, ``rule`` is null and the verdict is ``default``.
    """
    spark = pages.sparkSession
    shares = shares or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.drop(*(c for c in pages.columns if c.lower() in ("host", "path", "rule", "verdict")))
    share, key, stack, best = (free_name(pages, c) for c in ("share", "key", "stack", "best"))
    ends = interval_ends(rules.dropna(subset=["verdict", "host", "path"]).select("verdict", "host", "path").distinct())
    ends = ends.select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias(share), F.col("key").alias(key), F.col("stack").alias(stack)
    )
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = parts.withColumn(key, host_key(F.col("host"))).withColumn(share, F.pmod(F.xxhash64(*pages.columns), F.lit(shares)).cast("int"))
    sweep = Window.partitionBy(share).orderBy(F.col(key), F.col(stack).isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = parts.unionByName(ends, allowMissingColumns=True).withColumn(best, F.last(stack, ignorenulls=True).over(sweep))
    swept = swept.where(F.col(stack).isNull())
    fitting = F.filter(F.col(best), lambda rule: F.col("path").startswith(rule["path"]))
    swept = swept.withColumn(best, F.array_max(fitting))
    return swept.select(
        *pages.columns, "host", "path",
        F.concat(F.col(best)["host"], F.col(best)["path"]).alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.lit(default)).alias("verdict"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
