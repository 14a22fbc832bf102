"""Allowing and blocking urls by a list of host and path rules.

Each url is expanded into the expressions that a rule for it could have: the last labels of
its host with the first characters of its path.  Short hashes of expressions and rules are
joined, so a long list takes four bytes a rule in the join's key.  Full digests then
confirm each hit, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.lookup import join_checked

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What stands between the host and the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def short_hash(digest: Column | str) -> Column:
    """The first 32 bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of each distinct host and path that a rule fits.

    ``rules`` has a host in lower case, a path and a verdict per row; rows with a null are left
    out.  A rule fits its host and all subdomains if the path begins with the rule's.  The
    rule with most characters wins, then the one with the longer host, then ``block``.

    Urls are expanded only into the shapes that rules have, a number of host labels and of path
    characters.  There are few of these even in long lists, and nothing else could match.
    """
    expression = F.concat("host", "path")
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.size(F.split("host", r"\.", -1)).alias("labels"), F.char_length("path").alias("chars"),
        F.struct(F.char_length(expression).alias("size"), F.char_length("host").alias("host_size"), "verdict",
                 expression.alias("rule")).alias("best"), F.sha2(expression, 256).alias("rule_digest"))
    shapes = [F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
              for s in rules.select("labels", "chars").distinct().collect()]
    if not shapes:
        return urls.select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    hashed = rules.groupBy("rule_digest").agg(F.max("best").alias("best")).withColumn("short", short_hash("rule_digest"))
    found = (urls.select("host", "path").distinct().select("host", "path", F.inline(F.array(*shapes)))
             .where(F.char_length("path") >= F.col("chars"))
             .withColumn("digest", F.sha2(F.concat(F.call_function("substring_index", "host", F.lit("."), -F.col("labels")),
                                                   F.left("path", F.col("chars"))), 256))
             .withColumn("short", short_hash("digest")))
    # As a condition of the join, the digests would become its key; so they are compared on what it finds.
    confirmed = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("best")))
    return (join_checked(found, hashed, "short").groupBy("host", "path").agg(confirmed.alias("best"))
            .where("best is not null").select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add to each row its url's host and path, the rule that decides (else null) and the verdict.

    A url that no rule fits gets ``otherwise``; so do null urls and those without ``://``,
    whose host and path are empty.  Repeated rows stay.  Columns named like the added ones are
    replaced.  The rows are joined by url, so leave out large columns that aren't needed.
    """
    pages = (pages.withColumns({"_host": url_host(url), "_path": url_path(url)})
             .drop("host", "path", "rule", "verdict"))
    found = matching_rules(pages.select(F.col("_host").alias("host"), F.col("_path").alias("path")), rules)
    found = found.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "rule", "verdict")
    return (pages.join(found, ["_host", "_path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
            .withColumnsRenamed({"_host": "host", "_path": "path"}))


def page_verdicts(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = rules or spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
