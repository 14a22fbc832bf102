"""Secret scanning over all versions of many files, scanning each content once.

Every version is addressed by the SHA-256 of its text.  A ledger table records
which rule has scanned which content, and what it found there.  A scan reads only
contents with rules the ledger has no row for, appends to the ledger, and joins the
findings back to every path and version that holds the content.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import workspace


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches of a pattern, kept if the group has enough characters."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        """Changes with what the rule finds, so an edited rule scans everything anew."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Runs of one character class match whole, so their least length can stand in the pattern.
RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
_LEDGER = "blob string, rule string, spans array<struct<start: bigint, stop: bigint>>"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """What earlier scans recorded at this path; no rows if there is no such table yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_new_blobs(blobs: DataFrame, seen: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows of every (content, rule) pair of ``blobs`` (blob, text) that ``seen`` lacks.

    Spans are positions in code points, the end exclusive.  The text between
    matches and the matches themselves come from one split and one extraction;
    their running lengths give the positions.
    """
    versions = F.array(*[F.lit(r.version) for r in rules])
    done = seen.where(F.col("rule").isin([r.version for r in rules])).groupBy("blob").agg(
        F.collect_set("rule").alias("done"))
    todo = (blobs.dropDuplicates(["blob"]).join(done, "blob", "left")
            .withColumn("todo", F.array_except(versions, F.coalesce("done", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0))
    text = F.col("text")
    found = F.array(*[
        F.struct(F.lit(r.version).alias("rule"), F.lit(r.least).alias("least"),
                 F.when(F.array_contains("todo", r.version) & text.rlike(r.pattern),
                        F.arrays_zip(F.split(text, r.pattern, -1).alias("gap"),
                                     F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)).alias("hit"),
                                     F.regexp_extract_all(text, F.lit(r.pattern), F.lit(r.group)).alias("value"))
                        ).alias("parts"))
        for r in rules])
    parts = (todo.select("blob", "todo", F.explode(found).alias("f"))
             .where(F.array_contains("todo", F.col("f.rule")))
             .select("blob", "f.rule", "f.least", F.posexplode_outer("f.parts").alias("i", "part")))
    before = Window.partitionBy("blob", "rule").orderBy("i")
    stop = F.sum(F.char_length("part.gap") + F.coalesce(F.char_length("part.hit"), F.lit(0))).over(before)
    spans = parts.withColumn("stop", stop).withColumn(
        "span", F.when(F.char_length("part.value") >= F.col("least"),
                       F.struct((F.col("stop") - F.char_length("part.hit")).alias("start"), F.col("stop"))))
    return spans.groupBy("blob", "rule").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add to every row its content address ``blob`` and the ``findings`` in its text.

    ``findings`` is an array of (start, order, kind, stop), sorted; ``order`` is the
    rule's place in ``rules``.  A null text counts as empty, repeated rows stay, and
    the text column itself is dropped.  New scans are appended to ``ledger``, which a
    later call with the same path reuses; a run that fails midway leaves it as it was.
    """
    spark = versions.sparkSession
    addressed = versions.withColumn(text, F.coalesce(text, F.lit(""))).withColumn("blob", F.sha2(text, 256))
    scan_new_blobs(addressed.select("blob", F.col(text).alias("text")), read_ledger(spark, ledger), rules) \
        .write.mode("append").parquet(ledger)
    names = spark.createDataFrame([(r.version, i, r.kind) for i, r in enumerate(rules)],
                                  "rule string, order int, kind string")
    found = (read_ledger(spark, ledger).where(F.size("spans") > 0).dropDuplicates(["blob", "rule"])
             .join(F.broadcast(names), "rule").select("blob", "order", "kind", F.inline("spans"))
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "order", "kind", "stop")))
                                  .alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return (addressed.drop(text, "findings").join(found, "blob", "left")
            .withColumn("findings", F.coalesce("findings", none)))


def count_of(kind: str) -> Column:
    """The number of findings of one kind."""
    return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Per document: findings of each kind, all spans as text, and a digest of them.

    Without ``ledger`` the scan starts a ledger of its own and so reads every text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scanned = scan_versions(docs, ledger or workspace(spark, "blob_ledger", uuid.uuid4().hex))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.stop)), ",")
    counts = [count_of(r.kind).alias(f"n_{r.kind}") for r in RULES]
    return scanned.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"), "blob")
