"""From raw documents to tokens for training: five stages over one table of documents.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.  Its
result is written to the session's shared folder and read again before the next stage,
so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.line_templates import drop_recurring_lines
from rillet.llm.mixture import mix_sources
from rillet.llm.pieces import default_model, encode_texts
from rillet.llm.set_join import jaccard_components
from rillet.llm.toxicity import fit_toxicity, score_toxicity, training_labels
from rillet.session import workspace

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = fit_toxicity(docs, training_labels(spark, folder))
    scored = score_toxicity(docs, model, score="_toxicity", found="_passages")
    return scored.where(F.col("_toxicity") < TOXIC).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that recur in others; n_chars follows the text."""
    return with_length(drop_recurring_lines(docs)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent or more of its 5-word shingles: the smallest id."""
    copies = jaccard_components(docs, n=5, percent=80).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources repeated and thinned to their target weights."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_texts(docs, default_model()).drop("decoded")


def with_length(docs: DataFrame) -> DataFrame:
    """Set n_chars, if there is such a column, to the text's present length."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), workspace(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
