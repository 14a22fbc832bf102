"""Exact search for the highest inner products, term at a time.

Every vector component is a term and every non-zero component a weighted posting.
The vectors are dealt into shards and the queries into blocks.  For each pair of
a shard and a block, one task adds up the postings of the queries' terms in a dense
array of scores and keeps the best k of each query; the shards' lists are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.vectors import is_finite, matrix, one_row_per_id, part_of, parts_for

_FOUND = "shard int, block int, query_id bigint, vec_id bigint, score bigint"
_SCORES = 1 << 21  # scores that a task holds at once


def best_of_shard(rows: pa.Table, k: int) -> pa.Table:
    """The k best vectors of the shard for each query, ties to the smaller id, never the query itself."""
    queries, vectors = rows.filter(pc.field("asks")), rows.filter(~pc.field("asks")).sort_by("vec_id")
    shard, block = rows["shard"][0].as_py(), rows["block"][0].as_py()
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    wide, narrow = matrix(vectors["weights"], np.int64), matrix(queries["weights"], np.int64)
    postings = [(np.flatnonzero(column), column[column != 0]) for column in wide.T]
    out = []
    step = max(1, _SCORES // max(1, len(ids)))
    for first in range(0, len(query_ids), step):
        rows = narrow[first:first + step]
        scores = np.zeros((len(rows), len(ids)), np.int64)
        for term, (at, weight) in zip(rows.T, postings):
            using = np.flatnonzero(term)
            if len(at) == len(ids) and len(using) == len(rows):  # a full list needs no scatter
                scores += term[:, None] * weight
            elif len(at) and len(using):
                scores[np.ix_(using, at)] += term[using, None] * weight
        for query, score in zip(query_ids[first:first + step], scores):
            others = np.flatnonzero(ids != query)
            score = score[others]
            if len(score) > k:
                least = np.partition(score, len(score) - k)[len(score) - k]
                above, equal = np.flatnonzero(score > least), np.flatnonzero(score == least)
                best = np.concatenate([above, equal[:k - len(above)]])
            else:
                best = np.arange(len(score))
            out.append((np.full(len(best), query), ids[others[best]], score[best]))
    columns = [np.concatenate(c) if out else np.zeros(0, np.int64) for c in (zip(*out) if out else ([], [], []))]
    n = len(columns[0])
    return pa.table([np.full(n, shard, np.int32), np.full(n, block, np.int32), *columns],
                    names=["shard", "block", "query_id", "vec_id", "score"])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 16_384,
                       block_rows: int = 2_048) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products among ``vectors``.

    Both tables hold vec_id and weights, an array of integers; a missing component
    counts as zero.  Ties go to the smaller vec_id, and a vector is never its own
    answer.  Rows with a null id are left out, and repeated ids count once.  Scores
    must fit 64 bits.  A query without any candidate has no rows.
    """
    vectors = one_row_per_id(vectors, "vec_id", "weights")
    queries = one_row_per_id(queries, "vec_id", "weights")
    shards, blocks = parts_for(vectors.count(), shard_rows), parts_for(queries.count(), block_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(every(shards).alias("shard"), part_of("vec_id", blocks).alias("block"), "vec_id", "weights",
                          F.lit(True).alias("asks"))
    right = vectors.select(part_of("vec_id", shards).alias("shard"), every(blocks).alias("block"), "vec_id", "weights",
                           F.lit(False).alias("asks"))
    found = left.union(right).groupBy("shard", "block").applyInArrow(lambda rows: best_of_shard(rows, k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100, scale: int = 1024, k: int = 10) -> DataFrame:
    """The k highest inner products of every hundredth embedding with all others, in whole steps of 1/scale."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").where(is_finite("embedding"))
    vectors = table.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
