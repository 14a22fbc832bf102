"""Toxic passages: maximum-scoring segments of token log-odds.

A word's score is its log-odds between toxic and clean documents under an
informative Dirichlet prior.  Words that are not clearly toxic score slightly below
zero, so a passage of toxic words stands out as a segment with a high sum.  One
linear scan finds all such segments.  Extreme-value statistics turn a segment's sum
into the chance of meeting it in a clean text of the same length, and a logistic
curve turns a document's evidence into the probability of its label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.arrays import BARE, mix, spans_of_texts, text_bytes, word_hashes

_PASSAGE = "start bigint, stop bigint, sum double, chance double"


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their scores, the extreme-value rate, and the logistic curve."""

    words: np.ndarray
    scores: np.ndarray
    neutral: float
    rate: float
    slope: float
    offset: float


def best_segments(places: Sequence[int], scores: Sequence[float], neutral: float) -> list[tuple[int, int, float]]:
    """All maximal segments (start, stop, sum) of a text whose words score ``neutral`` but at the given places.

    ``neutral`` is negative and the scores positive, so only the scored words need a
    visit.  A segment is maximal if no prefix or suffix of it sums to zero or less and
    no longer segment has that property.
    """
    found: list[tuple[int, int, float, float]] = []  # start, stop, running sum before it and after it
    total, last = 0.0, 0
    for place, score in zip(places, scores):
        before = total + neutral * (place - last)
        total, last = before + score, place + 1
        start, left = place, before
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at -= 1
            if at < 0 or found[at][3] >= total:
                break
            start, left = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((start, last, left, total))
    return [(start, stop, right - left) for start, stop, left, right in found]


def extreme_value_rate(chances: np.ndarray, scores: np.ndarray, neutral: float) -> float:
    """The positive rate at which exp(rate * score) averages to 1 over the words of clean texts."""
    rest = 1 - chances.sum()
    low, high = 0.0, 1.0
    mean = lambda rate: (chances * np.exp(rate * scores)).sum() + rest * np.exp(rate * neutral)
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def passages(column: pa.Array, model: ToxicityModel) -> list[list[tuple[int, int, float, float]]]:
    """Per text: (first word, end, sum, chance of as high a sum in a clean text) of each segment."""
    data, offsets = text_bytes(column)
    out: list[list[tuple[int, int, float, float]]] = [[] for _ in range(len(offsets) - 1)]
    if not len(model.words):
        return out
    for first, last in spans_of_texts(offsets):
        words, starts = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], BARE)
        near = np.searchsorted(model.words, words).clip(max=len(model.words) - 1)
        hits = np.flatnonzero(model.words[near] == words)
        text = np.searchsorted(starts, hits, "right") - 1
        cuts = np.searchsorted(text, np.arange(last - first + 1))
        for t in np.unique(text):
            at = hits[cuts[t]:cuts[t + 1]]
            n = int(starts[t + 1] - starts[t])
            out[first + t] = [
                (start, stop, score, float(-np.expm1(-n * np.exp(-model.rate * score))))
                for start, stop, score in best_segments(
                    (at - starts[t]).tolist(), model.scores[near[at]].tolist(), model.neutral)]
    return out


def evidence(found: list[tuple[int, int, float, float]]) -> float:
    """A document's evidence: minus the logarithm of the chance of all its passages, damped."""
    return float(np.log1p(sum(-np.log(max(chance, 1e-300)) for *_, chance in found)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve of y over x by Newton's method with a weak prior on the slope."""
    design, weights, prior = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(design @ weights).clip(-30, 30)))
        slope = design.T @ (y - p) - prior @ weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + prior, slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, prior: float = 0.2, least_z: float = 2.7,
                 least_odds: float = 1.5, neutral: float = -0.1) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1); null labels are passed over.

    At most ``max_documents`` labels are used, chosen by a hash of their id; they are few
    enough to be sent to all tasks, so the texts are not shuffled.  A word is
    counted once for each pair of neighbours it has, so copies of a document count no
    more than the document.  The prior gives each word its share in all labelled texts,
    with the weight of ``prior`` times their size.  A word is toxic if its log-odds are at
    least ``least_odds`` and ``least_z`` standard deviations.  Without rows of both labels the model knows no words and scores all alike.
    """
    sample = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            toxic = batch["toxic"].to_numpy()
            for first, last in spans_of_texts(offsets):
                words, starts = word_hashes(data[offsets[first]:offsets[last]],
                                            offsets[first:last + 1] - offsets[first], BARE)
                ahead, behind = np.zeros((2, len(words)), np.uint64)
                ahead[1:], behind[:-1] = words[:-1], words[1:]
                full = starts[1:] > starts[:-1]  # no word has a neighbour in another text
                ahead[starts[:-1][full]], behind[starts[1:][full] - 1] = 0, 0
                context = mix(ahead * np.uint64(3) + behind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(context.view(np.int64)),
                     pa.array(np.repeat(toxic[first:last], np.diff(starts)))], names=["word", "context", "toxic"])

    counts = (chosen.mapInArrow(uses, "word bigint, context bigint, toxic int").distinct().groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).checkpoint())
    n_bad, n_good = (float(n or 0) for n in counts.agg(F.sum("bad"), F.sum("good")).first())
    if not n_bad or not n_good:
        toxic = chosen.agg(F.avg("toxic")).first()[0] or 0.0
        base = float(np.log((toxic + 1e-3) / (1.001 - toxic)))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), neutral, 1.0, 0.0, base)
    share = F.lit(prior) * (F.col("bad") + F.col("good"))
    weight = prior * (n_bad + n_good)
    odds = lambda n, total: F.log((n + share) / (F.lit(total + weight) - n - share))
    difference = odds(F.col("bad"), n_bad) - odds(F.col("good"), n_good)
    z = difference / F.sqrt(1 / (F.col("bad") + share) + 1 / (F.col("good") + share))
    clear = (counts.withColumn("z", z).where((difference >= least_odds) & (F.col("z") >= least_z))
             .select("word", "bad", "good").toArrow())
    bad, good = (clear[c].to_numpy().astype(float) + 0.5 for c in ("bad", "good"))
    scores = np.log(bad / n_bad) - np.log(good / n_good)
    words = clear["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    rate = extreme_value_rate(good / n_good, scores, neutral)
    model = ToxicityModel(words[order], scores[order], neutral, rate, 1.0, 0.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [evidence(found) for found in passages(batch["text"], model)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch["toxic"]], names=["x", "toxic"])

    seen = chosen.mapInArrow(weigh, "x double, toxic int").toArrow()
    slope, offset = fit_logistic(seen["x"].to_numpy(), seen["toxic"].to_numpy().astype(float))
    return model._replace(slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, least_chance: float = 0.05, text: str = "text",
                   score: str = "score", found: str = "passages") -> DataFrame:
    """Add the probability that a document is labelled toxic, and its significant passages.

    A passage has its first word and end as word positions, its sum, and the chance of as
    high a sum in a clean text of that length; those with a chance of at most
    ``least_chance`` are listed.  Words are runs of ASCII letters, digits and all other
    non-ASCII characters.  A null or empty text gets the score of a text without toxic
    words.  Columns named like the two new ones are replaced.
    """
    docs = docs.drop(score, found)
    schema = T.StructType([*docs.schema, T.StructField(score, T.DoubleType()),
                           T.StructField(found, T.ArrayType(T.StructType.fromDDL(_PASSAGE)))])
    passage = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("sum", pa.float64()),
                                  ("chance", pa.float64())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = passages(batch[text], model)
            x = np.array([evidence(segments) for segments in each])
            listed = [[dict(zip(("start", "stop", "sum", "chance"), s)) for s in segments if s[3] <= least_chance]
                      for segments in each]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-(model.slope * x + model.offset)))), pa.array(listed, passage)],
                names=[*batch.schema.names, score, found])

    return docs.mapInArrow(add, schema)


def is_held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all documents, by a checksum of the id, that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity labels without those of the held-out quarter."""
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~is_held_out("doc_id"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity score, and whether it reaches the threshold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, folder)))
    return scored.select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
