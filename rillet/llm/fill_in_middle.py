"""Fill-in-the-middle training texts: move a middle part behind what follows it.

A text is a row of units, such as characters.  One match of the repeated unit over the
whole text keeps where every repetition ends.  That list gives the number of units and
turns any two unit counts into cut offsets, without a loop over the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.arrays import spans_of_texts, text_bytes

_BATCH_BYTES = 4 << 20
_ADDED = (("form", T.StringType(), pa.string()), ("n", T.LongType(), pa.int64()),
          ("prefix_chars", T.LongType(), pa.int64()), ("middle_chars", T.LongType(), pa.int64()))


class Marks(NamedTuple):
    """What stands before each part.  No mark may be part of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def pattern(self) -> str:
        return "|".join(map(re.escape, self))


def draws(key: Column | str, seed: int, n: int = 4) -> Column:
    """``n`` whole numbers below 2**32 that depend on the seed and the key alone (null: an empty key)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)])


def rearrange(text: str, draw: list[int], unit: regex.Pattern, marks: Marks, percent: int,
              suffix_first: int) -> tuple[str, str, int, int | None, int | None]:
    """The training text, its form, its number of units, and the characters in its prefix and middle."""
    match = unit.fullmatch(text)
    if match is None:
        raise ValueError(f"the unit {unit.pattern!r} does not cover the whole text")
    ends = match.ends(1)
    n = len(ends)
    if not n or draw[2] % 100 >= percent or any(mark in text for mark in marks):
        return text, "plain", n, None, None
    first, last = (ends[k - 1] if k else 0 for k in sorted((draw[0] % (n + 1), draw[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draw[3] % 100 < suffix_first:
        moved, form = marks.suffix + suffix + marks.prefix + prefix + marks.middle + middle, "spm"
    else:
        moved, form = marks.prefix + prefix + marks.suffix + suffix + marks.middle + middle, "psm"
    return moved, form, n, first, last - first


def move_middles(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = ".", marks: Marks = Marks(),
                 percent: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``suffix_first`` percent of them with the suffix before the prefix.

    ``unit`` is a pattern whose repetitions cover every text: ``.`` cuts between any two
    characters, ``\\S+\\s*|\\s+`` only between words.  Both cuts fall after a number of units drawn
    from the seed and the key, so reruns agree and repeated rows are cut alike.  Added are
    ``form`` (psm: prefix, suffix, middle; spm: suffix, prefix, middle; plain: unchanged), the
    number of units ``n``, and the characters in the prefix and the middle, null if plain.
    Empty texts and those that hold a mark stay plain; a null text counts as empty.  Other
    columns stay; those named like an added one are replaced.  A task needs some 60 bytes for
    each unit of the longest text.
    """
    added = [name for name, _, _ in _ADDED]
    kept = [c for c in docs.columns if c not in (text, *added)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(text, T.StringType()),
                           *(T.StructField(name, kind) for name, kind, _ in _ADDED)])

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = regex.compile(f"({unit})*", regex.DOTALL)
        for batch in batches:
            texts, drawn = batch.column(len(kept)), batch.column(len(kept) + 1)
            for first, last in spans_of_texts(text_bytes(texts)[1], _BATCH_BYTES):
                size = last - first
                moved = [rearrange(t or "", d, repeated, marks, percent, suffix_first)
                         for t, d in zip(texts.slice(first, size).to_pylist(), drawn.slice(first, size).to_pylist())]
                columns = list(zip(*moved))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, size) for i in range(len(kept))), pa.array(columns[0], pa.string()),
                     *(pa.array(values, kind) for values, (_, _, kind) in zip(columns[1:], _ADDED))],
                    names=schema.names)

    return docs.select(*kept, text, draws(key, seed).alias("_draws")).mapInArrow(move, schema)


def original_text(text: Column | str = "text", form: Column | str = "form", marks: Marks = Marks()) -> Column:
    """The text as it was before ``move_middles``, from the rearranged text and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    # What stands before the first mark is empty.
    first, second, middle = (F.get(F.split(text, marks.pattern, -1), F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(text))


def moved_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was cut, and digests of the training text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return move_middles(docs).select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                     F.sha2("text", 256).alias("output_sha256"),
                                     F.sha2(original_text(), 256).alias("restored_sha256"))
