"""Vectors of an embeddings table that are fit to compare, and blocks of them for tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """True for a vector that is not null and holds no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def parts_for(rows: int, size: int) -> int:
    """How many parts of about ``size`` rows hold ``rows`` rows."""
    return max(1, -(-rows // size))


def part_of(key: Column | str, parts: int, seed: int = 0) -> Column:
    """A part number from a hash of the key, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(parts)).cast("int")


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width).astype(dtype)
    out = np.zeros((len(sizes), width), dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def one_row_per_id(vectors: DataFrame, id: str, vector: str, *more: str) -> DataFrame:
    """Repeated ids count once, with the first of their vectors in array order."""
    return vectors.where(F.col(id).isNotNull()).groupBy(id).agg(
        F.min(F.struct(vector, *more)).alias("_row")).select(id, "_row.*")
