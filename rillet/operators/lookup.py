"""Attach labels from a dimension table, and joins whose broadcast is checked by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_labels(df: DataFrame, dim: DataFrame, key: str, labels: list[str], bounded: bool = False) -> DataFrame:
    """Left-join ``labels`` of ``dim`` onto ``df`` by ``key``; unknown keys get nulls.

    ``bounded`` says that ``df`` is a result of known small size, such as a
    top-k.  Its keys are then broadcast to narrow the dimension with a semi
    join, so the dimension is scanned once and never shuffled, and the final
    join is between two small tables.  Otherwise the join is planned by size at
    run time.  ``dim`` must hold each key once.
    """
    dim = dim.select(key, *labels)
    if bounded:
        keys = F.broadcast(df.select(key).distinct())
        dim = F.broadcast(dim.join(keys, key, "left_semi"))
    return df.join(dim, key, "left")


def rows_for_keys(dim: DataFrame, key: str, ids) -> DataFrame:
    """Rows of ``dim`` whose key is in ``ids`` (a list or a one-column DataFrame), in one pass.

    A list becomes one ``IN`` filter; a DataFrame of ids is semi-joined, broadcast
    only when a count shows it is small.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
        return join_checked(dim, wanted, key, "left_semi")
    return dim.where(F.col(key).isin(list(dict.fromkeys(ids))))


def join_checked(df: DataFrame, side: DataFrame, on, how: str = "inner",
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Join ``side`` onto ``df``, broadcasting ``side`` only when a count shows it has at
    most ``max_broadcast_rows`` rows.

    The count stops after ``max_broadcast_rows + 1`` rows.  Above the bound the
    join is left to the planner (a shuffle join, with adaptive skew
    splitting), so a side that grows with the data is never shipped to every
    executor.  ``side`` is evaluated again by the join, so it should be cheap
    to compute, such as an aggregate over a few columns.
    """
    small = side.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    return df.join(F.broadcast(side) if small else side, on, how)
