"""The nearest points on a sphere, found in cubes that grow until they hold enough.

Positions become points in space, so the date line and the poles need no special care.  In
each step a position looks into the cubes around it.  It is done when the k-th point found
is nearer than the cubes reach; the others go on with cubes four times as wide.  A position
that goes on has few points close by, so only a few such positions fit into one cube, and a
crowded cube is never compared with many of them.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.lookup import join_checked
from rillet.operators.ranking import top_k_per_group
from rillet.session import checkpoint_dir

EARTH_RADIUS = 6_371_000.0
_POSITION = ["latitude", "longitude"]
_AXES = ["x", "y", "z"]


def nearest_points(points: DataFrame, key: str, k: int, first_width: float = 16.0) -> DataFrame:
    """(latitude, longitude, near): each position's k nearest points, those at the position itself included.

    ``near`` lists (place, ``key``, metres) by distance to the millimetre, then ``key``.  It is
    shorter if there are fewer points.  Positions are in degrees, without nulls; ``key`` is unique.
    """
    checkpoint_dir(points.sparkSession)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # Of the points at one position, only the k with the smallest keys can be among anyone's nearest.
    points = top_k_per_group(points.select(key, *_POSITION), _POSITION, [F.asc(key)], k, "_nth").select(
        key, *_POSITION, "_nth", (EARTH_RADIUS * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS * F.cos(lat) * F.sin(lon)).alias("y"), (EARTH_RADIUS * F.sin(lat)).alias("z")).checkpoint()
    waiting = points.where("_nth = 1").select(*_POSITION, *[F.col(c).alias(f"_{c}") for c in _AXES])
    # Differences of angles keep digits that differences of x, y and z lose.  Far points are measured from the opposite.
    square = lambda x: x * x
    across = F.cos(lat) * F.cos("_lat")
    half = square(F.sin((lat - F.col("_lat")) / 2)) + across * square(F.sin((lon - F.col("_lon")) / 2))
    rest = square(F.sin((lat + F.col("_lat")) / 2)) + across * square(F.cos((lon - F.col("_lon")) / 2))
    metres = (F.when(half <= 0.5, 2 * EARTH_RADIUS * F.asin(F.sqrt(half)))
              .otherwise(EARTH_RADIUS * (math.pi - 2 * F.asin(F.sqrt(rest)))))
    found, width = [], first_width
    while True:
        reach, everything = width / 2, width > 4 * EARTH_RADIUS
        cubes = waiting
        for c in _AXES:
            low, high = (F.floor((F.col(f"_{c}") + side * reach) / width) for side in (-1, 1))
            cubes = cubes.withColumn(f"_cube_{c}", F.explode(F.sequence(low, high)))
        inside = points.select(key, lat.alias("_lat"), lon.alias("_lon"), *[
            F.floor(F.col(c) / width).alias(f"_cube_{c}") for c in _AXES])
        near = join_checked(inside, cubes, [f"_cube_{c}" for c in _AXES]).withColumn("metres", metres)
        best = top_k_per_group(near, _POSITION, [F.round("metres", 3), F.asc(key)], k, "place")
        lists = best.groupBy(*_POSITION).agg(F.sort_array(F.collect_list(F.struct("place", key, "metres"))).alias("near"),
                                             F.max("metres").alias("_far"))
        if not everything:  # one millimetre more, for points that are as far after rounding
            lists = lists.where((F.size("near") == k) & (F.col("_far") + 0.001 <= reach))
        found.append(lists.drop("_far").checkpoint())
        if everything:
            break
        waiting = waiting.join(found[-1], _POSITION, "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        width *= 4
    return functools.reduce(DataFrame.unionByName, found)
