"""Convex hulls per group. Large groups are split into chunks whose partial hulls are then merged."""

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate

# Approximate maximum number of points collected for one partial hull.
POINTS_PER_CHUNK = 4096


def convex_hulls(
    points: DataFrame, keys: Sequence[str], lot_points: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Return ``n_points`` and the anticlockwise hull ``corners`` of each key's ``(x, y)`` rows.

    A single point gives one corner, and collinear points give their two endpoints. ``points`` is
    read twice.
    """
    hull_udf = F.arrow_udf(_convex_hull_batch, "array<struct<x: double, y: double>>")
    with_counts = skew_join(
        points, aggregate(points, keys, "count(*) AS n_points"), keys
    )
    salt = F.expr(f"pmod(xxhash64(x, y), ceil(n_points / {lot_points})) AS lot")
    chunks = with_counts.groupBy(*keys, "n_points", salt).agg(
        F.expr("collect_list(struct(x, y)) AS points")
    )
    partial_hulls = chunks.withColumn("corners", hull_udf(F.sort_array("points")))
    merged = aggregate(
        partial_hulls, [*keys, "n_points"], "flatten(collect_list(corners)) AS points"
    )
    return merged.select(
        *keys, "n_points", hull_udf(F.sort_array("points")).alias("corners")
    )


def _convex_hull_batch(lists: pa.Array) -> pa.Array:
    points = zip(*(axis.to_numpy().tolist() for axis in lists.flatten().flatten()))
    hulls = []
    for n_points in lists.value_lengths().to_pylist():
        sorted_points = list(dict.fromkeys(islice(points, n_points)))
        hulls.append(
            _lower_hull(sorted_points) + _lower_hull(sorted_points[::-1])
            or sorted_points
        )
    return pa.array(hulls, pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))


def _lower_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Return the lower hull of sorted points, excluding the last (monotone chain; Andrew, 1979)."""
    chain = []
    for x, y in points:
        while len(chain) > 1:
            (x0, y0), (x1, y1) = chain[-2:]
            if (x1 - x0) * (y - y0) > (y1 - y0) * (x - x0):
                break
            chain.pop()
        chain.append((x, y))
    return chain[:-1]
