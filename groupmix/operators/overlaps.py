"""Pairwise intersection areas of shapes, using a bounding-box join on a multi-level grid."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators.dissolve import (
    UNITS_PER_METRE,
    metres_to_units_sql,
    to_matrices,
)
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.operators.planar import intersection_areas_in_boxes
from groupmix.operators.shapes import explode_segments
from groupmix.sources.staging import stage

_BBOX_COLUMNS = ("west", "south", "east", "north")

# Approximate limits per batch of pairs. The height limit keeps stacked coordinates exact as floats.
_MAX_BATCH_EDGES = 1 << 13
_MAX_BATCH_HEIGHT = 1 << 44


def compute_intersection_areas(rings: DataFrame, threshold_m2: float) -> DataFrame:
    """Return ``(a, b, area)`` for shapes ``a <= b`` whose intersection area exceeds ``threshold_m2``.

    ``rings`` has columns ``shape_id, with_itself, polygon_no, ring_no, ring``, in metres. A shape is
    paired with itself only if ``with_itself`` is true. Area that a shape covers twice counts once.
    """
    endpoints = ", ".join(
        f"{metres_to_units_sql(coord)} AS {coord}" for coord in ("x0", "y0", "x1", "y1")
    )
    bounds = zip(("min(x0)", "min(y0)", "max(x0)", "max(y0)"), _BBOX_COLUMNS)
    shapes = stage(
        aggregate(
            explode_segments(rings),
            ["shape_id", "with_itself"],
            f"collect_list(struct(bigint(polygon_no), bigint(ring_no), {endpoints})) AS edges",
            *(f"{metres_to_units_sql(bound)} AS {side}" for bound, side in bounds),
        )
    )
    box_area = f"double(east - west) * (north - south) / {UNITS_PER_METRE**2}"
    pairs = _find_bbox_overlaps(shapes.drop("edges")).filter(
        f"west < east AND {box_area} > {threshold_m2}"
    )
    for side in ("a", "b"):
        shape_edges = shapes.selectExpr(f"shape_id AS {side}", f"edges AS {side}_edges")
        pairs = skew_join(pairs, shape_edges, [side])
    area = F.arrow_udf(_batch_intersection_areas, "double")(
        "a_edges", "b_edges", F.array(*_BBOX_COLUMNS)
    )
    pair_areas = repartition_by_keys(pairs, ["a", "b"]).select(
        "a", "b", area.alias("area")
    )
    return stage(pair_areas).filter(F.col("area") > threshold_m2)


def _find_bbox_overlaps(boxes: DataFrame) -> DataFrame:
    """Return each pair ``(a, b)`` of overlapping bounding boxes once, with their intersection.

    Each box is indexed at the grid level that matches its size, where it covers at most four cells.
    It probes that level and every coarser level in use.
    """
    size = "greatest(east - west, north - south, 1)"
    with_level = boxes.selectExpr("*", f"int(ceil(log2({size}))) AS own_level")

    def explode_cells(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.selectExpr(
                "*", "explode(sequence(west >> level, east >> level)) AS cell_x"
            )
            .selectExpr(
                "*", "explode(sequence(south >> level, north >> level)) AS cell_y"
            )
            .select(
                "level", "cell_x", "cell_y", F.struct(*with_level.columns).alias(alias)
            )
        )

    with_all_levels = with_level.withColumn(
        "levels", with_level.selectExpr("collect_set(own_level)").scalar()
    )
    probes = with_all_levels.selectExpr("*", "explode(levels) AS level").filter(
        "level >= own_level"
    )
    indexed = with_level.selectExpr("*", "own_level AS level")
    candidates = skew_join(
        explode_cells(probes, "p"),
        explode_cells(indexed, "q"),
        ["level", "cell_x", "cell_y"],
    )
    is_ordered_pair = (
        "p.shape_id < q.shape_id OR p.shape_id = q.shape_id AND p.with_itself"
    )
    intersections = candidates.filter(
        f"p.own_level < level OR {is_ordered_pair}"
    ).selectExpr(
        "*",
        "least(p.shape_id, q.shape_id) AS a",
        "greatest(p.shape_id, q.shape_id) AS b",
        *(f"greatest(p.{side}, q.{side}) AS {side}" for side in _BBOX_COLUMNS[:2]),
        *(f"least(p.{side}, q.{side}) AS {side}" for side in _BBOX_COLUMNS[2:]),
    )
    deduplicated = intersections.filter(
        "cell_x = west >> level AND cell_y = south >> level"
    )
    return deduplicated.select("a", "b", *_BBOX_COLUMNS)


def _batch_intersection_areas(
    first: pa.Array, second: pa.Array, boxes: pa.Array
) -> pa.Array:
    """Compute each pair's intersection area within its shared bounding box, in batches."""
    a = to_matrices(first)
    b = to_matrices(second)
    bounds = boxes.flatten().to_numpy().reshape(-1, 4)
    cumulative_edges = np.cumsum(np.add(first.value_lengths(), second.value_lengths()))
    cumulative_height = np.cumsum(bounds[:, 3] - bounds[:, 1], dtype=float)
    batch_ids = (
        cumulative_edges // _MAX_BATCH_EDGES + cumulative_height // _MAX_BATCH_HEIGHT
    )
    batches = pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    )
    areas = [
        intersection_areas_in_boxes(a[start:end], b[start:end], bounds[start:end])
        for start, end in batches
    ]
    return pa.array(np.concatenate(areas) / UNITS_PER_METRE**2)
