"""Shape simplification with the Douglas-Peucker algorithm."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RING_POSITIONS = 4


def simplify(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Drop positions from each ``shape`` within ``tolerance`` of the segment that replaces them.

    Every ring keeps its first and last position, and at least four in total. Spark expressions
    cannot express the recursion, so it runs in NumPy, vectorised over all rings in a batch.
    """

    @F.arrow_udf("array<array<array<struct<x: double, y: double>>>>")
    def simplify_parts(parts: pa.Array) -> pa.Array:
        polygons = parts.flatten()
        rings = polygons.flatten()
        positions = rings.flatten()
        ring_ids = np.repeat(np.arange(len(rings)), rings.value_lengths())
        points = positions.field("x").to_numpy() + 1j * positions.field("y").to_numpy()
        keep = _positions_to_keep(points, ring_ids, tolerance)
        simplified = _to_list_array(
            positions.filter(keep), np.bincount(ring_ids[keep], minlength=len(rings))
        )
        return _to_list_array(
            _to_list_array(simplified, polygons.value_lengths()), parts.value_lengths()
        )

    return shapes.withColumn(
        "shape", F.col("shape").withField("parts", simplify_parts("shape.parts"))
    )


def _positions_to_keep(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a keep mask by repeatedly splitting spans between kept points at their farthest point."""
    index = np.arange(len(points))
    left = np.searchsorted(ring_ids, ring_ids, "left")
    right = np.searchsorted(ring_ids, ring_ids, "right") - 1
    keep = (index == left) | (index == right)
    n_kept = np.bincount(ring_ids[keep])
    index = index[~keep]
    left = left[~keep]
    right = right[~keep]

    while len(index):
        distance = _distance_to_segment(points[index], points[left], points[right])
        is_span_start = np.diff(left, prepend=-1) != 0
        span_ids = np.cumsum(is_span_start) - 1
        farthest = np.lexsort((-distance, span_ids))[is_span_start]
        span_ring_ids = ring_ids[index[farthest]]
        below_minimum = (n_kept[span_ring_ids] < MIN_RING_POSITIONS) & (
            np.diff(span_ring_ids, prepend=-1) != 0
        )
        should_split = (distance[farthest] > tolerance * (1 - 1e-9)) | below_minimum
        keep[index[farthest[should_split]]] = True
        np.add.at(n_kept, span_ring_ids[should_split], 1)

        split_idx = index[farthest][span_ids]
        left = np.where(index > split_idx, split_idx, left)
        right = np.where(index < split_idx, split_idx, right)
        pending = should_split[span_ids] & (index != split_idx)
        index = index[pending]
        left = left[pending]
        right = right[pending]
    return keep


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    offset, chord = point - start, end - start
    projection = np.divide(
        offset, chord, out=np.zeros_like(offset), where=chord != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * chord)


def _to_list_array(values: pa.Array, sizes) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
