"""Planar geometry run within a task: per-tile polygon union, intersection areas and ring tracing.

Coordinates are integers. A polygon is a matrix of its edges, ``ring_no, x0, y0, x1, y1``, in any
order; horizontal edges may be omitted.
"""

from collections import defaultdict
from math import atan2

import numpy as np

# Edges closer than this are treated as coincident, to absorb rounding error from earlier unions.
_SLIVER_TOLERANCE = 4

# Where two edges cross, rounding leaves a horizontal joint between them that is shorter than this.
_JOINT_TOLERANCE = 1000

# Larger sets of polygons are unioned recursively in halves, to limit interior edge crossings.
_MAX_BATCH_POLYGONS = 16


def union_in_box(
    polygons: list[np.ndarray], box: tuple[int, int, int, int]
) -> np.ndarray:
    """Return the union clipped to ``(west, south, east, north)``, with the interior left of each edge.

    Uses slab decomposition: horizontal cuts through every vertex and crossing give slabs in which no
    edges intersect. Within a slab, an edge is on the boundary if exactly one side of it is covered.
    """
    if len(polygons) > _MAX_BATCH_POLYGONS:
        mid = len(polygons) // 2
        polygons = [
            union_in_box(polygons[:mid], box),
            union_in_box(polygons[mid:], box),
        ]
    polygon_ids = np.repeat(
        np.arange(len(polygons)), [len(polygon) for polygon in polygons]
    )
    edges = np.vstack(polygons)
    source_idx, lines = _orient_and_clip_edges(edges[:, 1:], box)
    if not len(lines):
        return edges[:0]
    line_idx, bottom, top, x_bottom, x_top = _slab_pieces(lines, box)

    covered = _is_covered_to_right(
        polygon_ids[source_idx][line_idx], edges[source_idx, 0][line_idx]
    )
    is_separate = (np.diff(bottom) != 0) | (
        np.diff(x_bottom + x_top) > 2 * _SLIVER_TOLERANCE
    )
    distinct = np.flatnonzero(np.append(is_separate, True))
    boundary = distinct[np.diff(covered[distinct], prepend=False)]

    # Merge consecutive pieces of the same line, and orient those that enter the interior downwards.
    boundary = boundary[np.argsort(line_idx[boundary], kind="stable")]
    prev_idx, next_idx = boundary[:-1], boundary[1:]
    breaks = (line_idx[prev_idx] != line_idx[next_idx]) | (
        top[prev_idx] != bottom[next_idx]
    )
    breaks |= covered[prev_idx] != covered[next_idx]
    first = np.append(boundary[:1], next_idx[breaks])
    last = np.append(prev_idx[breaks], boundary[-1:])
    upward_edges = np.column_stack(
        [x_bottom[first], bottom[first], x_top[last], top[last]]
    )
    directed_edges = np.where(
        covered[first, None], upward_edges[:, [2, 3, 0, 1]], upward_edges
    )
    return np.column_stack([np.ones(len(first)), np.rint(directed_edges)]).astype(
        np.int64
    )


def intersection_areas_in_boxes(
    a: list[np.ndarray], b: list[np.ndarray], boxes: np.ndarray
) -> np.ndarray:
    """Return the intersection area of each pair of shapes within its box.

    A shape's edge matrix has a leading ``polygon_no`` column. The boxes are stacked vertically, so
    that a single pass over the slabs handles all pairs.
    """
    shapes = [
        _union_if_many_polygons(*shape_and_box)
        for side in (a, b)
        for shape_and_box in zip(side, boxes.tolist())
    ]
    edges = np.vstack(shapes)
    shape_ids = np.repeat(np.arange(len(shapes)), list(map(len, shapes)))
    pair_ids = shape_ids % len(boxes)
    offsets = np.column_stack(
        [-boxes[:, 0], np.cumsum(boxes[:, 3] - boxes[:, 1]) - boxes[:, 3]]
    )
    offsets = np.tile(offsets, 2)
    stacked_boxes = (boxes + offsets)[pair_ids]
    source_idx, lines = _orient_and_clip_edges(
        edges[:, 2:] + offsets[pair_ids], stacked_boxes.T
    )
    if not len(lines):
        return np.zeros(len(boxes))
    line_idx, bottom, top, x_bottom, x_top = _slab_pieces(
        lines, stacked_boxes[source_idx].T
    )

    edge_idx, in_both = source_idx[line_idx], True
    for side_mask in (
        shape_ids[edge_idx] < len(boxes),
        shape_ids[edge_idx] >= len(boxes),
    ):
        covered = _is_covered_to_right(
            edges[edge_idx[side_mask], 0], edges[edge_idx[side_mask], 1]
        )
        in_both &= np.append(False, covered)[np.cumsum(side_mask)]
    widths = np.diff(x_bottom + x_top) / 2
    areas = np.where(
        in_both[:-1] & (widths > _SLIVER_TOLERANCE), widths * (top - bottom)[:-1], 0
    )
    return np.bincount(pair_ids[edge_idx[:-1]], areas, len(boxes))


def trace_rings(edges: np.ndarray) -> list[np.ndarray]:
    """Chain directed ``x0, y0, x1, y1`` edges into closed rings that visit no vertex twice."""
    adjacency = defaultdict(list)
    for x0, y0, x1, y1 in sorted(edges.tolist()):
        adjacency[x0, y0].append((x1, y1))
    rings = []
    for start in list(adjacency):
        path, path_index, previous = [start], {start: 0}, start
        while successors := adjacency[path[-1]]:
            current = path[-1]
            if len(successors) > 1:
                successors.sort(
                    key=lambda successor: _turn_angle(previous, current, successor)
                )
            previous, next_vertex = current, successors.pop()
            if next_vertex in path_index:
                cycle = path[path_index[next_vertex] :]
                rings.append(_remove_joint_artifacts(np.array(cycle, float)))
                del path[-len(cycle) :]
                for vertex in cycle:
                    del path_index[vertex]
            path_index[next_vertex] = len(path)
            path.append(next_vertex)
    return rings


def signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum()) / 2


def _union_if_many_polygons(shape: np.ndarray, box) -> np.ndarray:
    """Union a shape with many polygons to limit edge crossings; return any other shape unchanged."""
    if shape[:, 0].max() <= _MAX_BATCH_POLYGONS:
        return shape
    shape = shape[np.argsort(shape[:, 0])]
    union = union_in_box(
        np.split(shape[:, 1:], np.flatnonzero(np.diff(shape[:, 0])) + 1), box
    )
    return np.insert(union, 0, 1, axis=1)


def _orient_and_clip_edges(edges: np.ndarray, box) -> tuple[np.ndarray, np.ndarray]:
    """Orient edges upwards and clamp any parts left or right of the box to its sides."""
    west, south, east, north = box
    x0, y0, x1, y1 = np.where(
        edges[:, [1]] > edges[:, [3]], edges[:, [2, 3, 0, 1]], edges
    ).T
    x_in = np.clip(x0, west, east)
    x_out = np.clip(x1, west, east)
    slope = (y1 - y0) / np.where(x0 == x1, np.inf, x1 - x0)
    y_in, y_out = (
        np.clip(np.rint(y0 + (x - x0) * slope), y0, y1) for x in (x_in, x_out)
    )
    segments = [
        (x_in, y0, x_in, y_in),
        (x_in, y_in, x_out, y_out),
        (x_out, y_out, x_out, y1),
    ]
    lines = np.stack([np.column_stack(segment) for segment in segments])
    has_height = np.maximum(lines[..., 1], south) < np.minimum(lines[..., 3], north)
    return np.nonzero(has_height)[1], lines[has_height]


def _slab_pieces(lines: np.ndarray, box) -> tuple[np.ndarray, ...]:
    """Split lines into pieces ``line_idx, bottom, top, x_bottom, x_top``, sorted by slab and x."""
    x0, y0, x1, y1 = lines.T
    y_min = np.maximum(y0, box[1])
    y_max = np.minimum(y1, box[3])
    slab_bounds = np.union1d(y_min, y_max)
    while True:
        first_slab = np.searchsorted(slab_bounds, y_min)
        counts = np.searchsorted(slab_bounds, y_max) - first_slab
        line_idx = np.repeat(np.arange(len(lines)), counts)
        slab_idx = (
            np.arange(len(line_idx))
            + (first_slab + counts - np.cumsum(counts))[line_idx]
        )
        ys = np.stack([slab_bounds[slab_idx], slab_bounds[slab_idx + 1]])
        xs = x0[line_idx] + (ys - y0[line_idx]) * ((x1 - x0) / (y1 - y0))[line_idx]
        order = np.lexsort((xs.sum(axis=0), slab_idx))
        line_idx, (bottom, top), xs = line_idx[order], ys[:, order], xs[:, order]

        dx_bottom, dx_top = np.diff(xs)
        crossings = np.flatnonzero(
            (np.diff(bottom) == 0) & (np.minimum(dx_bottom, dx_top) < -1)
        )
        crossing_height = (
            (top - bottom)[crossings]
            * dx_bottom[crossings]
            / (dx_bottom - dx_top)[crossings]
        )
        refined_bounds = np.union1d(
            slab_bounds, np.rint(bottom[crossings] + crossing_height)
        )
        if len(refined_bounds) == len(slab_bounds):
            return line_idx, bottom, top, *xs
        slab_bounds = refined_bounds


def _is_covered_to_right(polygon_ids: np.ndarray, ring_no: np.ndarray) -> np.ndarray:
    """Return whether any polygon covers the area immediately to the right of each piece.

    A slab crosses every ring an even number of times, so running sums need no reset between slabs.
    """
    depth_delta = np.minimum(ring_no, 2)
    depth_delta[np.lexsort((ring_no, polygon_ids))[1::2]] *= -1
    by_polygon = np.argsort(polygon_ids, kind="stable")
    coverage_delta = np.empty_like(depth_delta)
    coverage_delta[by_polygon] = np.diff(
        (np.cumsum(depth_delta[by_polygon]) == 1).astype(int), prepend=0
    )
    return np.cumsum(coverage_delta) > 0


def _remove_joint_artifacts(corners: np.ndarray) -> np.ndarray:
    """Close the ring through ``corners``, dropping joints that would cause tiny self-intersections."""
    dx, dy = (corners - np.roll(corners, 1, axis=0)).T
    is_joint_end = (dy == 0) & (np.abs(dx) < _JOINT_TOLERANCE)
    vertices = corners if is_joint_end.all() else corners[~is_joint_end]
    return np.vstack([vertices, vertices[:1]])


def _turn_angle(a: tuple[int, int], b: tuple[int, int], c: tuple[int, int]) -> float:
    ux = b[0] - a[0]
    uy = b[1] - a[1]
    vx = c[0] - b[0]
    vy = c[1] - b[1]
    return atan2(ux * vy - uy * vx, ux * vx + uy * vy)
