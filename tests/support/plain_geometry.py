"""Brute-force reference implementations of planar geometry operations."""

from itertools import pairwise

import numpy as np


def ring_area(ring) -> float:
    x, y = (np.array(ring, float) - ring[0]).T
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])) / 2


def points_in_polygons(polygons, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Return a mask of the points that lie inside any polygon's shell and outside its holes."""

    def points_in_ring(ring):
        inside = np.zeros(len(xs), bool)
        for (x0, y0), (x1, y1) in pairwise(ring):
            if y0 != y1:
                inside ^= ((y0 > ys) != (y1 > ys)) & (
                    xs < x0 + (ys - y0) / (y1 - y0) * (x1 - x0)
                )
        return inside

    result = np.zeros(len(xs), bool)
    for shell, *holes in polygons:
        result |= points_in_ring(shell) & ~np.any(
            [points_in_ring(hole) for hole in holes], axis=0
        )
    return result


def assert_is_union(outline, area: float, polygons) -> None:
    """Assert that ``outline`` is the union of ``polygons`` and has the given ``area``.

    Coverage is checked by random sampling: ``outline`` must cover the same points, once each.
    """
    rng = np.random.default_rng(0)
    shells = [np.array(rings[0], float) for rings in [*polygons, *outline]]
    samples_per_shell = max(20_000 // len(shells), 50)
    xs, ys = np.vstack(
        [rng.uniform(s.min(0), s.max(0), (samples_per_shell, 2)) for s in shells]
    ).T
    expected = points_in_polygons(polygons, xs, ys)
    coverage = sum(points_in_polygons([rings], xs, ys).astype(int) for rings in outline)
    weights = np.repeat(
        [np.ptp(shell, axis=0).prod() for shell in shells], samples_per_shell
    )
    assert weights[coverage != expected].sum() <= 2e-4 * weights[expected].sum()

    assert all(
        ring[0] == ring[-1] and len(ring) > 3 for rings in outline for ring in rings
    )
    ring_areas = [[abs(ring_area(ring)) for ring in rings] for rings in outline]
    assert np.isclose(area, sum(shell - sum(holes) for shell, *holes in ring_areas))


def distance_to_segment(point, start, end) -> float:
    offset = np.subtract(point, start)
    segment = np.subtract(end, start)
    fraction = (
        np.clip(offset @ segment / (segment @ segment), 0, 1) if segment.any() else 0
    )
    return float(np.hypot(*(offset - fraction * segment)))


def douglas_peucker_size(line, tolerance: float) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line[1:-1]]
    if max(distances, default=0) <= tolerance:
        return 2
    split_index = 1 + int(np.argmax(distances))
    halves = (line[: split_index + 1], line[split_index:])
    return sum(douglas_peucker_size(half, tolerance) for half in halves) - 1
