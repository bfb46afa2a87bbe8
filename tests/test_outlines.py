"""Test dissolve, intersection, convex hull and simplification against brute-force geometry."""

import json
import math
import random
from collections import defaultdict
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from groupmix.operators import overlaps, planar
from groupmix.operators.dissolve import HOT_TILE_THRESHOLD, dissolve
from groupmix.operators.hulls import convex_hulls
from groupmix.operators.overlaps import compute_intersection_areas
from groupmix.plain_sql import load_sql
from groupmix.plans.maps.coverage import dissolve_area_outlines
from groupmix.plans.maps.neighbours import pcn_shape_overlaps
from groupmix.plans.maps.shapes import TOLERANCE_DEGREES, simplify_map_shapes
from tests.support.plain_bundles import parse_polygons
from tests.support.plain_geometry import (
    assert_is_union,
    points_in_polygons,
    distance_to_segment,
    douglas_peucker_size,
)
from tests.support.tables import assert_same_rows, to_tuples


def square(x, y, side=1):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def random_star_ring(rng, x, y, radius, n_vertices=7):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n_vertices))
    radii = [rng.uniform(radius / 3, radius) for _ in angles]
    vertices = [
        (x + r * math.cos(a), y + r * math.sin(a)) for a, r in zip(angles, radii)
    ]
    return [*vertices, vertices[0]]


def random_ring(rng):
    vertices = [(rng.randrange(7), rng.randrange(7)) for _ in range(5)]
    return [*vertices, vertices[0]]


_rng = random.Random(3)
POLYGON_GROUPS = {
    "paving": [[square(x, y)] for x in range(20) for y in range(20)],
    "courtyard": [
        [square(x, y)] for x in range(3) for y in range(3) if (x, y) != (1, 1)
    ],
    "corners": [[square(*corner)] for corner in [(1, 0), (0, 1), (2, 1), (1, 2)]],
    "island": [
        [square(0, 0, 9), square(1, 1, 7)],
        [square(2, 2, 5), square(3, 3, 1)[::-1]],
    ],
    "filled": [[square(-4, -4, 9), square(1, 1, 2)], [square(1, 1, 2)]],
    "overlap": [[square(0, 0, 2)], [square(1, 1, 2)[::-1]], [square(0, 0, 2)]],
    "flat": [[[(0, 0), (1, 1), (2, 2), (0, 0)]]],
    "scatter": [
        [random_star_ring(_rng, 6 * n, _rng.uniform(0, 900), 90)] for n in range(150)
    ],
    "pile": [
        [random_star_ring(_rng, 5e5, 2e5, 200)] for _ in range(5 * HOT_TILE_THRESHOLD)
    ],
    "giant": [[random_star_ring(_rng, 0, 0, 1e5)]]
    + [[random_star_ring(_rng, x * 3e3, 0, 900)] for x in range(60)],
    **{
        f"tangle {n}": [[random_ring(_rng) for _ in range(2)] for _ in range(4)]
        for n in range(40)
    },
}


@pytest.fixture(scope="module")
def unions(spark):
    rows = [
        (group, shape_id, 1, ring_no, [(float(x), float(y)) for x, y in ring])
        for group, polygons in POLYGON_GROUPS.items()
        for shape_id, rings in enumerate(polygons)
        for ring_no, ring in enumerate(rings, 1)
    ]
    schema = "group string, shape_id int, polygon_no int, ring_no int, "
    schema += "ring array<struct<x: double, y: double>>"
    dissolved = dissolve(spark.createDataFrame(rows, schema)).collect()
    return {row.group: (row.parts, row.area) for row in dissolved}


@pytest.mark.parametrize(
    "group, area, rings_per_polygon",
    [
        ("paving", 400, [1]),
        ("courtyard", 8, [2]),
        ("corners", 4, [1, 1, 1, 1]),
        ("island", 81 - 49 + 25 - 1, [2, 2]),
        ("filled", 81, [1]),
        ("overlap", 7, [1]),
    ],
)
def test_dissolve_removes_shared_edges_and_preserves_holes(
    unions, group, area, rings_per_polygon
):
    outline, actual_area = unions[group]
    assert (actual_area, [len(rings) for rings in outline]) == (area, rings_per_polygon)


def test_dissolve_matches_union_of_input_polygons(unions):
    assert set(POLYGON_GROUPS) - set(unions) == {"flat"}
    for group, (outline, area) in unions.items():
        assert_is_union(outline, area, POLYGON_GROUPS[group])


def test_area_outlines_are_the_unions_of_their_networks(spark, tables):
    parent_areas = dict(to_tuples(tables.sql(load_sql("parent_areas"))))
    positions_sql = (
        f"FROM ({load_sql('grid_positions')}) WHERE type != 'Point' ORDER BY ALL"
    )
    areas = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for feature, code, _, polygon, ring, *_, x, y in to_tuples(
        tables.sql(positions_sql)
    ):
        if parent_areas.get(code) is not None:
            areas[parent_areas[code]][feature, polygon][ring].append((x, y))

    outlines = dissolve_area_outlines(spark, tables.dir).collect()
    assert sorted(row.sub_icb for row in outlines) == sorted(areas)
    for row in outlines:
        outline, polygons = json.loads(row.outline), areas[row.sub_icb]
        assert outline["type"] == "MultiPolygon"
        assert row.n_features == len({feature for feature, _ in polygons})
        parts = [list(rings.values()) for rings in polygons.values()]
        assert_is_union(outline["coordinates"], row.area_m2, parts)


def test_intersection_areas_match_unit_cell_counts(spark):
    rng = random.Random(4)
    rows = []
    cells = defaultdict(set)
    for shape_id, polygon_no in product(range(60), (1, 2)):
        x = rng.randrange(-40, 40)
        y = rng.randrange(-40, 40)
        side = rng.choice([2, 5, 9, 50])
        rings = [
            square(x, y, side)[:: rng.choice([1, -1])],
            square(x + 1, y + 1, side // 3),
        ]
        rows += [
            (shape_id, shape_id < 3, polygon_no, *ring) for ring in enumerate(rings, 1)
        ]
        hole = set(
            product(range(x + 1, x + 1 + side // 3), range(y + 1, y + 1 + side // 3))
        )
        cells[shape_id] |= set(product(range(x, x + side), range(y, y + side))) - hole
    schema = "shape_id int, with_itself boolean, polygon_no int, ring_no int, "
    rings = spark.createDataFrame(
        rows, schema + "ring array<struct<x: bigint, y: bigint>>"
    )
    areas = [(a, b, len(cells[a] & cells[b])) for a, b in product(cells, repeat=2)]
    expected = [
        (a, b, float(area))
        for a, b, area in areas
        if area > 1 and (a < b or a == b < 3)
    ]
    assert_same_rows(compute_intersection_areas(rings, 1), expected)


def test_slab_decomposition_is_batched_across_shape_pairs():
    def to_edges(*rings):
        segments = [
            (n, (*a, *b)) for n, ring in enumerate(rings, 1) for a, b in pairwise(ring)
        ]
        return [(n, 1, *(value * 10**6 for value in coords)) for n, coords in segments]

    diamond = [(0, -4), (4, 0), (0, 4), (-4, 0), (0, -4)]
    bow_tie = [(0, 0), (4, 4), (4, 0), (0, 4)]
    shapes = [
        to_edges(diamond),
        to_edges([*bow_tie, (0, 0)]),
        to_edges(square(4, 0, 4)),
    ] * 100
    shapes.append(to_edges(*[square(n % 2, 0, 2) for n in range(40)]))
    dtype = pa.list_(pa.struct(dict.fromkeys("abcdef", pa.int64())))
    edge_arrays = pa.array(shapes, dtype), pa.array(
        [to_edges(square(0, 0, 4))] * len(shapes), dtype
    )
    bboxes = pa.array([[0, 0, 4 * 10**6, 4 * 10**6]] * len(shapes))
    with patch.object(planar, "_slab_pieces", wraps=planar._slab_pieces) as slab_spy:
        areas = overlaps._batch_intersection_areas(*edge_arrays, bboxes)
    assert areas.to_pylist() == [8, 8, 0] * 100 + [6]
    assert slab_spy.call_count < 10


def test_sample_shape_overlaps_match_monte_carlo_estimates(spark, tables):
    positions_sql = (
        f"FROM ({load_sql('grid_positions')}) WHERE type != 'Point' ORDER BY ALL"
    )
    shapes = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    vertices = defaultdict(list)
    for feature, _, _, polygon, ring, *_, x, y in to_tuples(tables.sql(positions_sql)):
        shapes[feature][polygon][ring].append((x, y))
        vertices[feature].append((x, y))
    actual = {
        (a, b): area
        for a, b, *_, area in to_tuples(pcn_shape_overlaps(spark, tables.dir))
    }
    bboxes = {
        n: (np.min(xy, 0), np.max(xy, 0)) for n, xy in vertices.items() if len(xy) < 200
    }
    for a, b in combinations(sorted(bboxes), 2):
        low = np.maximum(bboxes[a][0], bboxes[b][0])
        high = np.minimum(bboxes[a][1], bboxes[b][1])
        if (low < high).all():
            points = np.random.default_rng(0).uniform(low, high, (1500, 2)).T
            shape_a, shape_b = (
                [[*rings.values()] for rings in shapes[n].values()] for n in (a, b)
            )
            hit_rate = (
                points_in_polygons(shape_a, *points)
                & points_in_polygons(shape_b, *points)
            ).mean()
            bbox_area = (high - low).prod()
            assert (
                abs(actual.get((a, b), 0) - hit_rate * bbox_area) < 0.06 * bbox_area + 1
            )
        else:
            assert (a, b) not in actual


def test_merged_partial_hulls_enclose_all_points(spark):
    rng = random.Random(5)
    cloud = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(900)]
    groups = {
        "cloud": cloud,
        "line": [(n, 2.0 * n) for n in (1.0, 0.0, 3.0)],
        "one": [(1.0, 1.0)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    hulls = convex_hulls(
        spark.createDataFrame(rows, ["name", "x", "y"]), ["name"], lot_points=100
    )
    vertices = {row.name: [*map(tuple, row.corners)] for row in hulls.collect()}
    assert (vertices["line"], vertices["one"]) == ([(0, 0), (3, 6)], [(1, 1)])
    assert set(vertices["cloud"]) < set(cloud)
    for (x0, y0), (x1, y1) in pairwise(vertices["cloud"] + vertices["cloud"][:1]):
        assert all((x1 - x0) * (y - y0) >= (y1 - y0) * (x - x0) for x, y in cloud)


def test_simplified_shapes_stay_within_tolerance(spark, tables):
    valid_sql = f"FROM pcn_features ANTI JOIN ({load_sql('geometry_faults')}) USING (feature_id)"
    originals = {
        row[0]: json.loads(row[-1]) for row in to_tuples(tables.sql(valid_sql))
    }
    simplified_rows = simplify_map_shapes(spark, tables.dir).collect()
    assert sorted(row.feature_id for row in simplified_rows) == sorted(originals)

    n_reference_vertices = 0
    for row in simplified_rows:
        before = originals[row.feature_id]
        after = json.loads(row.simplified)
        assert after["type"] == before["type"]
        polygon_pairs = zip(parse_polygons(before), parse_polygons(after), strict=True)
        ring_pairs = [
            pair for old, new in polygon_pairs for pair in zip(old, new, strict=True)
        ]
        assert [row.n_positions, row.n_kept] == [
            sum(map(len, rings)) for rings in zip(*ring_pairs)
        ]
        for original, simplified in ring_pairs:
            _assert_is_subsequence(original, simplified)
            n_reference_vertices += min(
                max(douglas_peucker_size(original, TOLERANCE_DEGREES), 4), len(original)
            )
    assert sum(row.n_kept for row in simplified_rows) <= 1.05 * n_reference_vertices


def _assert_is_subsequence(original, simplified):
    assert (original[0], original[-1]) == (simplified[0], simplified[-1])
    next_idx = 1
    for point in original[1:-1]:
        if point == simplified[next_idx] and next_idx < len(simplified) - 1:
            next_idx += 1
        else:
            assert (
                distance_to_segment(
                    point, simplified[next_idx - 1], simplified[next_idx]
                )
                <= TOLERANCE_DEGREES
            )
    assert next_idx >= len(simplified) - 1
