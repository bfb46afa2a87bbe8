"""Tests for the generic operators, using inputs that span many partitions."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest

from groupmix.operators import borders, ordered
from groupmix.operators import nearest as nearest_module
from groupmix.operators.containment import points_in_shapes
from groupmix.operators.graph import connected_components, shortest_path_lengths
from groupmix.operators.joins import skew_join, bloom_prefilter
from groupmix.operators.keyed import aggregate, first_per_key, last_per_key
from groupmix.operators.national_grid import to_national_grid
from groupmix.operators.raster import compute_scanline_spans
from tests.support.plain_geometry import points_in_polygons
from tests.support.plans import get_final_plan, settings
from tests.support.tables import assert_same_rows, to_tuples


def test_first_and_last_per_key_preserve_null_values_and_keys(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 3, None),
        ("a", 2, "y"),
        (None, 5, "z"),
        (None, 4, None),
    ]
    df = spark.createDataFrame(rows, "key string, place int, value string")
    assert_same_rows(first_per_key(df, ["key"], ["place"]), [rows[0], rows[4]])
    for stable_cols in ([], ["value"]):
        last_df = last_per_key(df, ["key"], ["place"], stable_cols).select(df.columns)
        assert_same_rows(last_df, [rows[1], rows[3]])


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed DataFrame and its sorted rows grouped by key.

    About a third of the rows share a hot key and another third have a null key.
    The sort columns contain ties and gaps.
    """
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", None, f"k{n % 99}"]),
            rng.choice([0] * 9 + [7]),
            n**3,
            value,
        )
        for n, value in enumerate(rng.choices([None, *range(-9, 900)], k=3000))
    ]
    rows.sort(key=lambda row: (str(row[0]), row[1:3]))
    groups = [list(group) for _, group in groupby(rows, lambda row: row[0])]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, day int, id long, value int")
    return df, groups


def test_hot_keys_are_split_into_balanced_slices(events):
    sliced_df, _ = ordered._slice(events[0], ["key"], ["day", "id"])
    assert (
        max(Counter(to_tuples(sliced_df.select("key", "_slice"))).values()) < 3000 / 8
    )


@pytest.mark.parametrize("least_slice", [24, 10**9])
def test_lag_and_running_aggregates_are_independent_of_slice_size(
    events, monkeypatch, least_slice
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", least_slice)
    df, groups = events
    expected_lag, expected_running = [], []
    for rows in groups:
        values = [row[-1] for row in rows]
        expected_lag += [
            (*row, previous) for row, previous in zip(rows, [None, *values])
        ]
        totals = accumulate(value or 0 for value in values)
        maxima = accumulate(values, lambda *pair: max(set(pair) - {None}, default=None))
        expected_running += [
            (*row, *aggregates) for row, *aggregates in zip(rows, totals, maxima)
        ]
    window_args = (df, ["key"], ["day", "id"])
    assert_same_rows(
        ordered.with_lag_columns(*window_args, before="value"), expected_lag
    )
    assert_same_rows(
        ordered.with_running_aggregates(
            *window_args, {"total": "value"}, {"peak": "value"}
        ),
        expected_running,
    )


def test_skew_join_enables_aqe_skew_handling_against_aggregate(spark):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    counts_df = aggregate(skewed_df, ["key"], "count(*) AS n")
    conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, conf):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key").selectExpr("sum(id * n)")
        )
        assert "skew=true" in get_final_plan(
            skew_join(skewed_df, counts_df, ["key"]).selectExpr("sum(id * n)")
        )


def test_int_and_long_join_keys_match_as_in_standard_join(spark):
    int_df = spark.range(5).selectExpr("int(id) AS id")
    long_df = spark.range(100_000)
    assert (
        skew_join(int_df, long_df, ["id"]).count()
        == bloom_prefilter(long_df, int_df, ["id"]).count()
        == 5
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("groupmix.operators.joins._SIEVE_WORDS", 64)
    filtered_df = bloom_prefilter(spark.range(9000), spark.range(0, 9000, 9), ["id"])
    assert filtered_df.filter("id % 9 = 0").count() == 1000 < filtered_df.count() < 3000


def test_neighbour_sums_avoid_pairwise_join_on_hot_segments(spark, monkeypatch):
    original_shared_segments = borders.shared_segments
    pair_counts = []

    def spy_shared_segments(sides_df):
        pair_counts.append(original_shared_segments(sides_df).count())
        return original_shared_segments(sides_df)

    monkeypatch.setattr(borders, "shared_segments", spy_shared_segments)
    # Most footprints lie on one or both of two hot segments, and each also borders the next.
    segments = {
        n: {n, n + 1} | [{-1}, {-2}, {-1, -2}, {-1}, set()][n % 5] for n in range(600)
    }
    rows = [(float(x), 0.0, 0.0, 1.0, n, False) for n in segments for x in segments[n]]
    sides_df = spark.createDataFrame(
        rows, [*borders.ENDPOINT_COLUMNS, "footprint", "is_common"]
    )
    values_df = spark.range(600).selectExpr("id AS footprint", "1 AS n", "id AS total")
    sums_df = borders.sum_over_neighbours(sides_df, values_df)
    adjacency = {
        a: [b for b in segments if a != b and segments[a] & segments[b]]
        for a in segments
    }
    result_df = sums_df.selectExpr(
        "footprint", "n - itself", "total - itself * footprint"
    )
    assert_same_rows(
        result_df,
        [(a, len(neighbours), sum(neighbours)) for a, neighbours in adjacency.items()],
    )
    assert sum(pair_counts) < 2 * len(segments)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(600)] + [(1500, n) for n in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])

    edges_df = spark.createDataFrame(edges, "src long, dst long")
    conf = {
        "adaptive.coalescePartitions.enabled": False,
        "execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, conf):
        components_df = connected_components(edges_df, block_edges=100)
    assert_same_rows(
        components_df, [(node, min(group)) for node, group in groups.items()]
    )


def test_shortest_paths_use_shortcut_in_later_block(spark):
    edges = [(n, n + 1) for n in range(900)] + [(0, 899), (899, 200), (5, 0), (950, 3)]
    edges_df = spark.createDataFrame(edges, "src long, dst long")
    sources_df = spark.createDataFrame([(0,), (0,), (999,)], "node long")
    expected = {n: n if n < 200 else n - 198 for n in range(899)} | {
        899: 1,
        900: 2,
        999: 0,
    }
    assert_same_rows(
        shortest_path_lengths(edges_df, sources_df, block_edges=400), expected.items()
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 10_000])
def test_nearest_neighbours_for_dense_sparse_and_distant_points(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(nearest_module, "_BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(5)

    def sample_points(lon, lat, stddev, n):
        return [(rng.gauss(lon, stddev), rng.gauss(lat, stddev)) for _ in range(n)]

    def haversine_m(a, b):
        (lon0, lat0), (lon1, lat1) = np.radians(a), np.radians(b)
        lon_term = math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
        return (
            2
            * 6371008.8
            * math.asin(math.sqrt(math.sin((lat1 - lat0) / 2) ** 2 + lon_term))
        )

    targets = (
        sample_points(0, 51, 1e-3, 300)
        + sample_points(-3, 55, 2, 100)
        + [(179.9, 0.0), (1.0, 52.0)] * 2
    )
    queries = (
        sample_points(0, 51, 1e-3, 50)
        + sample_points(-8, 60, 3, 50)
        + [(-179.9, 0.0), (1.0, 52.0)]
    )
    schema = "lon double, lat double, pool int, target int"
    query_rows = [(*point, 1, None) for point in queries * 2] + [(0.0, 51.0, 2, None)]
    target_rows = [(*point, 1, target_id) for target_id, point in enumerate(targets)]
    dfs = [spark.createDataFrame(rows, schema) for rows in (query_rows, target_rows)]
    nearest = nearest_module.find_nearest_neighbours(*dfs)

    nearest = {
        (row.lon, row.lat): (row.distance_m, row.target) for row in nearest.collect()
    }
    assert set(nearest) == set(queries)
    for point, actual in nearest.items():
        expected = min(
            (haversine_m(point, target), target_id)
            for target_id, target in enumerate(targets)
        )
        assert actual == pytest.approx(expected, abs=1e-6)


def test_point_in_polygon_join_handles_widely_varying_shape_sizes(spark):
    rng = np.random.default_rng(6)
    sizes = [1e-5, 1e-3, 0.1, 9.0] * 5
    vertices = [rng.uniform(-size, size, (6, 2)).tolist() for size in sizes]
    rings = [[*ring, ring[0]] for ring in vertices]
    xs, ys = np.vstack([rng.uniform(-size, size, (30, 2)) for size in sizes]).T
    shapes_df = spark.createDataFrame(
        [(shape_id, ([[ring]],)) for shape_id, ring in enumerate(rings)],
        "shape_id int, shape struct<parts: array<array<array<struct<x: double, y: double>>>>>",
    )
    points_df = spark.createDataFrame(
        zip(xs.tolist(), ys.tolist()), "x double, y double"
    )
    expected = [
        (x, y, shape_id)
        for shape_id, ring in enumerate(rings)
        for x, y, inside in zip(
            xs.tolist(), ys.tolist(), points_in_polygons([[ring]], xs, ys)
        )
        if inside
    ]
    assert_same_rows(points_in_shapes(points_df, shapes_df), expected)


def test_scanlines_fill_shape_spanning_multiple_bands(spark):
    shell = [(-90.2, -70.3), (80.4, -100.1), (10.3, 5.2), (60.7, 140.6), (-90.2, -70.3)]
    hole = [(-20.1, -60.2), (30.3, -50.4), (-5.2, -10.9), (-20.1, -60.2)]
    edges_df = spark.createDataFrame(
        [
            (1, 1, ring_no, *a, *b)
            for ring_no, ring in enumerate([shell, hole], 1)
            for a, b in pairwise(ring)
        ],
        ["id", "polygon_no", "ring_no", "x0", "y0", "x1", "y1"],
    )
    spans_df = compute_scanline_spans(edges_df, ["id"])
    cells = np.mgrid[-150:150, -150:150].reshape(2, -1)
    interior_cells = cells[:, points_in_polygons([[shell, hole]], *(cells + 0.5))]
    filled_df = spans_df.selectExpr("explode(sequence(first_x, last_x))", "cell_y")
    assert_same_rows(filled_df, interior_cells.T.tolist())


def test_national_grid_projection_matches_known_coordinates(spark):
    point_df = spark.createDataFrame([(-0.0278, 51.6074)], "x double, y double")
    assert to_national_grid(point_df).first() == pytest.approx(
        (536668.3, 191682.6), abs=0.05
    )


def test_filter_on_grid_coordinates_does_not_recompute_projection(spark):
    point_df = spark.createDataFrame([(-0.0278, 51.6074)], "x double, y double")
    assert (
        get_final_plan(to_national_grid(point_df).filter("x > 0")).count("ATAN2") == 1
    )
