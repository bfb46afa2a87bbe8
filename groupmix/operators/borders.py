"""Which shapes share a border: the same two consecutive positions, in either direction.

Codes that are drawn with one and the same geometry share a *footprint*, and borders are found
between footprints. A placeholder shape given to thousands of codes is thus compared once, and a
caller need spell out their pairs only if it wants to list them.
"""

from pyspark.sql import DataFrame

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.national_grid import to_national_grid
from groupmix.operators.partitions import repartition_by_keys
from groupmix.operators.shapes import (
    parse_polygon_shapes,
    explode_rings,
    explode_segments,
)
from groupmix.sources.staging import stage

ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]

# The footprints on a segment that has more than this many are not paired with each other.
HOT_SEGMENT_THRESHOLD = 8


def extract_outline_segments(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(code, footprint)`` of the codes with an outline, and the footprints' distinct segments.

    ``features`` holds ``feature_id, code, geometry``. A segment is ``x0, y0, x1, y1`` with its
    lesser end first, its ``footprint``, and whether that ``is_common`` to several codes.
    """
    coded = repartition_by_keys(
        features.filter("code IS NOT NULL"), ["feature_id"]
    ).selectExpr(
        "feature_id", "code", "unhex(sha2(geometry, 256)) AS digest", "geometry"
    )
    # A shape whose rings all stay on one spot has no segment.
    moves = "exists(flatten(shape.parts), ring -> exists(ring, position -> position != ring[0]))"
    shapes = stage(parse_polygon_shapes(coded).filter(moves))

    # A code with several different shapes is a footprint of its own.
    footprint = (
        "IF(min(digest) = max(digest), min(digest), X'00' || unhex(sha2(code, 256)))"
    )
    footprints = aggregate(shapes, ["code"], f"{footprint} AS footprint")
    distinct = aggregate(
        skew_join(shapes.drop("shape"), footprints, ["code"]),
        ["footprint", "digest"],
        "min(feature_id) AS feature_id",
        "min(code) != max(code) AS is_common",
    )
    outlines = shapes.select("feature_id", "shape").join(distinct, "feature_id")
    return (
        footprints,
        _to_undirected_segments(explode_segments(explode_rings(outlines))).distinct(),
    )


def shared_segments(sides: DataFrame) -> DataFrame:
    """``(a, b, x0, y0, x1, y1)`` for each segment and two footprints that have it.

    ``a`` is less than ``b``, except that a common footprint also shares its segments with itself.
    """
    # Both sides use the same columns, so that they share one shuffle.
    pairs = skew_join(
        sides.toDF(*ENDPOINT_COLUMNS, "a", "a_common"),
        sides.toDF(*ENDPOINT_COLUMNS, "b", "b_common"),
        ENDPOINT_COLUMNS,
    )
    return pairs.filter("a < b OR a = b AND a_common AND b_common").select(
        "a", "b", *ENDPOINT_COLUMNS
    )


def sum_over_neighbours(sides: DataFrame, values: DataFrame) -> DataFrame:
    """Per footprint, the sums ``n`` and ``total`` of ``values`` over those that it borders.

    ``itself`` is 1 if its own values are among them. Footprints that have the same crowded segments
    form a *crowd*, which is added up once and meets other crowds as a whole.
    """
    crowded = stage(
        aggregate(sides, ENDPOINT_COLUMNS, "count(*) AS n").filter(
            f"n > {HOT_SEGMENT_THRESHOLD}"
        )
    )
    on_crowded = skew_join(sides, crowded, ENDPOINT_COLUMNS, "left_semi")
    digest = f"sha2(string(sort_array(collect_list(struct({', '.join(ENDPOINT_COLUMNS)})))), 256) AS crowd"
    crowds = stage(aggregate(on_crowded, ["footprint"], digest))
    values = values.join(crowds, "footprint", "left")
    sums = "sum(n) AS n", "sum(total) AS total"

    crowd_sides = (
        on_crowded.join(crowds, "footprint")
        .selectExpr(*ENDPOINT_COLUMNS, "crowd", "true")
        .distinct()
    )
    touching = _find_adjacent_pairs(crowd_sides).toDF("own_crowd", "crowd")
    beside = skew_join(touching, aggregate(values, ["crowd"], *sums), ["crowd"])
    own_crowds = crowds.toDF("footprint", "own_crowd")
    by_crowd = skew_join(
        own_crowds, aggregate(beside, ["own_crowd"], *sums), ["own_crowd"]
    )

    pairs = _find_adjacent_pairs(
        skew_join(sides, crowded, ENDPOINT_COLUMNS, "left_anti")
    )
    pairs = skew_join(pairs, values.withColumnRenamed("footprint", "other"), ["other"])
    pairs = skew_join(pairs, own_crowds, ["footprint"], "left")
    singly = pairs.filter("own_crowd IS NULL OR crowd IS NULL").unionByName(
        skew_join(pairs.dropna(), touching, touching.columns, "left_anti")
    )
    both = singly.unionByName(by_crowd, allowMissingColumns=True)
    itself = "count_if(other IS NULL OR other = footprint) AS itself"
    return aggregate(both, ["footprint"], *sums, itself)


def compute_border_lengths(shared: DataFrame) -> DataFrame:
    """``(a, b, n_segments, border_m)`` from shared segments, measured in grid metres."""
    both_ends = "stack(2, -1, x0, y0, 1, x1, y1) AS (sign, x, y)"
    ends = to_national_grid(shared.selectExpr("*", both_ends))
    lengths = aggregate(
        ends, shared.columns, "hypot(sum(sign * x), sum(sign * y)) AS metres"
    )
    return aggregate(
        lengths, ["a", "b"], "count(*) AS n_segments", "sum(metres) AS border_m"
    )


def _find_adjacent_pairs(sides: DataFrame) -> DataFrame:
    both_ways = "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
    borders = shared_segments(sides).select("a", "b").distinct()
    return borders.selectExpr(f"{both_ways} AS (footprint, other)")


def _to_undirected_segments(edges: DataFrame) -> DataFrame:
    forwards = "(x0 < x1 OR x0 = x1 AND y0 < y1)"
    ends = [
        f"IF({forwards}, {a}, {b}) AS {a}"
        for a, b in zip(ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2])
    ]
    return edges.filter("x0 != x1 OR y0 != y1").selectExpr(
        *ends, "footprint", "is_common"
    )
