"""Exact nearest-neighbour search on the sphere, using joins to traverse a bounding-box tree."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate, first_per_key
from groupmix.operators.ordered import with_running_aggregates
from groupmix.operators.partitions import repartition_by_keys
from groupmix.sources.staging import stage

EARTH_RADIUS_M = 6371008.8

_FAN_OUT_BITS = 4
_BROADCAST_NODES = 100_000

# Boxes are compared by chord distance on the unit sphere. This tolerance, under a millimetre,
# absorbs rounding error.
_DISTANCE_TOLERANCE = "1e-10"

_LOCATION_COLUMNS = ["lon", "lat", "pool"]
_QUERY_COLUMNS = ["place_no", *_LOCATION_COLUMNS, "x", "y", "z"]
_UNIT_VECTOR = (
    "cos(radians(lat)) * cos(radians(lon)) AS x",
    "cos(radians(lat)) * sin(radians(lon)) AS y",
    "sin(radians(lat)) AS z",
)

# Shifts and masks that interleave the bits of a 32-bit integer with zeros, for Morton encoding.
_MORTON_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def find_nearest_neighbours(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target in the same pool for each distinct ``(pool, lon, lat)`` in ``queries``.

    ``targets`` has columns ``(pool, lon, lat, target)``. The result adds ``target`` and the
    great-circle ``distance_m``. Ties are broken by the smallest target, and query points whose pool
    has no targets are dropped.

    Targets are ranked along a Z-order curve, and every 16 consecutive nodes share a parent, so the
    tree is balanced at any density. Each join descends one level and prunes boxes that are farther
    from the query point than the nearest target found so far. The initial bound is the distance to
    the preceding target on the curve. There is no search radius.
    """
    locations = stage(_rank_by_z_order(queries, targets))
    leaves = locations.filter("target IS NOT NULL")
    n_leaves = leaves.count()
    n_levels = ceil((n_leaves - 1).bit_length() / _FAN_OUT_BITS)

    initial_bound = f"coalesce({_vector_norm_sql('(seen.{0} - {0})')} + {_DISTANCE_TOLERANCE}, double('inf')) AS bound"
    root_queries = locations.filter("seeks").selectExpr(
        *_QUERY_COLUMNS, "0L AS parent", initial_bound
    )
    frontier = repartition_by_keys(root_queries, ["place_no"])
    for level in range(n_levels - 1, 0, -1):
        shift = level * _FAN_OUT_BITS
        frontier = _descend(
            _join_children(
                frontier, _build_tree_level(leaves, shift), n_leaves >> shift
            )
        )

    leaf_nodes = leaves.selectExpr(
        "pool",
        f"rank >> {_FAN_OUT_BITS} AS parent",
        "target",
        "struct(lon, lat, x, y, z) AS there",
    )
    candidates = _join_children(frontier, leaf_nodes, n_leaves).filter(
        _vector_norm_sql("(there.{0} - {0})") + " <= bound"
    )
    haversine = """
        pow(sin(radians(there.lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(there.lat)) * pow(sin(radians(there.lon - lon) / 2), 2)"""
    distance_expr = (
        f"2 * {EARTH_RADIUS_M}D * asin(least(sqrt({haversine}), 1)) AS distance_m"
    )
    distances = candidates.selectExpr(
        "place_no", *_LOCATION_COLUMNS, "target", distance_expr
    )
    return first_per_key(
        distances, ["place_no", *_LOCATION_COLUMNS], ["distance_m", "target"]
    ).drop("place_no")


def _rank_by_z_order(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct locations with the last target so far in Z-order (``seen``) and its ``rank``."""
    combined = queries.selectExpr(*_LOCATION_COLUMNS, "true AS seeks").unionByName(
        targets.select(*_LOCATION_COLUMNS, "target"), allowMissingColumns=True
    )
    distinct = aggregate(
        combined, _LOCATION_COLUMNS, "min(target) AS target", "bool_or(seeks) AS seeks"
    )
    # The Morton code interleaves the bits of two grid coordinates, at about centimetre resolution.
    locations = distinct.selectExpr(
        "*", "bigint((lon + 180) * 4e6) AS u", "bigint((lat + 90) * 8e6) AS v"
    )
    for shift, mask in _MORTON_MASKS:
        spread_bits = [
            f"({axis} | {axis} << {shift}) & {mask} AS {axis}" for axis in "uv"
        ]
        locations = locations.selectExpr(*distinct.columns, *spread_bits)
    locations = stage(
        locations.selectExpr(*distinct.columns, "u | v << 1 AS curve", *_UNIT_VECTOR)
    )
    ranked = with_running_aggregates(
        locations,
        ["pool"],
        ["curve", "lon", "lat"],
        sums={"place_no": "1", "n_seen": "int(target IS NOT NULL)"},
        maxima={"seen": "IF(target IS NULL, NULL, struct(curve, x, y, z))"},
    )
    return ranked.selectExpr(
        *_QUERY_COLUMNS, "seeks", "target", "seen", "n_seen - 1 AS rank"
    )


def _build_tree_level(leaves: DataFrame, shift: int) -> DataFrame:
    """Build one level's nodes, each with a bounding box and a representative mid-rank target."""
    mid_offset = 1 << (shift - 1)
    nodes = aggregate(
        leaves.selectExpr("*", f"rank >> {shift} AS node"),
        ["pool", "node"],
        *[f"min({axis}) AS min_{axis}" for axis in "xyz"],
        *[f"max({axis}) AS max_{axis}" for axis in "xyz"],
        *[f"min_by({axis}, rank ^ {mid_offset}) AS mid_{axis}" for axis in "xyz"],
    )
    return nodes.selectExpr("*", f"node >> {_FAN_OUT_BITS} AS parent")


def _join_children(
    frontier: DataFrame, children: DataFrame, n_children: int
) -> DataFrame:
    if n_children <= _BROADCAST_NODES:
        return frontier.join(F.broadcast(children), ["pool", "parent"])
    return skew_join(frontier, children, ["pool", "parent"])


def _descend(candidates: DataFrame) -> DataFrame:
    """Prune each query point's candidate nodes to those that may contain its nearest target."""
    box_distance = _vector_norm_sql("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    best_distance = (
        f"min({_vector_norm_sql('(mid_{0} - {0})')}) OVER (PARTITION BY place_no, pool)"
    )
    within_bound = candidates.selectExpr("*", f"{box_distance} AS to_box").filter(
        "to_box <= bound"
    )
    tightened = within_bound.selectExpr(
        *_QUERY_COLUMNS,
        "node AS parent",
        "to_box",
        f"least(bound, {best_distance} + {_DISTANCE_TOLERANCE}) AS bound",
    )
    return tightened.filter("to_box <= bound").drop("to_box")


def _vector_norm_sql(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, given a template for its component on axis ``{0}``."""
    terms = (component_template.format(axis) for axis in "xyz")
    return "sqrt(" + " + ".join(f"{term} * {term}" for term in terms) + ")"
