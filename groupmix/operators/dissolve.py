"""Dissolve each group's polygons, overlapping or not, into a single outline.

The plane is partitioned into square tiles, sized per group to hold a few polygons each. Polygons
are unioned per tile, with hot tiles salted and merged in several passes. The artificial edges along
tile boundaries then cancel out. The remaining edges are traced into rings per connected component,
and holes are assigned to shells with a join, so only finished polygons are collected per group.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators import planar
from groupmix.operators.containment import points_in_shapes
from groupmix.operators.graph import connected_components
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.operators.shapes import explode_segments
from groupmix.sources.staging import stage

# Coordinates are integer micrometres so that segment endpoints match exactly.
UNITS_PER_METRE = 1_000_000

# Maximum number of polygons merged in one step.
HOT_TILE_THRESHOLD = 128

_TILE_KEYS = ["group", "side", "tile_x", "tile_y"]
_ENDPOINT_COLUMNS = ["x0", "y0", "x1", "y1"]
_EDGES_SCHEMA = (
    "array<struct<ring_no: bigint, x0: bigint, y0: bigint, x1: bigint, y1: bigint>>"
)
_RINGS_SCHEMA = "array<struct<ring: array<struct<x: double, y: double>>, area: double>>"


def dissolve(rings: DataFrame) -> DataFrame:
    """Union each ``group``'s shapes, given as rings in metres, into ``(group, parts, area)``.

    ``rings`` has ``group, shape_id, polygon_no, ring_no, ring`` and is read twice. In ``parts``,
    outer rings run anticlockwise and holes clockwise. Groups with zero area are omitted.
    """
    pieces = stage(_tile_polygons(rings))
    while not (hot_tiles := _find_hot_tiles(pieces)).isEmpty():
        flagged = skew_join(pieces, hot_tiles, _TILE_KEYS, "left")
        salted = flagged.filter("n_lots IS NOT NULL").selectExpr(
            "*", "pmod(xxhash64(piece_id), n_lots) AS lot"
        )
        merged = _union_tile_pieces(salted, [*_TILE_KEYS, "lot"]).withColumnRenamed(
            "lot", "piece_id"
        )
        pieces = stage(
            flagged.filter("n_lots IS NULL").drop("n_lots").unionByName(merged)
        )

    edges = stage(
        _union_tile_pieces(pieces, _TILE_KEYS).selectExpr(*_TILE_KEYS, "inline(edges)")
    )
    diagonal_edges = edges.filter("x0 != x1").select("group", *_ENDPOINT_COLUMNS)
    traced_rings = _trace_rings(
        diagonal_edges.unionByName(_net_axis_parallel_edges(edges))
    )
    shell_first_sql = "sort_array(collect_list(struct(-area, ring))).ring AS polygon"
    polygons = aggregate(
        _assign_rings_to_shells(traced_rings),
        ["group", "shape_id"],
        shell_first_sql,
        "sum(area) AS area",
    )
    parts_sql = "sort_array(collect_list(polygon)) AS parts"
    return aggregate(polygons, ["group"], parts_sql, "sum(area) AS area")


def metres_to_units_sql(metres: str) -> str:
    """Return SQL that converts a length in metres to integer coordinate units."""
    return f"bigint(rint({metres} * {UNITS_PER_METRE}))"


def to_matrices(list_array: pa.Array) -> list[np.ndarray]:
    """Convert each list of numeric structs to a matrix with one column per field."""
    matrix = np.column_stack(list_array.flatten().flatten())
    return np.split(matrix, np.cumsum(list_array.value_lengths())[:-1])


def _trace_rings(outline: DataFrame) -> DataFrame:
    """Trace directed edges into ``(group, ring_id, ring, area)``. Holes have negative area."""
    vertex_id_exprs = "xxhash64(group, x0, y0) AS src", "xxhash64(group, x1, y1) AS dst"
    edges = stage(outline.selectExpr("*", *vertex_id_exprs))
    components = connected_components(edges.select("src", "dst")).withColumnRenamed(
        "node", "src"
    )
    component_edges = aggregate(
        repartition_by_keys(edges.join(components, "src"), ["component"]),
        ["component", "group"],
        "collect_list(struct(x0, y0, x1, y1)) AS edges",
    )
    rings = component_edges.select(
        "group", F.inline(F.arrow_udf(_trace_rings_batch, _RINGS_SCHEMA)("edges"))
    )
    return stage(rings.withColumn("ring_id", F.monotonically_increasing_id()))


def _assign_rings_to_shells(rings: DataFrame) -> DataFrame:
    """Add each ring's polygon ``shape_id``; a hole belongs to the smallest enclosing shell."""
    shells = rings.filter("area > 0").withColumnRenamed("ring_id", "shape_id")
    midpoint_exprs = (
        f"(ring[0].{axis} + ring[1].{axis}) / 2 AS {axis}" for axis in "xy"
    )
    holes = rings.filter("area < 0").selectExpr("*", *midpoint_exprs)
    enclosing_shells = points_in_shapes(
        holes.select("x", "y").distinct(),
        shells.selectExpr("shape_id", "struct(array(array(ring)) AS parts) AS shape"),
    )
    shell_areas = skew_join(
        enclosing_shells,
        shells.selectExpr("shape_id", "group", "area AS room"),
        ["shape_id"],
    )
    candidates = (
        holes.drop("ring").join(shell_areas, ["group", "x", "y"]).filter("room > -area")
    )
    parent_shells = aggregate(
        candidates, ["ring_id"], "min_by(shape_id, room) AS shape_id"
    )
    return shells.unionByName(
        holes.join(parent_shells, "ring_id").select(*shells.columns)
    )


def _tile_polygons(rings: DataFrame) -> DataFrame:
    """Return one row per polygon and tile within its bounds, with the edges in the tile's y range."""
    # Sizing tiles by the root mean square extent keeps replication low for any mix of polygon sizes.
    spans_sql = ", ".join(
        f"array_max(ring.{axis}) - array_min(ring.{axis})" for axis in "xy"
    )
    rms_extent_sql = f"sqrt(avg(pow(greatest({spans_sql}), 2))) * {UNITS_PER_METRE}"
    tile_size_sql = f"bigint(pow(2, ceil(log2(3 * {rms_extent_sql} + 1)))) AS side"
    tile_sizes = aggregate(rings, ["group"], tile_size_sql)

    def explode_tiles_sql(start: str, end: str) -> str:
        return f"explode(sequence(floor({start} / side), floor({end} / side)))"

    rings_with_bounds = skew_join(rings, tile_sizes, ["group"]).selectExpr(
        "*",
        "xxhash64(shape_id, polygon_no) AS piece_id",
        f"{metres_to_units_sql('array_min(ring.x)')} AS west",
        f"{metres_to_units_sql('array_max(ring.x)')} AS east",
    )
    endpoints_sql = ", ".join(
        f"{metres_to_units_sql(name)} AS {name}" for name in _ENDPOINT_COLUMNS
    )
    edges = (
        explode_segments(rings_with_bounds)
        .selectExpr("*", f"struct(bigint(ring_no) AS ring_no, {endpoints_sql}) AS edge")
        .selectExpr("*", f"{explode_tiles_sql('edge.y0', 'edge.y1')} AS tile_y")
        .selectExpr("*", f"{explode_tiles_sql('west', 'east')} AS tile_x")
    )
    return aggregate(edges, ["piece_id", *_TILE_KEYS], "collect_list(edge) AS edges")


def _find_hot_tiles(pieces: DataFrame) -> DataFrame:
    counts = aggregate(pieces, _TILE_KEYS, "count(*) AS n").filter(
        f"n > {HOT_TILE_THRESHOLD}"
    )
    return counts.selectExpr(
        *_TILE_KEYS, f"ceil(2 * n / {HOT_TILE_THRESHOLD}) AS n_lots"
    )


def _union_tile_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Union each key's pieces, clipped to their tile, and return the non-horizontal edges."""
    grouped = aggregate(
        repartition_by_keys(pieces, keys), keys, "collect_list(edges) AS polygons"
    )
    union_edges = F.arrow_udf(_union_batch, _EDGES_SCHEMA)(
        "polygons", "side", "tile_x", "tile_y"
    )
    return grouped.select(*keys, union_edges.alias("edges"))


def _net_axis_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return the outline's horizontal and vertical segments after cancelling tile boundaries.

    Each endpoint is a signed sweep-line event, and the running sum along a line is the net flow
    left once opposite segments cancel. Horizontal segments are inferred as those needed to close
    the other edges.
    """
    events = edges.selectExpr(
        "group",
        """stack(4,
            false, tile_x, y0, x0, -1,
            false, tile_x, y1, x1, 1,
            true, tile_y, x0, y0, int(x0 = x1),
            true, tile_y, x0, y1, -int(x0 = x1)
        ) AS (vertical, tile, line, start, change)""",
    ).filter("change != 0")
    window_spec = "PARTITION BY line, group, vertical, tile ORDER BY start"
    flows = events.selectExpr(
        "*",
        f"sum(change) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS flow",
        f"lead(start) OVER ({window_spec}) AS stop",
    ).filter("flow != 0 AND start < stop")
    directed_edges = flows.selectExpr(
        "*",
        "IF(flow > 0, start, stop) AS tail",
        "IF(flow > 0, stop, start) AS head",
        "explode(sequence(1, abs(flow)))",
    )
    return directed_edges.selectExpr(
        "group",
        "IF(vertical, line, tail) AS x0",
        "IF(vertical, tail, line) AS y0",
        "IF(vertical, line, head) AS x1",
        "IF(vertical, head, line) AS y1",
    )


def _union_batch(
    lots: pa.Array, sides: pa.Array, tile_xs: pa.Array, tile_ys: pa.Array
) -> pa.Array:
    polygons = iter(to_matrices(lots.flatten()))
    unions = []
    for n_polygons, tile_size, x, y in np.column_stack(
        [lots.value_lengths(), sides, tile_xs, tile_ys]
    ):
        tile_bounds = (
            x * tile_size,
            y * tile_size,
            (x + 1) * tile_size,
            (y + 1) * tile_size,
        )
        unions.append(
            planar.union_in_box(list(islice(polygons, n_polygons)), tile_bounds)
        )
    edges = pa.StructArray.from_arrays(
        list(np.vstack(unions).T), ["ring_no", *_ENDPOINT_COLUMNS]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, unions)], dtype=np.int32), edges
    )


def _trace_rings_batch(pieces: pa.Array) -> pa.Array:
    def to_metres(ring: np.ndarray) -> tuple[list[tuple[float, float]], float]:
        vertices = list(zip(*(ring / UNITS_PER_METRE).T.tolist()))
        return vertices, planar.signed_area(ring) / UNITS_PER_METRE**2

    rings = [
        list(map(to_metres, planar.trace_rings(edges))) for edges in to_matrices(pieces)
    ]
    vertex_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
    return pa.array(
        rings,
        pa.list_(pa.struct({"ring": pa.list_(vertex_type), "area": pa.float64()})),
    )
