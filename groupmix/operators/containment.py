"""Point-in-polygon as an equi-join between points and ring edges."""

from pyspark.sql import DataFrame

from groupmix.operators.keyed import aggregate
from groupmix.operators.shapes import explode_rings, explode_segments
from groupmix.sources.staging import stage

# Grid cells are 4 ** level wide, about a decimetre at the finest level. They are much wider than
# they are tall, since a point only needs the edges that span its y coordinate.
_FINEST_LEVEL = -10
_CELL_WIDTH_SQL = "pow(4, level)"
_CELL_HEIGHT_SQL = "pow(4, level - 2)"


def points_in_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``(x, y, shape_id)`` for each point inside a polygonal shape or on its boundary.

    ``points`` has distinct ``(x, y)`` in degrees and ``shapes`` has ``(shape_id, shape)``. Each
    ring is indexed at the grid level that matches its extent, so it is at most two cells wide
    regardless of size. Each point probes one cell per level in use and is tested by ray casting:
    counting the edges crossed by a ray to its right.
    """
    extent_sql = "greatest(east - west, array_max(ring.y) - array_min(ring.y))"
    rings = stage(
        explode_rings(shapes)
        .selectExpr("*", "array_min(ring.x) AS west", "array_max(ring.x) AS east")
        .selectExpr(
            "*", f"int(greatest(ceil(log(4, {extent_sql})), {_FINEST_LEVEL})) AS level"
        )
    )
    edges = (
        explode_segments(rings)
        .selectExpr("*", "least(y0, y1) AS south", "greatest(y0, y1) AS north")
        .selectExpr(
            "*",
            f"explode({_cell_range_sql('west', 'east', _CELL_WIDTH_SQL)}) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode({_cell_range_sql('south', 'north', _CELL_HEIGHT_SQL)}) AS cell_y",
        )
    )
    probes = (
        points.withColumn("levels", rings.selectExpr("collect_set(level)").scalar())
        .selectExpr("x", "y", "explode(levels) AS level")
        .selectExpr(
            "*",
            f"floor(x / {_CELL_WIDTH_SQL}) AS cell_x",
            f"floor(y / {_CELL_HEIGHT_SQL}) AS cell_y",
        )
    )
    # Exploded edges are many times larger than the planner's estimate, so prevent a broadcast join.
    candidate_crossings = (
        probes.join(edges.hint("merge"), ["cell_y", "cell_x", "level"])
        .filter("x BETWEEN west AND east AND y BETWEEN south AND north")
        .selectExpr("*", "(x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) AS side")
        .filter("side = 0 OR (side > 0) = (y1 > y0)")
        .selectExpr("*", "xxhash64(x, y, shape_id) AS pair")
    )
    # Spark does not reuse a partitioning on float keys, so partition by their hash to let the
    # aggregations share one shuffle.
    pair_keys = ["pair", "x", "y", "shape_id"]
    polygon_keys = [*pair_keys, "polygon_no"]
    per_ring = aggregate(
        candidate_crossings.repartition("pair"),
        [*polygon_keys, "ring_no"],
        "count_if((y0 > y) != (y1 > y)) & 1 = 1 AS enclosed",
        "bool_or(side = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1)) AS on_border",
    )
    per_polygon = aggregate(
        per_ring,
        polygon_keys,
        "bool_or(ring_no = 1 AND (enclosed OR on_border)) AS in_shell",
        "bool_or(ring_no > 1 AND enclosed AND NOT on_border) AS in_hole",
    )
    return (
        per_polygon.filter("in_shell AND NOT in_hole")
        .select(pair_keys)
        .distinct()
        .drop("pair")
    )


def _cell_range_sql(low: str, high: str, cell_size: str) -> str:
    return f"sequence(floor({low} / {cell_size}), floor({high} / {cell_size}))"
