"""Parse, explode, reproject and measure DataFrames of shapes.

Coordinate arithmetic runs on exploded rows, where Spark uses code generation. Inside nested
``transform`` calls it would be interpreted, at about twenty times the cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groupmix.functions.geojson import parse_geometry
from groupmix.functions.sql import pushdown_barrier
from groupmix.operators.keyed import aggregate
from groupmix.operators.national_grid import NATIONAL_GRID, to_national_grid
from groupmix.operators.partitions import repartition_by_keys


def with_parsed_shapes(features: DataFrame) -> DataFrame:
    """Parse each row's GeoJSON ``geometry``, adding ``fault`` and ``shape`` columns."""
    parsed = features.withColumn(
        "_parsed", pushdown_barrier(parse_geometry("geometry"))
    )
    return parsed.selectExpr("* EXCEPT (_parsed)", "_parsed.*")


def parse_valid_shapes(features: DataFrame) -> DataFrame:
    """Return the rows with a valid ``geometry``, replacing it with the parsed ``shape``."""
    return (
        with_parsed_shapes(features).filter("fault IS NULL").drop("fault", "geometry")
    )


def parse_polygon_shapes(features: DataFrame) -> DataFrame:
    """Like :func:`parse_valid_shapes`, but exclude points."""
    return parse_valid_shapes(features).filter("shape.type != 'Point'")


def with_geometry_digest(features: DataFrame) -> DataFrame:
    """Replace ``geometry`` with a ``digest``, to find duplicates without shuffling the GeoJSON."""
    return features.selectExpr(
        "* EXCEPT (geometry)", "unhex(sha2(geometry, 256)) AS digest"
    )


def join_polygon_shapes(df: DataFrame, features: DataFrame) -> DataFrame:
    """Inner join each polygonal feature's ``shape`` to ``df``, which must be unique on ``feature_id``."""
    geometries = repartition_by_keys(
        features.select("feature_id", "geometry"), ["feature_id"]
    )
    return parse_polygon_shapes(geometries.join(df, "feature_id"))


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode ``shape`` into one row per ``ring``, with 1-based ``polygon_no`` and ``ring_no``."""
    polygons = _explode_with_index(shapes, "shape", "shape.parts", "polygon")
    return _explode_with_index(polygons, "polygon", "polygon", "ring")


def explode_positions(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per position, with 1-based ``position_no``, ``x`` and ``y``."""
    positions = _explode_with_index(rings, "ring", "ring", "position")
    return positions.selectExpr("* EXCEPT (position)", "position.*")


def explode_segments(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per pair of consecutive positions: ``x0, y0, x1, y1``.

    A point yields one zero-length segment.
    """
    n_segments = "greatest(size(ring) - 1, 1)"
    pairs = f"arrays_zip(slice(ring, 1, {n_segments}), slice(ring, -{n_segments}, {n_segments}))"
    exploded = rings.selectExpr("* EXCEPT (ring)", f"inline({pairs}) AS (_a, _b)")
    return exploded.selectExpr(
        "* EXCEPT (_a, _b)", "_a.x AS x0", "_a.y AS y0", "_b.x AS x1", "_b.y AS y1"
    )


def explode_projected_rings(shapes: DataFrame) -> DataFrame:
    """Like :func:`explode_rings`, but in National Grid metres.

    The other columns must uniquely identify the shape. If the shapes are partitioned by id,
    collecting the positions back into rings needs no shuffle.
    """
    rings = explode_rings(shapes)
    keys = [name for name in rings.columns if name != "ring"]
    return _collect_ordered(
        to_national_grid(explode_positions(rings)),
        keys,
        "position_no",
        "struct(x, y)",
        "ring",
    )


def reproject(features: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return ``ids`` and the full ``shape`` in National Grid metres for each valid ``geometry``."""
    shapes = parse_valid_shapes(
        repartition_by_keys(features.select(*ids, "geometry"), ids)
    )
    projected = explode_projected_rings(shapes.selectExpr("*", "shape.type"))
    polygons = _collect_ordered(
        projected, [*ids, "type", "polygon_no"], "ring_no", "ring", "polygon"
    )
    parts = _collect_ordered(polygons, [*ids, "type"], "polygon_no", "polygon", "parts")
    return parts.selectExpr(
        *ids, f"struct(type, {NATIONAL_GRID} AS srid, parts) AS shape"
    )


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Replace ``shape`` with its planar area, perimeter and centroid in National Grid metres.

    The other columns must uniquely identify the row. Holes are subtracted regardless of winding
    order. A point is its own centroid; any other shape has one only if its area is positive.
    """
    ids = [name for name in shapes.columns if name != "shape"]
    rings_with_origin = explode_projected_rings(shapes).selectExpr(
        "*", "size(ring) = 1 AS is_point", "ring[0].x AS ox", "ring[0].y AS oy"
    )
    # Compute the shoelace sums relative to the ring's first position to preserve precision.
    cross = "((x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy))"
    per_ring = aggregate(
        explode_segments(rings_with_origin),
        [*ids, "is_point", "polygon_no", "ring_no"],
        "min(ox) AS ox",
        "min(oy) AS oy",
        f"sum({cross}) / 2 AS signed_area",
        f"sum({cross} * (ox + x0 + x1)) / 6 AS moment_x",
        f"sum({cross} * (oy + y0 + y1)) / 6 AS moment_y",
        "sum(sqrt(pow(x1 - x0, 2) + pow(y1 - y0, 2))) AS length",
    ).selectExpr("*", "sign(signed_area) * IF(ring_no = 1, 1, -1) AS weight")
    area = "sum(weight * signed_area)"

    def centroid_sql(axis: str) -> str:
        mean = f"sum(weight * moment_{axis}) / {area}"
        return f"CASE WHEN is_point THEN min(o{axis}) WHEN {area} > 0 THEN {mean} END"

    return aggregate(
        per_ring,
        [*ids, "is_point"],
        f"{area} AS area_m2",
        "sum(length) AS perimeter_m",
        f"{centroid_sql('x')} AS centre_easting",
        f"{centroid_sql('y')} AS centre_northing",
    ).drop("is_point")


def _explode_with_index(
    df: DataFrame, source_col: str, array_expr: str, alias: str
) -> DataFrame:
    exploded = df.selectExpr(
        f"* EXCEPT ({source_col})", f"posexplode({array_expr}) AS (_index, {alias})"
    )
    return exploded.selectExpr("* EXCEPT (_index)", f"_index + 1 AS {alias}_no")


def _collect_ordered(
    df: DataFrame, keys: Sequence[str], index_col: str, item_expr: str, alias: str
) -> DataFrame:
    """Reverse :func:`_explode_with_index`. Each array is no longer than in the original shape."""
    indexed_items = f"collect_list(struct({index_col}, {item_expr} AS item))"
    return aggregate(df, keys, f"sort_array({indexed_items}).item AS {alias}")
