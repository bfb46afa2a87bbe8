"""Parse GeoJSON into typed shape structs and serialize them back.

A *shape* is ``struct<type, srid, parts>``, where ``parts`` is a nested array of polygons, rings and
``(x, y)`` positions. A point is stored as one polygon with a single one-position ring, so that all
three supported geometry types share a schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupmix.functions.sql import let_sql

WGS84 = 4326

# Longitude and latitude bounds within which the national grid is valid.
LON_RANGE = (-9, 3)
LAT_RANGE = (49, 61)

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def in_grid_bounds_sql(lon: str, lat: str) -> str:
    """Build a SQL predicate that checks whether a position is within the national grid bounds."""
    return (
        f"({lon} BETWEEN {LON_RANGE[0]} AND {LON_RANGE[1]} "
        f"AND {lat} BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]})"
    )


def parse_feature(feature: str) -> Column:
    """Parse a feature into ``properties`` (a string map) and ``geometry`` (a JSON string)."""

    def raw_json_sql(name: str) -> str:
        # from_json unquotes string values, so one with escapes could be mistaken for an object.
        is_object = (
            f"from_json({feature}, '{name} struct<_: string>').{name} IS NOT NULL"
        )
        quoted = f"regexp_extract(to_json(array(f.{name})), r'(?s)\\[(\".*)]')"
        return f"IF(NOT contains({feature}, r'\\') OR {is_object}, f.{name}, nullif({quoted}, ''))"

    fields = f"from_json({feature}, 'properties string, geometry string')"
    properties = f"from_json({raw_json_sql('properties')}, 'map<string, string>')"
    parsed = (
        f"struct({properties} AS properties, {raw_json_sql('geometry')} AS geometry)"
    )
    return F.expr(let_sql("f", fields, parsed))


def parse_geometry(geometry: str) -> Column:
    """Parse and validate a GeoJSON geometry into ``struct<fault, shape>``.

    Exactly one of the two fields is null. ``fault`` is the first failed check, in this order:
    ``missing``, ``not_json``, ``other_type``, ``bad_coordinates`` (absent, wrongly nested, empty or
    non-numeric), ``bad_ring`` (unclosed or fewer than four positions) and ``out_of_range``.
    """

    def coordinates_sql(depth: int) -> str:
        array_type = "array<" * depth + "double" + ">" * depth
        return f"from_json({geometry}, 'coordinates {array_type}', {_STRICT_JSON}).coordinates"

    raw_coords = f"""
        CASE head.type
            WHEN 'Polygon' THEN array({coordinates_sql(3)})
            WHEN 'MultiPolygon' THEN {coordinates_sql(4)}
            WHEN 'Point' THEN array(array(array({coordinates_sql(1)})))
        END"""
    parts = _transform_positions_sql("raw", "struct(get(p, 0) AS x, get(p, 1) AS y)")
    # SQL lambdas are interpreted, so the checks avoid per-position lambdas and use null semantics:
    # flatten is null if an inner array is null, and array_contains is null if the value is absent
    # and the array contains a null.
    lons = "flatten(flatten(parts)).x"
    lats = "flatten(flatten(parts)).y"
    fault = f"""
        CASE
            WHEN {geometry} IS NULL THEN 'missing'
            WHEN head IS NULL THEN 'not_json'
            WHEN (head.type IN ('Point', 'Polygon', 'MultiPolygon')) IS NOT TRUE THEN 'other_type'
            WHEN array_contains(flatten(flatten(flatten(raw))), double('NaN')) IS NULL
                OR array_contains({lats}, double('NaN')) IS NULL
                OR size(parts) = 0
                OR exists(parts, polygon -> size(polygon) = 0)
                OR exists(flatten(parts), ring -> size(ring) = 0)
                THEN 'bad_coordinates'
            WHEN head.type != 'Point' AND exists(
                    flatten(parts), ring -> size(ring) < 4 OR ring[0] != element_at(ring, -1))
                THEN 'bad_ring'
            WHEN NOT {in_grid_bounds_sql(f"array_min({lons})", f"array_min({lats})")}
                OR NOT {in_grid_bounds_sql(f"array_max({lons})", f"array_max({lats})")}
                THEN 'out_of_range'
        END"""
    shape = f"struct(head.type AS type, {WGS84} AS srid, parts AS parts)"
    result = f"struct(found AS fault, IF(found IS NULL, {shape}, NULL) AS shape)"
    validated = let_sql(
        "raw", raw_coords, let_sql("parts", parts, let_sql("found", fault, result))
    )
    return F.expr(
        let_sql("head", _parse_json_object_sql(geometry, "type: string"), validated)
    )


def to_geojson(shape: str) -> Column:
    """Serialize a shape to a GeoJSON string."""
    json_sql = f"""
        CASE {shape}.type
            WHEN 'Point' THEN to_json(struct({shape}.type, pairs[0][0][0] AS coordinates))
            WHEN 'Polygon' THEN to_json(struct({shape}.type, pairs[0] AS coordinates))
            ELSE to_json(struct({shape}.type, pairs AS coordinates))
        END"""
    return F.expr(
        let_sql(
            "pairs",
            _transform_positions_sql(f"{shape}.parts", "array(p.x, p.y)"),
            json_sql,
        )
    )


def _transform_positions_sql(parts: str, body: str) -> str:
    """Build SQL that maps each position ``p`` in ``parts`` to the expression ``body``."""
    return f"transform({parts}, rings -> transform(rings, ring -> transform(ring, p -> {body})))"


def _parse_json_object_sql(text: str, schema: str) -> str:
    """Build SQL that parses ``text`` with ``schema``; null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. Wrapping the input in an array, followed
    by a sentinel element, forces it to parse trailing content too. The sentinel contains a hash of
    the input, so the input cannot spoof it.
    """
    wrapped = f"""concat('[', {text}, ',{{"_end":', xxhash64({text}), '}}]')"""
    items = (
        f"from_json({wrapped}, 'array<struct<{schema}, _end: string>>', {_STRICT_JSON})"
    )
    is_single_object = (
        f"array_size(items) = 2 AND items[1]._end = string(xxhash64({text}))"
    )
    return let_sql("items", items, f"IF({is_single_object}, items[0], NULL)")
