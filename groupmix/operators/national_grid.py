"""Convert WGS84 longitude and latitude to British National Grid metres (EPSG:27700).

Follows Ordnance Survey's *A Guide to Coordinate Systems in Great Britain*: convert to Cartesian
coordinates, apply a seven-parameter Helmert transformation, convert back to latitude and longitude
on the Airy 1830 ellipsoid, then project with Transverse Mercator. The Helmert transformation is
accurate to a few metres, so results differ by that much from tools that use a correction grid.
"""

from math import radians

from pyspark.sql import DataFrame

NATIONAL_GRID = 27700

# The WGS84 ellipsoid: semi-major axis in metres, and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

# Helmert parameters from WGS84 to OSGB36 (position-vector convention): translation in metres, scale
# in parts per million and rotation in arcseconds.
SHIFT_METRES = (-446.448, 125.157, -542.060)
SHIFT_PPM = 20.4894
SHIFT_ARCSECONDS = (-0.1502, -0.2470, -0.8421)

# The Airy 1830 ellipsoid's semi-axes in metres, and the National Grid projection parameters.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
GRID_SCALE = 0.9996012717
ORIGIN_LAT = 49
ORIGIN_LON = -2
FALSE_EASTING = 400000
FALSE_NORTHING = -100000


def to_national_grid(points: DataFrame) -> DataFrame:
    """Convert the columns ``x`` and ``y`` from longitude and latitude to easting and northing.

    Each step is a separate select. Whole-stage codegen fuses them into one loop, whereas a single
    nested expression would repeat its common subexpressions many times.
    """
    other_cols = [f"`{name}`" for name in points.columns if name not in ("x", "y")]
    result = points.selectExpr(*other_cols, "x AS _x", "y AS _y")
    for step in _projection_steps():
        result = result.selectExpr(
            *other_cols, *[f"{expr} AS {name}" for name, expr in step.items()]
        )
    # The generator blocks predicate pushdown, which would inline all steps into a later filter.
    return result.selectExpr(*other_cols, "inline(array(struct(x, y)))")


def _projection_steps() -> list[dict[str, str]]:
    """Return each step's SQL expressions, written in terms of the previous step's columns."""

    def lit(value: float) -> str:
        return f"({value!r}D)"

    wgs_e2 = WGS84_F * (2 - WGS84_F)
    tx, ty, tz = map(lit, SHIFT_METRES)
    rx, ry, rz = (lit(radians(arcseconds / 3600)) for arcseconds in SHIFT_ARCSECONDS)
    scale = lit(1 + SHIFT_PPM / 1e6)
    e2 = 1 - (AIRY_B / AIRY_A) ** 2
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    lat0 = lit(radians(ORIGIN_LAT))

    angles = {
        "_sin_lat": "sin(radians(_y))",
        "_cos_lat": "cos(radians(_y))",
        "_lon": "radians(_x)",
    }
    cartesian = {
        "_radius": f"{scale} * {lit(WGS84_A)} / sqrt(1 - {lit(wgs_e2)} * _sin_lat * _sin_lat)",
        "_x": "_cos_lat * cos(_lon)",
        "_y": "_cos_lat * sin(_lon)",
        "_z": f"_sin_lat * {lit(1 - wgs_e2)}",
    }
    helmert = {
        "_x": f"{tx} + _radius * (_x - {rz} * _y + {ry} * _z)",
        "_y": f"{ty} + _radius * ({rz} * _x + _y - {rx} * _z)",
        "_z": f"{tz} + _radius * ({rx} * _y - {ry} * _x + _z)",
    }
    meridian_plane = {
        "_dlon": f"atan2(_y, _x) - {lit(radians(ORIGIN_LON))}",
        "_p": "sqrt(_x * _x + _y * _y)",
        "_z": "_z",
        "_r": f"sqrt(_x * _x + _y * _y + _z * _z * {lit(1 / (1 - e2))})",
    }
    # Bowring's closed-form formula, accurate to well under a millimetre this close to the ellipsoid.
    latitude = {
        "_dlon": "_dlon",
        "_t": f"""
            (_z + {lit(e2 * AIRY_A / (1 - e2) ** 2)} * pow(_z / _r, 3))
            / (_p - {lit(e2 * AIRY_A)} * pow(_p / _r, 3))""",
    }
    # _l is the longitude from the central meridian times cos(latitude).
    curvature = {
        "_lat": "atan(_t)",
        "_t": "_t",
        "_t2": "_t * _t",
        "_l": "_dlon / sqrt(1 + _t * _t)",
        "_l2": "_dlon * _dlon / (1 + _t * _t)",
        "_nu": f"{lit(AIRY_A * GRID_SCALE)} / sqrt(1 - {lit(e2)} * _t * _t / (1 + _t * _t))",
        "_eta2": f"{lit(e2 / (1 - e2))} / (1 + _t * _t)",
    }
    meridian_arc = f"""{lit(AIRY_B * GRID_SCALE)} * (
        {lit(1 + n + 5 / 4 * n**2 + 5 / 4 * n**3)} * (_lat - {lat0})
        - {lit(3 * n + 3 * n**2 + 21 / 8 * n**3)} * sin(_lat - {lat0}) * cos(_lat + {lat0})
        + {lit(15 / 8 * (n**2 + n**3))} * sin(2 * (_lat - {lat0})) * cos(2 * (_lat + {lat0}))
        - {lit(35 / 24 * n**3)} * sin(3 * (_lat - {lat0})) * cos(3 * (_lat + {lat0})))"""
    transverse_mercator = {
        "x": f"""{FALSE_EASTING} + _nu * _l * (1 + _l2 / 6 * (1 - _t2 + _eta2
            + _l2 / 20 * (5 - 18 * _t2 + _t2 * _t2 + _eta2 * (14 - 58 * _t2))))""",
        "y": f"""{FALSE_NORTHING} + {meridian_arc} + _nu * _t * _l2 / 2 * (1 + _l2 / 12 * (
            5 - _t2 + 9 * _eta2 + _l2 / 30 * (61 - 58 * _t2 + _t2 * _t2)))""",
    }
    return [
        angles,
        cartesian,
        helmert,
        meridian_plane,
        latitude,
        curvature,
        transverse_mercator,
    ]
