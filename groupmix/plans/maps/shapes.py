"""Jobs that validate, reproject, measure and simplify the map's shapes."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.geojson import to_geojson
from groupmix.operators.national_grid import to_national_grid
from groupmix.operators.partitions import repartition_if_small
from groupmix.operators.shapes import (
    measure_shapes,
    explode_positions,
    explode_rings,
    parse_valid_shapes,
    with_parsed_shapes,
)
from groupmix.operators.simplify import simplify
from groupmix.sources.store import Store
from groupmix.sources.tables import read_table

# About ten metres.
TOLERANCE_DEGREES = 0.0001


def geometry_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the shapes and write the invalid ones to the ``quarantine`` table."""
    invalid_features = (
        with_parsed_shapes(_read_features(spark, data_dir))
        .filter("fault IS NOT NULL")
        .drop("shape")
    )
    published = Store(spark, output_dir).publish(quarantine=invalid_features)
    return published["quarantine"].select("feature_id", "code", "fault")


def reproject_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the vertices of every valid shape to national grid metres."""
    points = to_national_grid(
        explode_positions(explode_rings(_read_valid_shapes(spark, data_dir)))
    )
    return points.selectExpr(
        "feature_id",
        "polygon_no",
        "ring_no",
        "position_no",
        "x AS easting",
        "y AS northing",
    )


def pcn_shape_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid shape's area, perimeter and centroid, for labels and densities."""
    return measure_shapes(_read_valid_shapes(spark, data_dir))


def simplify_map_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the shapes within a fixed tolerance to reduce the size of the published layer."""
    vertex_count_sql = "size(flatten(flatten(shape.parts)))"
    shapes = _read_valid_shapes(spark, data_dir).selectExpr(
        "feature_id", "shape", f"{vertex_count_sql} AS n_positions"
    )
    simplified = simplify(shapes, TOLERANCE_DEGREES).selectExpr(
        "*", f"{vertex_count_sql} AS n_kept"
    )
    return simplified.withColumn("simplified", to_geojson("shape")).drop("shape")


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "pcn_features"), "feature_id"
    )


def _read_valid_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_shapes(
        _read_features(spark, data_dir).select("feature_id", "code", "geometry")
    )
