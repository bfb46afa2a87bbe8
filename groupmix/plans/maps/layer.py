"""Build the layer table for the coverage map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.colors import color_index, color_ramp, share_of_total
from groupmix.operators.joins import skew_join, bloom_prefilter_if_large
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_if_small
from groupmix.operators.shapes import reproject, with_parsed_shapes
from groupmix.plans.members import read_member_suppliers, compute_supplier_mix
from groupmix.sources.staging import stage
from groupmix.sources.store import Store
from groupmix.sources.tables import read_table

SHARE_COLUMNS = ("n_emis", "n_tpp", "emis_proportion", "color_index")
BOUNDS_COLUMNS = ("min_easting", "min_northing", "max_easting", "max_northing")


def with_emis_share(supplier_mix: DataFrame) -> DataFrame:
    """Add EMIS's share of the two main suppliers, ignoring any others, and its colour index."""
    shares = supplier_mix.withColumn(
        "emis_proportion", share_of_total("n_emis", "n_tpp")
    )
    return shares.withColumn("color_index", color_index("emis_proportion"))


def pcn_share_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each network's share of the two main suppliers to the fixed blue-to-red scale."""
    shares = with_emis_share(
        compute_supplier_mix(read_member_suppliers(spark, data_dir))
    )
    colored_shares = shares.withColumn("color", color_ramp("color_index"))
    return colored_shares.select(
        "pcn_code", "emis_proportion", "color_index", "color.*"
    )


def pcn_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the map layer: each network's projected shape with its counts, share and colour."""
    features = read_table(spark, data_dir, "pcn_features")
    layer = publish_layer(read_member_suppliers(spark, data_dir), features, output_dir)
    return layer.select(
        "feature_id", "pcn_code", "name", *SHARE_COLUMNS, "n_positions", *BOUNDS_COLUMNS
    )


def publish_layer(
    practices: DataFrame, features: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``layer`` and ``totals`` tables, and return ``layer``.

    The totals include networks that have no feature and so are not in the layer.
    """
    supplier_mix = stage(
        compute_supplier_mix(practices).select("pcn_code", "n_emis", "n_tpp")
    )
    totals = supplier_mix.selectExpr(
        "sum(n_emis) AS emis_total", "sum(n_tpp) AS tpp_total"
    ).fillna(0)
    store = Store(practices.sparkSession, output_dir)
    return store.publish(
        layer=build_map_layer(supplier_mix, features, "feature_id"), totals=totals
    )["layer"]


def build_map_layer(
    supplier_mix: DataFrame,
    features: DataFrame,
    feature_key: str,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Join features to their network's counts on ``code``, and add ``color`` and ``shape``.

    The shape and its bounds are in grid metres. Rows with malformed geometry are kept, with a null
    shape and bounds. For large tables, unmatched features are filtered at the scan, before parsing.
    """
    feature_keys = [*scope_keys, feature_key]
    network_keys = [*scope_keys, "pcn_code"]
    network_features = features.withColumnRenamed("code", "pcn_code")
    counts = supplier_mix.select(*network_keys, "n_emis", "n_tpp")
    matched = with_emis_share(
        skew_join(network_features.drop("geometry"), counts, network_keys)
    )
    shapes = reproject(
        bloom_prefilter_if_large(network_features, counts, network_keys), feature_keys
    )
    points_expr = "flatten(flatten(shape.parts))"
    return (
        matched.join(shapes.hint("merge"), feature_keys, "left")
        .withColumn("color", color_ramp("color_index"))
        .selectExpr(
            "*",
            f"array_size({points_expr}) AS n_positions",
            f"array_min({points_expr}.x) AS min_easting",
            f"array_min({points_expr}.y) AS min_northing",
            f"array_max({points_expr}.x) AS max_easting",
            f"array_max({points_expr}.y) AS max_northing",
        )
    )


def map_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List networks that are missing from the map, lack valid geometry or have several features."""
    features = repartition_if_small(
        read_table(spark, data_dir, "pcn_features"), "feature_id"
    )
    return find_layer_gaps(read_member_suppliers(spark, data_dir), features)


def find_layer_gaps(practices: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per network code that fails a check, with the first failure as ``gap``."""
    feature_counts = aggregate(
        with_parsed_shapes(features.filter("code IS NOT NULL")).withColumnRenamed(
            "code", "pcn_code"
        ),
        ["pcn_code"],
        "count(*) AS n_features",
        "count_if(fault IS NULL) AS n_drawable",
    )
    joined = (
        compute_supplier_mix(practices)
        .join(feature_counts, "pcn_code", "full")
        .fillna(0)
    )
    gap_expr = """
        CASE
            WHEN n_features = 0 THEN 'no_feature'
            WHEN n_practices = 0 THEN 'no_counts'
            WHEN n_drawable = 0 THEN 'no_geometry'
            WHEN n_features > 1 THEN 'repeated_feature'
        END AS gap"""
    classified = joined.selectExpr(
        "pcn_code", gap_expr, "n_practices", "n_features", "n_drawable"
    )
    return classified.filter("gap IS NOT NULL")
