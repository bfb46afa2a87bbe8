"""The ground that networks cover: by supplier, as a raster, and merged by area."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.geojson import to_geojson
from groupmix.operators.dissolve import dissolve
from groupmix.operators.joins import skew_join, with_global_aggregates
from groupmix.operators.keyed import aggregate, first_per_key, last_per_key
from groupmix.operators.partitions import repartition_if_small
from groupmix.operators.raster import compute_scanline_spans
from groupmix.operators.shapes import (
    explode_projected_rings,
    measure_shapes,
    parse_polygon_shapes,
    join_polygon_shapes,
    explode_segments,
    with_geometry_digest,
)
from groupmix.plans.maps.layer import with_emis_share
from groupmix.plans.members import (
    get_valid_members,
    parent_areas,
    read_member_suppliers,
    count_by_network_and_supplier,
    compute_supplier_mix,
)
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_table, read_tables

CELL_METRES = 100


def supplier_land_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's share of the map's land with its share of practices."""
    features = repartition_if_small(
        read_table(spark, data_dir, "pcn_features"), "feature_id"
    )
    return apportion_land_area(read_member_suppliers(spark, data_dir), features)


def apportion_land_area(practices: DataFrame, features: DataFrame) -> DataFrame:
    """A network's counted members split the area of its first polygonal feature equally."""
    coded = features.selectExpr("feature_id", "code AS pcn_code", "geometry").dropna()
    land = first_per_key(
        measure_shapes(parse_polygon_shapes(coded)), ["pcn_code"], ["feature_id"]
    )
    cells = count_by_network_and_supplier(practices).selectExpr(
        "*", "n_practices / sum(n_practices) OVER (PARTITION BY pcn_code) AS fraction"
    )
    totals = aggregate(
        cells.join(land, "pcn_code"),
        ["supplier"],
        "sum(n_practices) AS n_practices",
        "sum(fraction * area_m2) / 1e6 AS land_km2",
    )
    compared = with_global_aggregates(
        stage(totals), everyone="sum(n_practices)", all_land="sum(land_km2)"
    )
    return compared.selectExpr(
        *totals.columns,
        "try_divide(n_practices, everyone) AS practice_share",
        "try_divide(land_km2, all_land) AS land_share",
    )


def coverage_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise the coverage map into 100-metre cells, so that it can be shown as tiles."""
    features = read_table(spark, data_dir, "pcn_features")
    return rasterize_coverage(read_member_suppliers(spark, data_dir), features)


def rasterize_coverage(
    practices: DataFrame, features: DataFrame, cell_metres: float = CELL_METRES
) -> DataFrame:
    """One row per grid cell whose centre is covered.

    Later features paint over earlier ones, so of equal geometries only the last is worked on.
    """
    colors = with_emis_share(compute_supplier_mix(practices)).selectExpr(
        "pcn_code AS code", "color_index"
    )
    ids = ["feature_id", "color_index"]
    drawn = skew_join(with_geometry_digest(features), colors.dropna(), ["code"]).select(
        *ids, "digest"
    )
    on_top = last_per_key(drawn, ["digest"], ["feature_id"]).drop("digest")
    in_cells = explode_segments(
        explode_projected_rings(join_polygon_shapes(on_top, features))
    ).selectExpr(
        "* EXCEPT (x0, y0, x1, y1)",
        *[f"{end} / {cell_metres} AS {end}" for end in ("x0", "y0", "x1", "y1")],
    )
    cells = compute_scanline_spans(in_cells, ids).selectExpr(
        "explode(sequence(first_x, last_x)) AS cell_x", "cell_y", *ids
    )
    return last_per_key(cells, ["cell_x", "cell_y"], ["feature_id"])


def dissolve_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the networks' shapes into one outline per parent area, for maps at area level."""
    return outline_areas(*read_tables(spark, data_dir, "memberships", "pcn_features"))


def outline_areas(memberships: DataFrame, features: DataFrame) -> DataFrame:
    """``outline`` is a GeoJSON MultiPolygon in grid metres; ground covered twice counts once."""
    parents = parent_areas(get_valid_members(memberships)).selectExpr(
        "pcn_code AS code", "sub_icb AS group"
    )
    distinct = aggregate(
        skew_join(with_geometry_digest(features), parents.dropna(), ["code"]),
        ["group", "digest"],
        "min(feature_id) AS feature_id",
        "count(*) AS n_copies",
    )
    projected = stage(
        explode_projected_rings(join_polygon_shapes(distinct.drop("digest"), features))
    )
    projected = projected.withColumnRenamed("feature_id", "shape_id")
    one_per_shape = projected.filter("polygon_no = 1 AND ring_no = 1")
    counts = aggregate(one_per_shape, ["group"], "sum(n_copies) AS n_features")
    merged = counts.join(dissolve(projected).hint("merge"), "group", "left").selectExpr(
        "group AS sub_icb",
        "n_features",
        "struct('MultiPolygon' AS type, coalesce(parts, array()) AS parts) AS outline",
        "coalesce(area, 0) AS area_m2",
    )
    return merged.withColumn("outline", to_geojson("outline"))
