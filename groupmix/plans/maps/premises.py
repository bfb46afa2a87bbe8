"""Spatial analysis of practice premises: containment, nearest neighbours and convex hulls."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.geojson import in_grid_bounds_sql
from groupmix.operators.containment import points_in_shapes
from groupmix.operators.hulls import convex_hulls
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate, first_per_key
from groupmix.operators.national_grid import to_national_grid
from groupmix.operators.nearest import find_nearest_neighbours
from groupmix.operators.partitions import repartition_by_keys, repartition_if_small
from groupmix.operators.shapes import parse_polygon_shapes, parse_valid_shapes
from groupmix.plans.members import (
    MAIN_SUPPLIERS,
    filter_current_memberships,
    get_latest_records,
    get_valid_members,
)
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_tables


def premises_in_pcn_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join premises to map shapes and check that each lies within its own network."""
    return match_premises_to_features(
        *read_tables(spark, data_dir, "premises", "pcn_features", "memberships")
    )


def match_premises_to_features(
    premises: DataFrame, features: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each building's count of containing features, first match and ``in_own_pcn`` flag.

    Locations and geometries are deduplicated first, so each distinct pair is tested only once.
    """
    hashed_features = features.selectExpr("*", "unhex(sha2(geometry, 256)) AS digest")
    geometry_stats = stage(
        aggregate(
            hashed_features,
            ["digest"],
            "count(*) AS n_copies",
            "min(feature_id) AS shape_id",
            "min_by(code, feature_id) AS first_code",
            "min(code) AS least_code",
            "max(code) AS greatest_code",
        )
    )
    geometries = features.selectExpr("feature_id AS shape_id", "geometry")
    shapes = parse_polygon_shapes(
        repartition_by_keys(geometries, ["shape_id"]).join(
            geometry_stats, "shape_id", "left_semi"
        )
    )

    # All shapes are within the grid bounds, so null, infinite or out-of-bounds points cannot match.
    premises_xy = premises.withColumnsRenamed({"lon": "x", "lat": "y"})
    sites = premises_xy.filter(in_grid_bounds_sql("x", "y"))
    contained_points = points_in_shapes(sites.select("x", "y").distinct(), shapes)
    matches = stage(skew_join(contained_points, geometry_stats, ["shape_id"]))
    per_location = aggregate(
        matches,
        ["x", "y"],
        "sum(n_copies) AS n_features",
        "min(shape_id) AS feature_id",
        "min_by(first_code, shape_id) AS feature_code",
    )
    own_network_sites = _sites_in_own_network(
        sites, matches, hashed_features, memberships
    )
    premises_with_features = skew_join(premises_xy, per_location, ["x", "y"], "left")
    return skew_join(
        premises_with_features, own_network_sites, ["practice_code", "x", "y"], "left"
    ).selectExpr(
        "premises_id",
        "practice_code",
        "coalesce(n_features, 0) AS n_features",
        "feature_id",
        "feature_code",
        "at_home IS NOT NULL AS in_own_pcn",
    )


def _sites_in_own_network(
    sites: DataFrame, matches: DataFrame, features: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each ``(practice_code, x, y)`` inside a shape of one of the practice's current networks.

    Single-code shapes are semi-joined to the practice's codes. For multi-code shapes, the practice's
    codes are semi-joined to the shape's instead, so duplicate geometries never fan out the sites.
    """
    site_keys = ["practice_code", "x", "y"]
    practice_networks = (
        filter_current_memberships(memberships)
        .selectExpr("practice_code", "pcn_code AS code")
        .distinct()
    )
    site_shapes = skew_join(sites.select(site_keys).distinct(), matches, ["x", "y"])

    single_code = site_shapes.filter("least_code = greatest_code").withColumnRenamed(
        "least_code", "code"
    )
    single_code_matches = skew_join(
        single_code, practice_networks, ["practice_code", "code"], "left_semi"
    )
    multi_code = skew_join(
        site_shapes.filter("least_code < greatest_code"),
        practice_networks,
        ["practice_code"],
    )
    shape_codes = features.select("digest", "code").distinct()
    multi_code_matches = skew_join(
        multi_code, shape_codes, ["digest", "code"], "left_semi"
    )
    matched_sites = single_code_matches.select(site_keys).union(
        multi_code_matches.select(site_keys)
    )
    return matched_sites.distinct().selectExpr("*", "true AS at_home")


def nearest_rival_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each practice using a main supplier, find the nearest practice using the other one."""
    return find_nearest_competitors(
        *read_tables(spark, data_dir, "premises", "supplier_records")
    )


def find_nearest_competitors(premises: DataFrame, records: DataFrame) -> DataFrame:
    """Find each practice's nearest neighbour using the other main supplier, at any distance.

    A practice's location is that of its first building within the grid bounds.
    """
    valid_premises = premises.filter(in_grid_bounds_sql("lon", "lat"))
    locations = first_per_key(valid_premises, ["practice_code"], ["premises_id"])
    suppliers = get_latest_records(records).filter(f"supplier IN {MAIN_SUPPLIERS}")
    practices = stage(
        locations.join(suppliers, "practice_code").select(
            "practice_code", "supplier", "lon", "lat"
        )
    )
    query_points = practices.selectExpr("*", "supplier = 'TPP' AS pool")
    targets = practices.selectExpr(
        "*", "supplier = 'EMIS' AS pool", "practice_code AS target"
    )
    nearest = skew_join(
        query_points,
        find_nearest_neighbours(query_points, targets),
        ["pool", "lon", "lat"],
        "left",
    )
    return nearest.selectExpr(
        "practice_code", "supplier", "target AS rival_code", "distance_m"
    )


def outline_pcns_from_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each network's outline from its premises, so networks without a shape can be drawn."""
    tables = read_tables(spark, data_dir, "memberships", "premises", "pcn_features")
    return compute_network_hulls(*tables)


def compute_network_hulls(
    memberships: DataFrame, premises: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute the convex hull of each network's distinct sites.

    ``outline`` is GeoJSON in grid metres: a Point for a single site, a LineString for collinear
    sites, and a Polygon otherwise.
    """
    valid_premises = premises.filter(in_grid_bounds_sql("lon", "lat"))
    member_premises = skew_join(
        valid_premises,
        get_valid_members(memberships).filter("pcn_code IS NOT NULL"),
        ["practice_code"],
    )
    sites = stage(
        to_national_grid(
            member_premises.selectExpr("pcn_code", "lon AS x", "lat AS y").distinct()
        )
    )
    pcns_with_shape = parse_valid_shapes(repartition_if_small(features, "feature_id"))
    pcns_with_shape = pcns_with_shape.selectExpr(
        "code AS pcn_code", "true AS has_shape"
    ).distinct()

    ring_sql = "array_append(corners, corners[0])"
    outline_sql = """
        CASE size(corners)
            WHEN 1 THEN to_json(struct('Point' AS type, pairs[0] AS coordinates))
            WHEN 2 THEN to_json(struct('LineString' AS type, slice(pairs, 1, 2) AS coordinates))
            ELSE to_json(struct('Polygon' AS type, array(pairs) AS coordinates))
        END"""
    trapezoid_areas_sql = f"""zip_with(corners, slice({ring_sql}, 2, size(corners)),
        (p, q) -> (p.x + q.x - 2 * corners[0].x) * (q.y - p.y) / 2)"""
    return (
        convex_hulls(sites, ["pcn_code"])
        .join(pcns_with_shape, "pcn_code", "left")
        .selectExpr("*", f"transform({ring_sql}, p -> array(p.x, p.y)) AS pairs")
        .selectExpr(
            "pcn_code",
            "n_points AS n_sites",
            "has_shape IS TRUE AS has_shape",
            f"{outline_sql} AS outline",
            f"aggregate({trapezoid_areas_sql}, 0D, (total, strip) -> total + strip) AS area_m2",
        )
    )
