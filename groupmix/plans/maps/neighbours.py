"""Network adjacency, shape overlaps and spatial clustering of suppliers."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.borders import (
    ENDPOINT_COLUMNS,
    compute_border_lengths,
    sum_over_neighbours,
    extract_outline_segments,
    shared_segments,
)
from groupmix.operators.graph import connected_components
from groupmix.operators.joins import skew_join, with_global_aggregates
from groupmix.operators.keyed import aggregate, find_duplicate_keys
from groupmix.operators.overlaps import compute_intersection_areas
from groupmix.operators.partitions import repartition_by_keys
from groupmix.operators.shapes import (
    explode_projected_rings,
    join_polygon_shapes,
    with_geometry_digest,
)
from groupmix.plans.maps.layer import with_emis_share
from groupmix.plans.members import read_member_suppliers, compute_supplier_mix
from groupmix.sources.staging import stage, stage_all
from groupmix.sources.tables import read_table

# Shapes whose intersection is at most this many square metres count as touching, not overlapping.
MIN_OVERLAP_M2 = 1


def pcn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent networks and the length of their shared border."""
    return list_neighbours(read_table(spark, data_dir, "pcn_features"))


def list_neighbours(features: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent networks, with the smaller code first.

    Shapes that only touch at a corner, or overlap without sharing a segment, are not adjacent.
    """
    footprints, segments = extract_outline_segments(features)
    borders = compute_border_lengths(shared_segments(segments))
    # One border can fan out to many pairs, so repartition between the two joins to avoid skew.
    partial_pairs = repartition_by_keys(
        skew_join(borders, footprints.toDF("in_a", "a"), ["a"]), ["in_a", "b"]
    )
    pairs = skew_join(partial_pairs, footprints.toDF("in_b", "b"), ["b"])
    return pairs.filter("a != b OR in_a < in_b").selectExpr(
        "least(in_a, in_b) AS code_a",
        "greatest(in_a, in_b) AS code_b",
        "n_segments",
        "border_m",
    )


def pcn_shape_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and measure shape overlaps, where a later shape hides an earlier one on the map."""
    return find_overlaps(read_table(spark, data_dir, "pcn_features"))


def find_overlaps(features: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping features, with the smaller ID first.

    Identical geometries are deduplicated before intersection areas are computed.
    """
    digests = stage(
        with_geometry_digest(features.select("feature_id", "code", "geometry"))
    )
    agg_exprs = "min(feature_id) AS shape_id", "count(*) > 1 AS with_itself"
    distinct_shapes = stage(
        aggregate(digests.filter("digest IS NOT NULL"), ["digest"], *agg_exprs)
    )
    shapes = join_polygon_shapes(
        distinct_shapes.selectExpr("shape_id AS feature_id", "with_itself"), features
    )
    rings = explode_projected_rings(shapes).withColumnRenamed("feature_id", "shape_id")
    intersections = compute_intersection_areas(rings, MIN_OVERLAP_M2)

    shape_features = skew_join(digests, distinct_shapes, ["digest"])
    shape_features = shape_features.selectExpr("shape_id", "struct(feature_id, code)")
    # One shape pair can fan out to many feature pairs, so repartition between joins to avoid skew.
    partial_pairs = repartition_by_keys(
        skew_join(intersections, shape_features.toDF("a", "in_a"), ["a"]), ["in_a", "b"]
    )
    pairs = skew_join(partial_pairs, shape_features.toDF("b", "in_b"), ["b"]).filter(
        "a != b OR in_a < in_b"
    )
    return pairs.selectExpr(
        "least(in_a, in_b).feature_id AS feature_a",
        "greatest(in_a, in_b).feature_id AS feature_b",
        "least(in_a, in_b).code AS code_a",
        "greatest(in_a, in_b).code AS code_b",
        "area AS overlap_m2",
    )


def share_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the local spatial autocorrelation of each network's EMIS share to find hot spots."""
    features = read_table(spark, data_dir, "pcn_features")
    return compute_local_moran(read_member_suppliers(spark, data_dir), features)


def compute_local_moran(practices: DataFrame, features: DataFrame) -> DataFrame:
    """Compute Anselin's local Moran's I: positive for clusters, negative for spatial outliers."""
    shares = (
        with_emis_share(compute_supplier_mix(practices))
        .select("pcn_code", "emis_proportion")
        .dropna()
    )
    footprints, segments = extract_outline_segments(features)
    networks, segments = stage_all(_with_footprints(shares, footprints), segments)
    footprint_totals = aggregate(
        networks, ["footprint"], "count(*) AS n", "sum(emis_proportion) AS total"
    )
    neighbour_totals = sum_over_neighbours(segments, footprint_totals)
    networks_with_stats = with_global_aggregates(
        networks,
        mean="avg(emis_proportion)",
        variance="IF(min(emis_proportion) < max(emis_proportion), var_pop(emis_proportion), NULL)",
    )
    return skew_join(
        networks_with_stats, neighbour_totals, ["footprint"], "left"
    ).selectExpr(
        "pcn_code",
        "emis_proportion",
        "coalesce(n - itself, 0) AS n_neighbours",
        "try_divide(total - itself * emis_proportion, n - itself) AS neighbour_mean",
        "(emis_proportion - mean) * (neighbour_mean - mean) / variance AS local_moran",
    )


def supplier_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous territories of networks with the same leading main supplier."""
    features = read_table(spark, data_dir, "pcn_features")
    return find_territories(read_member_suppliers(spark, data_dir), features)


def find_territories(practices: DataFrame, features: DataFrame) -> DataFrame:
    """Find connected components of adjacent networks with the same leading supplier.

    A ``territory`` is identified by its smallest network code. Tied networks are excluded.
    """
    untied_networks = compute_supplier_mix(practices).filter("n_emis != n_tpp")
    leaders = untied_networks.selectExpr(
        "pcn_code", "IF(n_emis > n_tpp, 'EMIS', 'TPP') AS leader"
    )
    footprints, segments = extract_outline_segments(features)
    networks, segments = stage_all(_with_footprints(leaders, footprints), segments)

    # Networks with the same footprint and leader are adjacent, so they collapse into one node.
    # Nodes that share a segment are linked to the smallest of them instead of pairwise.
    node_keys = ["footprint", "leader"]
    segment_keys = [*ENDPOINT_COLUMNS, "leader"]
    nodes = aggregate(networks.dropna(), node_keys, "min(pcn_code) AS node")
    node_segments = skew_join(segments, nodes, ["footprint"])
    min_nodes = find_duplicate_keys(node_segments, segment_keys, "min(node) AS dst")
    edges = skew_join(node_segments, min_nodes, segment_keys).selectExpr(
        "node AS src", "dst"
    )
    components = connected_components(edges.filter("src != dst").distinct())

    assignments = stage(
        skew_join(
            skew_join(networks, nodes, node_keys, "left"), components, ["node"], "left"
        ).selectExpr(
            "pcn_code", "leader", "coalesce(component, node, pcn_code) AS territory"
        )
    )
    territory_sizes = aggregate(assignments, ["territory"], "count(*) AS n_pcns")
    return skew_join(assignments, territory_sizes, ["territory"]).select(
        "pcn_code", "leader", "territory", "n_pcns"
    )


def _with_footprints(networks: DataFrame, footprints: DataFrame) -> DataFrame:
    return networks.join(
        footprints.withColumnRenamed("code", "pcn_code"), "pcn_code", "left"
    )
