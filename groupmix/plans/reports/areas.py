"""Reports by area. The hierarchy is sub-ICB, integrated care board (ICB), then region."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate
from groupmix.plans.members import (
    PARENT_AREA_AGG,
    get_valid_members,
    read_member_suppliers,
    compute_supplier_mix,
)
from groupmix.sources.tables import read_table, read_tables


def pcn_parent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each network a parent area and count its members located in other areas."""
    return assign_parent_areas(*read_tables(spark, data_dir, "memberships", "areas"))


def assign_parent_areas(memberships: DataFrame, areas: DataFrame) -> DataFrame:
    """Use the area of each network's first member as its parent area, even if it is null."""
    area_counts = aggregate(
        get_valid_members(memberships).filter("pcn_code IS NOT NULL"),
        ["pcn_code", "sub_icb"],
        "count(*) AS n",
        "count(sub_icb) AS n_placed",
        "min(src_order) AS src_order",
    )
    networks = aggregate(
        area_counts,
        ["pcn_code"],
        PARENT_AREA_AGG,
        "sum(n) AS n_members",
        "count(sub_icb) AS n_areas",
        "sum(n_placed) - min_by(n_placed, src_order) AS n_elsewhere",
    )
    return networks.join(areas, "sub_icb", "left").select(
        "pcn_code",
        "sub_icb",
        "icb_code",
        "region_code",
        "n_members",
        "n_areas",
        "n_elsewhere",
    )


def area_supplier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supplier counts and shares at every level of the area hierarchy."""
    return roll_up_by_area(
        read_member_suppliers(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def roll_up_by_area(practices: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up supplier counts. Unknown areas get a null code, so every level has the same total."""
    unpivot_expr = """
        stack(4, 'sub_icb', sub_icb, 'icb', icb_code, 'region', region_code, 'all', NULL)
        AS (area_level, area_code)"""
    area_counts = _count_by_area(practices).join(areas, "sub_icb", "left")
    totals = aggregate(
        area_counts.selectExpr(unpivot_expr, "supplier", "n"),
        ["area_level", "area_code", "supplier"],
        "sum(n) AS n_practices",
    )
    return totals.selectExpr(
        "*",
        "n_practices / sum(n_practices) OVER (PARTITION BY area_level, area_code) AS share",
    )


def pcn_mix_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the networks in each parent area that use one main supplier, both, or neither."""
    return classify_networks(read_member_suppliers(spark, data_dir))


def classify_networks(practices: DataFrame) -> DataFrame:
    """Count networks per parent area by EMIS and TPP usage, ignoring other suppliers."""
    return aggregate(
        compute_supplier_mix(practices),
        ["sub_icb"],
        "count(*) AS n_pcns",
        "count_if(n_emis > 0 AND n_tpp = 0) AS n_emis_only",
        "count_if(n_emis = 0 AND n_tpp > 0) AS n_tpp_only",
        "count_if(n_emis > 0 AND n_tpp > 0) AS n_both",
        "count_if(n_emis = 0 AND n_tpp = 0) AS n_neither",
    )


def area_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier market concentration in each area."""
    return measure_concentration(read_member_suppliers(spark, data_dir))


def measure_concentration(practices: DataFrame) -> DataFrame:
    """Compute each area's top supplier and market concentration.

    ``hhi`` is the Herfindahl-Hirschman index: the sum of the suppliers' squared shares.
    """
    return aggregate(
        _count_by_area(practices),
        ["sub_icb"],
        "sum(n) AS n_practices",
        "count(*) AS n_suppliers",
        "min(struct(-n, supplier)).supplier AS top_supplier",
        "max(n) / sum(n) AS top_share",
        "sum(pow(n, 2)) / pow(sum(n), 2) AS hhi",
    )


def _count_by_area(practices: DataFrame) -> DataFrame:
    """Count members by their own area and supplier, including those without a network."""
    with_supplier = practices.filter("supplier IS NOT NULL")
    return aggregate(with_supplier, ["sub_icb", "supplier"], "count(*) AS n")
