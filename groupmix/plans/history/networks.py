"""Practice moves between networks, and the resulting network lineages."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.dates import parse_compact_date
from groupmix.operators.graph import connected_components
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_lag_columns
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_table


def pcn_membership_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the practices moving between each ordered pair of networks."""
    return count_moves(read_table(spark, data_dir, "memberships"))


def count_moves(memberships: DataFrame) -> DataFrame:
    """Count network changes between each practice's consecutive memberships, by start date."""
    dated_memberships = memberships.select(
        "practice_code",
        "src_order",
        "pcn_code",
        parse_compact_date("start_date").alias("start"),
    ).dropna()
    transitions = with_lag_columns(
        dated_memberships,
        ["practice_code"],
        ["start", "src_order"],
        from_pcn="pcn_code",
    )
    return aggregate(
        transitions.withColumnRenamed("pcn_code", "to_pcn").filter(
            "from_pcn != to_pcn"
        ),
        ["from_pcn", "to_pcn"],
        "count(*) AS n_moves",
        "count(DISTINCT practice_code) AS n_practices",
        "min(start) AS first_move",
        "max(start) AS last_move",
    )


def pcn_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group networks that ever shared a practice into units stable across reorganisations."""
    return group_lineages(read_table(spark, data_dir, "memberships"))


def group_lineages(memberships: DataFrame) -> DataFrame:
    """Assign each network a ``lineage``: the smallest network code in its connected component.

    Each of a practice's networks is linked to the one with the smallest code (``home``) instead of
    pairwise. The practice is counted only in that network, and therefore once per lineage.
    """
    practice_networks = (
        memberships.select("practice_code", "pcn_code")
        .dropna(subset="pcn_code")
        .distinct()
    )
    min_codes = aggregate(
        practice_networks.dropna(), ["practice_code"], "min(pcn_code) AS home"
    )
    with_min_code = skew_join(practice_networks, min_codes, ["practice_code"], "left")
    link_counts = stage(aggregate(with_min_code, ["pcn_code", "home"], "count(*) AS n"))
    edges = link_counts.filter("pcn_code != home").selectExpr(
        "pcn_code AS src", "home AS dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "pcn_code")
    networks = stage(
        aggregate(
            link_counts, ["pcn_code"], "sum(IF(home = pcn_code, n, 0)) AS n_at_home"
        )
        .join(components, "pcn_code", "left")
        .selectExpr("pcn_code", "coalesce(component, pcn_code) AS lineage", "n_at_home")
    )
    lineage_sizes = aggregate(
        networks, ["lineage"], "count(*) AS n_pcns", "sum(n_at_home) AS n_practices"
    )
    networks_with_sizes = skew_join(networks, lineage_sizes, ["lineage"])
    return networks_with_sizes.select("pcn_code", "lineage", "n_pcns", "n_practices")
