"""The main report: practice counts by network and supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.operators.joins import skew_join, with_global_aggregates
from groupmix.operators.keyed import aggregate, find_duplicate_keys
from groupmix.plans.members import (
    MAIN_SUPPLIERS,
    filter_current_memberships,
    member_suppliers,
    read_member_suppliers,
    count_by_network_and_supplier,
    compute_supplier_mix,
)
from groupmix.plans.quality.records import find_name_variants
from groupmix.plans.reports.crosstab import build_crosstab, to_csv_records, pivot_counts
from groupmix.sources.csv_files import read_raw_records, write_single_file
from groupmix.sources.folders import generate_folder_path
from groupmix.sources.staging import stage
from groupmix.sources.store import Store
from groupmix.sources.tables import read_table, read_tables, require_columns

MEMBERSHIP_COLUMNS = ("src_order", "practice_code", "pcn_code", "sub_icb", "end_date")
RECORD_COLUMNS = ("src_order", "practice_code", "supplier_name")

REPORT_FILE = "supplier_counts.csv"


class DuplicateMembershipError(ValueError):
    """Raised in strict mode when a practice has multiple current memberships."""


def pcn_supplier_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count each network's current practices by supplier, with the network's parent area."""
    memberships, records = read_tables(
        spark, data_dir, "memberships", "supplier_records"
    )
    return publish_counts(memberships, records, output_dir, strict)


def publish_counts(
    memberships: DataFrame,
    records: DataFrame,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the inputs, overwrite ``counts`` and ``quarantine``, and return the counts.

    A practice with multiple current memberships cannot be assigned to one network, so its rows are
    quarantined. With ``strict``, the run fails instead, before anything is written.
    """
    require_columns(memberships.columns, "memberships", MEMBERSHIP_COLUMNS)
    require_columns(records.columns, "supplier_records", RECORD_COLUMNS)
    conflicts = find_conflicting_memberships(memberships)
    if (
        strict
        and (first_conflict := conflicts.select("practice_code").first()) is not None
    ):
        raise DuplicateMembershipError(
            f"Practice {first_conflict[0]!r} has several current memberships"
        )
    counts = compute_supplier_mix(member_suppliers(memberships, records)).drop(
        "n_practices"
    )
    store = Store(memberships.sparkSession, output_dir)
    return store.publish(counts=counts, quarantine=conflicts)["counts"]


def find_conflicting_memberships(memberships: DataFrame) -> DataFrame:
    """Return current memberships with a duplicate practice code, treating nulls as equal."""
    current = filter_current_memberships(memberships).withColumn(
        "_code", F.struct("practice_code")
    )
    return skew_join(
        current, find_duplicate_keys(current, ["_code"]), ["_code"], "left_semi"
    ).drop("_code")


def publish_counts_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the counts as a single sorted CSV file and return the records read back from it."""
    path = f"{output_dir or generate_folder_path(spark, 'output')}/{REPORT_FILE}"
    write_report(read_member_suppliers(spark, data_dir), path)
    return read_raw_records(spark, path)


def write_report(practices: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the report: network, a column per observed supplier, parent area."""
    write_single_file(
        to_csv_records(*build_crosstab(practices)), path, order_by=["pcn_code"]
    )


def pcn_counts_by_usual_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the counts to one column per supplier, merging spelling variants of each name."""
    memberships, records = read_tables(
        spark, data_dir, "memberships", "supplier_records"
    )
    canonical_names = find_name_variants(records).selectExpr(
        "supplier_name AS supplier", "usual_name"
    )
    practices = skew_join(
        member_suppliers(memberships, records), canonical_names, ["supplier"], "left"
    )
    return pivot_counts(practices.withColumn("supplier", F.col("usual_name")))


def supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's headline total and how many of its practices have a map feature."""
    features = read_table(spark, data_dir, "pcn_features")
    return total_by_supplier(read_member_suppliers(spark, data_dir), features)


def total_by_supplier(practices: DataFrame, features: DataFrame) -> DataFrame:
    """Sum practices by supplier, including those in networks without a geometry.

    The main suppliers always have a row, even if they are absent from the data.
    """
    mapped_networks = features.selectExpr(
        "code AS pcn_code", "true AS is_mapped"
    ).distinct()
    counts = count_by_network_and_supplier(practices).join(
        mapped_networks, "pcn_code", "left"
    )
    default_rows = practices.sparkSession.sql(
        f"SELECT explode(array{MAIN_SUPPLIERS}) AS supplier, 0L AS n_practices"
    )
    totals = aggregate(
        counts.unionByName(default_rows, allowMissingColumns=True),
        ["supplier"],
        "sum(n_practices) AS n_practices",
        "count(pcn_code) AS n_pcns",
        "sum(IF(is_mapped, n_practices, 0)) AS n_with_feature",
    )
    return with_global_aggregates(
        stage(totals), everyone="sum(n_practices)"
    ).selectExpr("* EXCEPT (everyone)", "try_divide(n_practices, everyone) AS share")
