"""Reports on individual practices and their patient counts."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.colors import share_of_total
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.plans.members import (
    MAIN_SUPPLIERS,
    filter_countable_members,
    filter_current_memberships,
    get_latest_records,
    read_member_suppliers,
    count_by_network_and_supplier,
)
from groupmix.sources.tables import read_tables


def practice_supplier_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every current membership with its practice's latest supplier, or null if unknown."""
    return build_register(
        *read_tables(spark, data_dir, "memberships", "supplier_records")
    )


def build_register(memberships: DataFrame, records: DataFrame) -> DataFrame:
    """Left join current memberships to each practice's latest supplier record.

    ``match_status`` distinguishes a missing record from a latest record with a null supplier.
    """
    current = filter_current_memberships(memberships).select(
        "src_order", "practice_code", "pcn_code", "sub_icb"
    )
    status_expr = "IF(supplier IS NULL, 'null_supplier', 'ok') AS found"
    latest_records = get_latest_records(records).selectExpr(
        "practice_code", "supplier", "extract_date", status_expr
    )
    return skew_join(current, latest_records, ["practice_code"], "left").selectExpr(
        *current.columns,
        "supplier",
        "extract_date",
        "coalesce(found, 'no_record') AS match_status",
    )


def patient_weighted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each network's supplier mix by registered patients instead of practice count."""
    return weight_by_patients(read_member_suppliers(spark, data_dir))


def weight_by_patients(practices: DataFrame) -> DataFrame:
    """Sum each network's patients by supplier and compute the EMIS proportion.

    ``n_unsized`` counts practices whose latest record has a null or non-positive list size.
    """
    with_patients = filter_countable_members(practices).selectExpr(
        "*", "greatest(list_size, 0) AS patients"
    )
    return aggregate(
        with_patients,
        ["pcn_code"],
        "sum(IF(supplier = 'EMIS', patients, 0)) AS emis_patients",
        "sum(IF(supplier = 'TPP', patients, 0)) AS tpp_patients",
        f"sum(IF(supplier IN {MAIN_SUPPLIERS}, 0, patients)) AS other_patients",
        "count_if(patients = 0) AS n_unsized",
    ).withColumn("emis_proportion", share_of_total("emis_patients", "tpp_patients"))


def minority_supplier_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the practices that would have to migrate for their network to run on one supplier."""
    return find_minority_practices(read_member_suppliers(spark, data_dir))


def find_minority_practices(practices: DataFrame) -> DataFrame:
    """Return practices that do not use their network's majority supplier.

    Networks are excluded unless one supplier has strictly more than half of the counted practices.
    """
    majority_suppliers = aggregate(
        count_by_network_and_supplier(practices),
        ["pcn_code"],
        "max_by(supplier, n_practices) AS majority_supplier",
        "max(n_practices) AS n_majority",
        "sum(n_practices) AS n_counted",
    ).filter("2 * n_majority > n_counted AND n_majority < n_counted")
    with_majority = skew_join(
        filter_countable_members(practices), majority_suppliers, ["pcn_code"]
    )
    return with_majority.filter("supplier != majority_supplier").select(
        "practice_code",
        "pcn_code",
        "supplier",
        "majority_supplier",
        "n_majority",
        "n_counted",
    )
