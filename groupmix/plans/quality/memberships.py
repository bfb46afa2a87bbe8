"""Data quality checks for the membership sheet."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.dates import parse_compact_date
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate, find_duplicate_keys
from groupmix.plans.members import filter_current_memberships, get_latest_records
from groupmix.sources.tables import read_table, read_tables

# Sentinel end date for open-ended periods; no parseable date is later.
_MAX_DATE = "DATE '9999-12-31'"


def duplicate_current_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the practices that have more than one current membership."""
    return find_duplicates(read_table(spark, data_dir, "memberships"))


def find_duplicates(memberships: DataFrame) -> DataFrame:
    """Return practices with multiple current memberships. An empty result means the check passes.

    All null practice codes are grouped as one practice.
    """
    return find_duplicate_keys(
        filter_current_memberships(memberships),
        ["practice_code"],
        "count(DISTINCT pcn_code) AS n_pcns",
        "min(src_order) AS first_src_order",
        "max(src_order) AS last_src_order",
    )


def membership_period_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find membership rows with unparseable dates, reversed periods, overlaps or gaps."""
    return validate_membership_periods(read_table(spark, data_dir, "memberships"))


def validate_membership_periods(memberships: DataFrame) -> DataFrame:
    """Return one row per membership row and ``fault``.

    Only otherwise valid rows are checked for overlaps and gaps. To avoid pairwise comparison, each
    practice's periods are aggregated to one row per start date, which is then compared with the
    maximum end date of the preceding rows and with the next start date.
    """
    periods = memberships.withColumns(
        {
            "start": parse_compact_date("start_date"),
            "read_end": parse_compact_date("end_date"),
        }
    ).selectExpr(
        "src_order",
        "practice_code",
        "start",
        f"IF(end_date IS NULL, {_MAX_DATE}, read_end) AS end",
    )
    start_keys = ["practice_code", "start"]
    valid_periods = periods.filter("practice_code IS NOT NULL AND start <= end")
    window_spec = "PARTITION BY practice_code ORDER BY start"
    adjacent_bounds = aggregate(
        valid_periods, start_keys, "count(*) AS n_starting", "max(end) AS end"
    ).selectExpr(
        *start_keys,
        "n_starting",
        f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached",
        f"lead(start) OVER ({window_spec}) AS next_start",
    )
    checks_sql = """stack(5,
        'bad_start', start IS NULL,
        'bad_end', end IS NULL,
        'reversed', end < start,
        'overlap', start <= end AND (n_starting > 1 OR reached >= start OR next_start <= end),
        'gap', start <= end AND datediff(start, reached) > 1
    ) AS (fault, applies)"""
    check_results = skew_join(periods, adjacent_bounds, start_keys, "left").selectExpr(
        "*", checks_sql
    )
    return check_results.filter("applies").select("src_order", "fault", "practice_code")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show why each practice is excluded from the report, or where its two sources disagree."""
    return reconcile(*read_tables(spark, data_dir, "memberships", "supplier_records"))


def reconcile(memberships: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per practice code in either source, with the first matching ``status``."""
    membership_summary = aggregate(
        memberships.filter("practice_code IS NOT NULL"),
        ["practice_code"],
        "count_if(end_date IS NULL) AS n_listed",
        "max(pcn_code) FILTER (WHERE end_date IS NULL) AS listed_pcn",
        "max(sub_icb) FILTER (WHERE end_date IS NULL) AS listed_area",
    )
    status_sql = """
        CASE
            WHEN n_listed IS NULL THEN 'not_listed'
            WHEN n_listed = 0 THEN 'ended'
            WHEN n_listed > 1 THEN 'several_current'
            WHEN src_order IS NULL THEN 'no_record'
            WHEN supplier IS NULL THEN 'no_supplier'
            WHEN listed_pcn IS NULL THEN 'no_pcn'
            WHEN listed_pcn != pcn_code THEN 'pcn_differs'
            WHEN listed_area != sub_icb THEN 'area_differs'
            ELSE 'agrees'
        END AS status"""
    latest = get_latest_records(records, steady=["supplier", "pcn_code", "sub_icb"])
    return membership_summary.join(latest, "practice_code", "full").selectExpr(
        "practice_code",
        status_sql,
        "coalesce(n_listed, 0) AS n_current",
        "IF(n_listed = 1, listed_pcn, NULL) AS sheet_pcn",
        "pcn_code AS record_pcn",
    )
