"""Detect count changes and schema drift between a publisher's consecutive bundles."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_lag_columns
from groupmix.plans.bundles.inputs import (
    RELEASE_COLUMNS,
    RELEASE_ORDER,
    decode_bundles,
    read_bundles,
    get_bundle_summaries,
)
from groupmix.plans.bundles.reports import (
    IS_ACCEPTED,
    REPORT_ROLES,
    get_bundle_practices,
    validate_bundles,
)
from groupmix.plans.members import count_by_network_and_supplier
from groupmix.sources.staging import stage


def release_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in practice counts between each publisher's consecutive accepted bundles."""
    return compare_releases(read_bundles(spark, data_dir))


def compare_releases(bundles: DataFrame) -> DataFrame:
    """Return one row per (PCN, supplier) count that changed, treating a missing count as 0."""
    validated = validate_bundles(bundles, REPORT_ROLES)
    accepted = (
        get_bundle_summaries(validated).filter(IS_ACCEPTED).select(*RELEASE_COLUMNS)
    )
    release_pairs = with_lag_columns(
        accepted, ["publisher_id"], RELEASE_ORDER, previous_bundle_id="bundle_id"
    )
    exploded_pairs = release_pairs.dropna().selectExpr(
        "*", "explode(array(previous_bundle_id, bundle_id)) AS side"
    )
    counts = count_by_network_and_supplier(
        get_bundle_practices(validated), ["bundle_id"]
    )
    return aggregate(
        skew_join(
            counts.withColumnRenamed("bundle_id", "side"), exploded_pairs, ["side"]
        ),
        ["bundle_id", "pcn_code", "supplier", "publisher_id", "previous_bundle_id"],
        "sum(IF(side = bundle_id, 0, n_practices)) AS n_before",
        "sum(IF(side = bundle_id, n_practices, 0)) AS n_after",
    ).filter("n_before != n_after")


def source_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that a publisher added to or dropped from its sheet or CSV between bundles."""
    return compare_headers(read_bundles(spark, data_dir))


def compare_headers(bundles: DataFrame) -> DataFrame:
    """Return the headers added or removed since the publisher's previous parseable sheet or CSV.

    Files missing required headers are included, since they are a symptom of schema drift.
    """
    unpivot_expr = (
        "stack(2, 'sheet', sheet_headers, 'csv', csv_headers) AS (role, headers)"
    )
    summaries = get_bundle_summaries(decode_bundles(bundles, REPORT_ROLES))
    headers = stage(summaries.selectExpr(*RELEASE_COLUMNS, unpivot_expr).dropna())
    partition_keys = ["publisher_id", "role"]
    release_pairs = with_lag_columns(
        headers,
        partition_keys,
        RELEASE_ORDER,
        previous_bundle_id="bundle_id",
        before="headers",
    )
    diff_expr = """stack(2,
        'added', array_except(headers, before),
        'removed', array_except(before, headers)
    ) AS (change, changed)"""
    return release_pairs.selectExpr("*", diff_expr).selectExpr(
        "bundle_id",
        "role",
        "explode(changed) AS header",
        "change",
        "previous_bundle_id",
    )
