"""Data quality checks for the supplier log. Rows with the same ``src_order`` are duplicates."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.text import normalize_name
from groupmix.operators.fuzzy import find_similar_names
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import (
    estimate_aggregation_tasks,
    repartition_into_buckets,
)
from groupmix.sources.staging import stage, stage_all
from groupmix.sources.tables import read_table, read_tables


def late_row_supplier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find practices whose supplier would differ if the log were ordered by date, not position."""
    return find_late_row_conflicts(read_table(spark, data_dir, "supplier_records"))


def find_late_row_conflicts(records: DataFrame) -> DataFrame:
    """Return practices whose latest supplier by log position differs from the latest by date.

    Null dates sort as the oldest, and suppliers are compared with null-safe equality.
    """
    return aggregate(
        records.filter("practice_code IS NOT NULL"),
        ["practice_code"],
        "max_by(supplier_name, src_order) AS last_supplier",
        "max_by(extract_date, src_order) AS last_extract_date",
        "max_by(supplier_name, struct(extract_date, src_order)) AS newest_supplier",
        "max(extract_date) AS newest_extract_date",
    ).filter("NOT last_supplier <=> newest_supplier")


def monthly_extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every monthly extract for duplicates, missing values and conflicts."""
    return profile_extracts(read_table(spark, data_dir, "supplier_records"))


def profile_extracts(records: DataFrame) -> DataFrame:
    """Compute data quality metrics per extract date. Only ``n_rows`` includes duplicate rows."""
    flagged = records.selectExpr("*", "(list_size > 0) IS NOT TRUE AS bad_size")
    n_tasks = estimate_aggregation_tasks(records)
    practice_keys = ["practice_code", "extract_date"]
    deduplicated = aggregate(
        repartition_into_buckets(flagged, "src_order", n_tasks),
        ["lot", "src_order", *practice_keys, "supplier_name", "bad_size"],
        "count(*) AS n_rows",
    )
    per_bucket = aggregate(
        deduplicated,
        ["lot", *practice_keys, "supplier_name"],
        "sum(n_rows) AS n_rows",
        "count(*) AS n_records",
        "count_if(bad_size) AS n_bad_size",
    )
    per_practice = aggregate(
        per_bucket.repartition(n_tasks, *practice_keys),
        practice_keys,
        "sum(n_rows) AS n_rows",
        "sum(n_records) AS n_records",
        "sum(IF(supplier_name IS NULL, n_records, 0)) AS n_no_supplier",
        "sum(n_bad_size) AS n_bad_size",
        "min(supplier_name) != max(supplier_name) AS conflicts",
    )
    return aggregate(
        per_practice,
        ["extract_date"],
        "sum(n_rows) AS n_rows",
        "sum(n_records) AS n_records",
        "count(practice_code) AS n_practices",
        "sum(IF(practice_code IS NULL, n_records, 0)) AS n_no_code",
        "sum(n_no_supplier) AS n_no_supplier",
        "sum(n_bad_size) AS n_bad_size",
        "count(practice_code) FILTER (WHERE n_records > 1) AS n_repeated",
        "count(practice_code) FILTER (WHERE conflicts) AS n_conflicting",
    )


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier spelling variants that become separate columns, and suggest a canonical name."""
    return find_name_variants(read_table(spark, data_dir, "supplier_records"))


def find_name_variants(records: DataFrame) -> DataFrame:
    """Group supplier names by normalized ``name_key``, with the most frequent as ``usual_name``."""
    supplier_records = records.filter("supplier_name IS NOT NULL")
    name_counts = aggregate(
        supplier_records.select(
            "src_order", "supplier_name", "practice_code"
        ).distinct(),
        ["supplier_name"],
        "count(*) AS n_records",
        "count(DISTINCT practice_code) AS n_practices",
    )
    normalized = stage(
        name_counts.withColumn("name_key", normalize_name("supplier_name"))
    )
    most_frequent_sql = (
        "min(struct(-n_records, supplier_name)).supplier_name AS usual_name"
    )
    canonical_names = aggregate(normalized, ["name_key"], most_frequent_sql)
    return skew_join(normalized, canonical_names, ["name_key"]).select(
        *normalized.columns, "usual_name"
    )


def match_uncoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing practice codes by fuzzy matching practice names within each network."""
    return match_by_name(
        *read_tables(spark, data_dir, "memberships", "supplier_records")
    )


def match_by_name(memberships: DataFrame, records: DataFrame) -> DataFrame:
    """Match each record without a practice code to the closest practice within edit distance two.

    Case and surrounding spaces are ignored, and ties go to the lowest practice code. Names are
    deduplicated before matching, however many records or practices share them.
    """
    name_keys = ["block", "name"]
    name_key_exprs = ("pcn_code AS block", "lower(trim(practice_name)) AS name")
    practice_names = (
        memberships.selectExpr("practice_code", *name_key_exprs).dropna().distinct()
    )
    uncoded_records, candidates = stage_all(
        records.filter("practice_code IS NULL")
        .selectExpr("src_order", *name_key_exprs)
        .distinct(),
        _group_practices_by_name(practice_names),
    )
    similar_names = find_similar_names(
        uncoded_records.select(name_keys).dropna().distinct(),
        candidates.select(name_keys).distinct(),
    )
    best_matches = aggregate(
        skew_join(
            similar_names,
            candidates.withColumnRenamed("name", "candidate"),
            ["block", "candidate"],
        ),
        name_keys,
        "min(struct(distance, least_code)).least_code AS matched_code",
        "min(distance) AS distance",
        "sum(n_single_named) + count(DISTINCT many_named) AS n_candidates",
    )
    return skew_join(uncoded_records, best_matches, name_keys, "left").selectExpr(
        "src_order",
        "matched_code",
        "distance",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def _group_practices_by_name(practice_names: DataFrame) -> DataFrame:
    """Aggregate practices that share a name into a count, keeping those with several names separate.

    Only a practice with several names can match a record more than once, so its code is retained
    to avoid double counting.
    """
    practice_keys = ["block", "practice_code"]
    name_counts = aggregate(practice_names, practice_keys, "count(*) AS n_names")
    flagged = skew_join(practice_names, name_counts, practice_keys).selectExpr(
        "*", "IF(n_names > 1, practice_code, NULL) AS many_named"
    )
    return aggregate(
        flagged,
        ["block", "name", "many_named"],
        "min(practice_code) AS least_code",
        "count_if(n_names = 1) AS n_single_named",
    )
