"""Approximate aggregations over the full supplier log, using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate
from groupmix.plans.history.monthly import monthly_records
from groupmix.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Quantiles have a relative rank error of at most 1 / 1000.
_QUANTILE_ACCURACY = 1000

# This capacity keeps the count error below 0.1% of all rows. A 0.75% threshold therefore finds
# every code with at least 1% of rows and none with under 0.5%. Fewer than 200 codes can qualify.
_FREQUENT_ITEMS_CAPACITY = 4096
_HEAVY_HITTER_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200

_MERGE_FAN_IN = 1000
_CODE_COLUMNS = ("practice_code", "pcn_code", "sub_icb")


def approx_supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the practices and networks reporting each supplier per month, year and overall."""
    return estimate_distinct_counts(read_table(spark, data_dir, "supplier_records"))


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct practice and network counts per supplier and period with HyperLogLog.

    Monthly sketches are built in one pass, then unioned for the yearly and overall estimates.
    """
    dated_records = records.filter(
        "supplier_name IS NOT NULL AND extract_date IS NOT NULL"
    ).selectExpr(
        "*", "supplier_name AS supplier", "trunc(extract_date, 'month') AS day"
    )
    monthly_sketches = aggregate(
        dated_records,
        ["supplier", "day"],
        f"hll_sketch_agg(practice_code, {_REGISTER_BITS}) AS practices",
        f"hll_sketch_agg(pcn_code, {_REGISTER_BITS}) AS pcns",
    )
    periods_expr = """explode(array(
        format_string('%04d-%02d', year(day), month(day)), format_string('%04d', year(day)), 'all'
    )) AS period"""
    return aggregate(
        monthly_sketches.selectExpr("*", periods_expr),
        ["supplier", "period"],
        "hll_sketch_estimate(hll_union_agg(practices)) AS n_practices",
        "hll_sketch_estimate(hll_union_agg(pcns)) AS n_pcns",
    )


def approx_list_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of practice list sizes per supplier and month."""
    return estimate_size_quantiles(read_table(spark, data_dir, "supplier_records"))


def estimate_size_quantiles(records: DataFrame) -> DataFrame:
    """Estimate list size quantiles per supplier and month.

    Each practice counts once per month, provided that month's record has a positive list size.
    """
    keys = ["month_start", "supplier"]
    quantiles = aggregate(
        monthly_records(records).filter("list_size > 0"),
        keys,
        "count(*) AS n_practices",
        f"percentile_approx(list_size, array(0.1, 0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q",
    )
    return quantiles.selectExpr(
        *keys, "n_practices", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90", "q[3] AS p99"
    )


def approx_flooding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes on at least 1% of supplier log rows, e.g. from a faulty feed or catch-all code."""
    return find_heavy_hitters(read_table(spark, data_dir, "supplier_records"))


def find_heavy_hitters(records: DataFrame) -> DataFrame:
    """Find the most frequent codes in a single pass, shuffling only frequent-items sketches.

    The sketches are merged in two stages so that no single task has to merge them all.
    """
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {_FREQUENT_ITEMS_CAPACITY}) AS {name}"
        for name in _CODE_COLUMNS
    ]
    bucketed = records.selectExpr(
        "*", f"spark_partition_id() DIV {_MERGE_FAN_IN} AS lot"
    )
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}), {_MAX_HEAVY_HITTERS})"
        for name in _CODE_COLUMNS
    )
    bucket_sketches = aggregate(
        bucketed, ["lot"], "count(*) AS n", *sketch_exprs
    ).selectExpr("*", "'all' AS whole")
    return (
        aggregate(
            bucket_sketches,
            ["whole"],
            "sum(n) AS n_total",
            f"map({top_k_entries}) AS tops",
        )
        .selectExpr("n_total", "explode(tops) AS (column_name, top)")
        .selectExpr("n_total", "column_name", "inline(top) AS (code, n_rows)")
        .filter(f"code IS NOT NULL AND n_rows >= {_HEAVY_HITTER_SHARE} * n_total")
        .drop("n_total")
    )
