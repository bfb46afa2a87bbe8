"""Monthly supplier history and the metrics derived from it.

The supplier log is first deduplicated to one record per practice and month. A window partitioned
by practice then holds at most one row per calendar month, however many rows the practice sent.
"""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate, last_per_key
from groupmix.operators.partitions import (
    estimate_aggregation_tasks,
    repartition_into_buckets,
)
from groupmix.plans.members import MAIN_SUPPLIERS
from groupmix.sources.store import Store
from groupmix.sources.tables import read_table

MONTHLY_WINDOW = "OVER (PARTITION BY practice_code ORDER BY month_start)"

# Slopes smaller than this are floating-point noise and are treated as zero.
_FLAT_SLOPE_TOLERANCE = 1e-12


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null practice code, ``supplier`` and extract date."""
    return records.withColumnRenamed("supplier_name", "supplier").filter(
        "practice_code IS NOT NULL AND supplier IS NOT NULL AND extract_date IS NOT NULL"
    )


def monthly_records(records: DataFrame) -> DataFrame:
    """Return the last-loaded complete record per practice and month, including late arrivals."""
    dated_records = filter_complete_records(records).selectExpr(
        "*", "trunc(extract_date, 'month') AS month_start"
    )
    n_tasks = estimate_aggregation_tasks(records)
    keys = ["practice_code", "month_start"]
    bucketed = repartition_into_buckets(dated_records, "src_order", n_tasks)
    latest_per_bucket = last_per_key(
        bucketed, ["lot", *keys, "supplier"], ["src_order"]
    ).drop("lot")
    return last_per_key(
        latest_per_bucket.repartition(n_tasks, "practice_code"), keys, ["src_order"]
    )


def supplier_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``spells`` history table: the periods in which each practice used each supplier."""
    periods = find_supplier_periods(read_table(spark, data_dir, "supplier_records"))
    return Store(spark, output_dir).publish(spells=periods)["spells"]


def find_supplier_periods(records: DataFrame) -> DataFrame:
    """Find each practice's supplier periods.

    A period lasts until the next one starts, so months without a record do not split it.
    """
    numbered_records = monthly_records(records).selectExpr(
        "*",
        f"lag(supplier) {MONTHLY_WINDOW} AS before",
        f"row_number() {MONTHLY_WINDOW} AS nth",
        "count(*) OVER (PARTITION BY practice_code) + 1 AS past_last",
    )
    return numbered_records.filter("NOT supplier <=> before").selectExpr(
        "practice_code",
        "month_start AS valid_from",
        f"lead(month_start) {MONTHLY_WINDOW} AS valid_to",
        "supplier",
        f"coalesce(lead(nth) {MONTHLY_WINDOW}, past_last) - nth AS n_months",
    )


def supplier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the practices and patients switching between each pair of suppliers per quarter."""
    return count_transitions(read_table(spark, data_dir, "supplier_records"))


def count_transitions(records: DataFrame) -> DataFrame:
    """Count supplier switches per quarter.

    A switch takes its date and patient count from the first record with the new supplier.
    """
    transitions = monthly_records(records).selectExpr(
        "*",
        "trunc(month_start, 'quarter') AS quarter_start",
        f"lag(supplier) {MONTHLY_WINDOW} AS from_supplier",
        "supplier AS to_supplier",
    )
    return aggregate(
        transitions.filter("from_supplier != to_supplier"),
        ["quarter_start", "from_supplier", "to_supplier"],
        "count(*) AS n_switches",
        "count(DISTINCT practice_code) AS n_practices",
        "sum(greatest(list_size, 0)) AS n_patients",
    )


def monthly_supplier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each supplier's number and share of reporting practices month by month."""
    return compute_monthly_share(read_table(spark, data_dir, "supplier_records"))


def compute_monthly_share(records: DataFrame) -> DataFrame:
    """Compute each supplier's monthly practice count, share and month-over-month change.

    ``net_change`` is null if no practice reported in the previous calendar month.
    """
    keys = ["month_start", "supplier"]
    counts = aggregate(monthly_records(records), keys, "count(*) AS n")
    # Emit each count again as the next month's baseline to avoid a second scan of the log.
    stack_expr = """stack(2,
        month_start, n, 0L,
        add_months(month_start, 1), 0L, n
    ) AS (month_start, n, before)"""
    counts_with_baseline = aggregate(
        counts.selectExpr("supplier", stack_expr),
        keys,
        "sum(n) AS n",
        "sum(before) AS before",
    )
    return counts_with_baseline.selectExpr(
        *keys,
        "n AS n_practices",
        "try_divide(n, sum(n) OVER (PARTITION BY month_start)) AS share",
        "IF(sum(before) OVER (PARTITION BY month_start) > 0, n - before, NULL) AS net_change",
    ).filter("n_practices > 0")


def area_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each area's trend in the share of the two main suppliers."""
    return fit_trends(read_table(spark, data_dir, "supplier_records"))


def fit_trends(records: DataFrame) -> DataFrame:
    """Fit a linear trend per area to EMIS's share of the two main suppliers.

    ``slope`` is the least-squares change in that share per calendar month.
    """
    main_supplier_records = monthly_records(records).filter(
        f"sub_icb IS NOT NULL AND supplier IN {MAIN_SUPPLIERS}"
    )
    shares = aggregate(
        main_supplier_records,
        ["sub_icb", "month_start"],
        "avg(int(supplier = 'EMIS')) AS share",
    )
    slope_expr = "regr_slope(share, year(month_start) * 12 + month(month_start))"
    return aggregate(
        shares,
        ["sub_icb"],
        "count(*) AS n_months",
        "max_by(share, month_start) AS latest_share",
        "avg(share) AS mean_share",
        f"IF(abs({slope_expr}) < {_FLAT_SLOPE_TOLERANCE}, 0, {slope_expr}) AS slope",
    )
