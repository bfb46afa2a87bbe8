"""Backfill point-in-time snapshots of the network report for past extract dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_running_aggregates
from groupmix.plans.history.timeline import build_timeline
from groupmix.plans.members import MAIN_SUPPLIERS, filter_countable_members
from groupmix.sources.staging import run_concurrently, stage, stage_all
from groupmix.sources.store import Store, Table
from groupmix.sources.tables import read_tables

SNAPSHOTS = Table(
    "snapshots",
    "as_of date, pcn_code string, n_emis bigint, n_tpp bigint, n_other bigint, version int",
)
# Maps each date to the version that holds its current snapshot.
DATES = Table("dates", "as_of date, version int", keys=("as_of",))

_SUPPLIER_CONDITIONS = {
    "n_emis": "supplier = 'EMIS'",
    "n_tpp": "supplier = 'TPP'",
    "n_other": f"supplier NOT IN {MAIN_SUPPLIERS}",
}


def pcn_counts_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the network report for every past extract date, or only for ``dates`` if given."""
    memberships, records = read_tables(
        spark, data_dir, "memberships", "supplier_records"
    )
    return backfill(memberships, records, output_dir, dates)


def backfill(
    memberships: DataFrame,
    records: DataFrame,
    output_dir: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write one snapshot per date, replacing only those dates, and return all current snapshots."""
    spark = records.sparkSession
    if dates is None:
        as_of_dates = records.selectExpr("extract_date AS as_of").dropna().distinct()
    else:
        as_of_dates = spark.createDataFrame(
            [(day,) for day in set(dates)], "as_of date"
        )
    store = Store(spark, output_dir)
    with store.new_version() as version:
        version_expr = f"{version.number} AS version"
        snapshots = compute_counts_as_of(memberships, records, as_of_dates).selectExpr(
            "*", version_expr, "as_of AS date"
        )
        writer = snapshots.hint("rebalance", "date").write.partitionBy("date")
        run_concurrently(
            spark,
            lambda: writer.parquet(version.path(SNAPSHOTS.name)),
            lambda: store.merge(
                version, DATES, as_of_dates.selectExpr("as_of", version_expr)
            ),
        )
    return read_latest_snapshots(store)


def read_latest_snapshots(store: Store) -> DataFrame:
    """Read the latest snapshot for each date from a backfill store."""
    latest_snapshots = store.read(SNAPSHOTS).join(
        store.read(DATES), ["as_of", "version"], "left_semi"
    )
    return latest_snapshots.drop("version")


def compute_counts_as_of(
    memberships: DataFrame, records: DataFrame, as_of_dates: DataFrame
) -> DataFrame:
    """Compute each network's counts on each ``as_of`` date, using :func:`build_timeline` rules.

    Counts are running sums of deltas, forward-filled until the network's next change, so the cost
    scales with the number of changes and the size of the output.
    """
    deltas, as_of_dates = stage_all(
        compute_count_deltas(build_timeline(memberships, records)), as_of_dates
    )
    # As-of dates are indexed from 0. A delta applies from the first as-of date on or after its day.
    flagged_days = as_of_dates.selectExpr("as_of AS day", "1 AS is_date").union(
        deltas.selectExpr("day", "0")
    )
    flagged_days = stage(
        aggregate(flagged_days, ["day"], "max(is_date) AS is_date", "0 AS calendar")
    )
    calendar = with_running_aggregates(
        flagged_days, ["calendar"], ["day"], sums={"n_dates": "is_date"}
    )
    calendar = calendar.selectExpr("day", "is_date", "n_dates - is_date AS date_no")

    network_window = "OVER (PARTITION BY pcn_code ORDER BY day)"
    running_counts = skew_join(deltas, calendar, ["day"]).selectExpr(
        "pcn_code",
        *[f"sum({name}) {network_window} AS {name}" for name in _SUPPLIER_CONDITIONS],
        "date_no AS first",
        f"coalesce(lead(date_no) {network_window}, {as_of_dates.count()}) - 1 AS last",
    )
    nonempty_ranges = running_counts.filter(
        f"first <= last AND {' + '.join(_SUPPLIER_CONDITIONS)} > 0"
    )
    filled_counts = nonempty_ranges.selectExpr(
        "*", "explode(sequence(first, last)) AS date_no"
    )
    dated_counts = skew_join(filled_counts, calendar.filter("is_date = 1"), ["date_no"])
    return dated_counts.selectExpr("day AS as_of", "pcn_code", *_SUPPLIER_CONDITIONS)


def compute_count_deltas(periods: DataFrame) -> DataFrame:
    """Compute the net change in each network's counts per ``day`` from its practices' periods."""
    events_expr = "stack(2, valid_from, 1, valid_to + 1, -1) AS (day, step)"
    events = (
        filter_countable_members(periods)
        .selectExpr("*", events_expr)
        .filter("day IS NOT NULL")
    )
    sum_exprs = [
        f"sum(IF({condition}, step, 0)) AS {name}"
        for name, condition in _SUPPLIER_CONDITIONS.items()
    ]
    return aggregate(events, ["pcn_code", "day"], *sum_exprs)
