"""Sessionise failed fetches into outages per source host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.plans.acquisition.fetches import (
    IS_FORBIDDEN,
    IS_SUCCESSFUL,
    union_fetch_attempts,
)
from groupmix.sources.store import Store, Table, Version
from groupmix.streaming.runner import start_stream

# Both timestamps are part of the key, so that filters on either are pushed down to the file scan.
OUTAGES = Table(
    "outages",
    "host string, started_at timestamp, ended_at timestamp, n_failures bigint, n_refused bigint",
    keys=("host", "started_at", "ended_at"),
)

# Maximum gap (inclusive) between consecutive failures in the same outage.
GAP_MINUTES = 10

_GAP_MICROS = GAP_MINUTES * 60_000_000


def track_outages(
    pages: DataFrame, downloads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the store's ``OUTAGES`` table from the page and download fetch log streams.

    Successful fetches do not end an outage, and a late failure merges any outages that it bridges.
    """
    failures = union_fetch_attempts(pages, downloads).filter(
        f"({IS_SUCCESSFUL}) IS NOT TRUE"
    )
    return start_stream(failures.drop("url"), store, _process_batch, every)


def _process_batch(failures: DataFrame, store: Store, version: Version) -> None:
    # Failures in the same gap-sized time bucket always belong to one outage. Pre-aggregating by
    # bucket bounds a host's rows in the windows below by elapsed time, however often it fails.
    buckets = aggregate(
        failures.selectExpr(
            "*", f"floor(unix_micros(fetched_at) / {_GAP_MICROS}) AS slot"
        ),
        ["host", "slot"],
        "min(fetched_at) AS started_at",
        "max(fetched_at) AS ended_at",
        "count(*) AS n_failures",
        f"count_if({IS_FORBIDDEN}) AS n_refused",
    ).selectExpr("* EXCEPT (slot)", "true AS is_new")
    buckets = version.write("slots", buckets)
    stored_df = find_adjacent_outages(buckets, store).selectExpr("*", "false AS is_new")

    host_window = "PARTITION BY host ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({host_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = (
        f"unix_micros(started_at) - unix_micros({prev_max_end}) <= {_GAP_MICROS}"
    )
    intervals = (
        buckets.unionByName(stored_df)
        .selectExpr("*", f"IF({is_within_gap}, NULL, started_at) AS opens")
        .selectExpr("*", f"max(opens) OVER ({host_window}) AS outage_start")
    )
    outages = aggregate(
        intervals,
        ["host", "outage_start"],
        """struct(min(started_at) AS started_at, max(ended_at) AS ended_at,
            sum(n_failures) AS n_failures, sum(n_refused) AS n_refused) AS outage""",
        """collect_list(struct(started_at, ended_at, 0L AS n_failures, 0L AS n_refused))
            FILTER (WHERE NOT is_new) AS absorbed""",
        "bool_or(is_new) AS changed",
    )
    # Extending a stored outage changes its key, so emit a tombstone (zero failures) for the old key.
    key_changed = (
        "old.started_at != outage.started_at OR old.ended_at != outage.ended_at"
    )
    changes_expr = (
        f"inline(array_append(filter(absorbed, old -> {key_changed}), outage))"
    )
    changes = outages.filter("changed").selectExpr("host", changes_expr)
    store.merge(version, OUTAGES, changes, remove_if="n_failures = 0")


def find_adjacent_outages(intervals: DataFrame, store: Store) -> DataFrame:
    """Return stored outages within ``GAP_MINUTES`` of their host's time range in ``intervals``."""
    bound_exprs = (
        f"unix_micros(min(started_at)) - {_GAP_MICROS} AS earliest",
        f"unix_micros(max(ended_at)) + {_GAP_MICROS} AS latest",
    )
    earliest, latest = (
        F.timestamp_micros(F.lit(t)) for t in intervals.selectExpr(*bound_exprs).first()
    )
    overlaps_range = (F.col("ended_at") >= earliest) & (F.col("started_at") <= latest)
    stored_df = store.read(OUTAGES).filter(overlaps_range)
    # Null is a valid host, so wrap it in a struct to get a null-safe join key.
    keyed_outages, keyed_intervals = (
        df.withColumn("key", F.struct("host")) for df in (stored_df, intervals)
    )
    adjacent_df = skew_join(
        keyed_outages, aggregate(keyed_intervals, ["key"], *bound_exprs), ["key"]
    ).filter("unix_micros(ended_at) >= earliest AND unix_micros(started_at) <= latest")
    return adjacent_df.select(*stored_df.columns)
