"""Streaming daily counts of supplier records per area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groupmix.functions.dates import to_utc_date
from groupmix.operators.keyed import aggregate
from groupmix.sources.store import Store, Table, Version
from groupmix.streaming.runner import start_stream

ARRIVALS = Table(
    "arrivals",
    "load_date date, sub_icb string, n_records bigint, n_late bigint, n_incomplete bigint",
    keys=("load_date", "sub_icb"),
)
SEEN_RECORDS = Table(
    "seen",
    "src_order bigint, load_date date, sub_icb string, late boolean, incomplete boolean",
)

_METRIC_CONDITIONS = {
    "n_records": "true",
    "n_late": "late",
    "n_incomplete": "incomplete",
}


def track_arrivals(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated record counts per UTC day and area in the store's ``ARRIVALS`` table.

    A record is late if its extract date is before the month in which it was loaded, and incomplete
    if its practice, supplier or extract date is null.
    """
    flagged_df = records.withColumn("load_date", to_utc_date("loaded_at")).selectExpr(
        "src_order",
        *ARRIVALS.keys,
        "extract_date < trunc(load_date, 'month') AS late",
        "practice_code IS NULL OR supplier_name IS NULL OR extract_date IS NULL AS incomplete",
    )
    return start_stream(flagged_df, store, _process_batch, every)


def _process_batch(batch: DataFrame, store: Store, version: Version) -> None:
    # Log offsets mostly increase, so this range filter lets the scan skip most seen records.
    min_offset, max_offset = batch.selectExpr(
        "min(src_order)", "max(src_order)"
    ).first()
    seen_df = store.read(SEEN_RECORDS).filter(
        F.col("src_order").between(min_offset, max_offset)
    )
    new_df = version.write(
        SEEN_RECORDS.name, batch.distinct().join(seen_df, "src_order", "left_anti")
    )

    increments = new_df.selectExpr(
        *ARRIVALS.keys,
        *[
            f"bigint({condition} IS TRUE) AS {metric}"
            for metric, condition in _METRIC_CONDITIONS.items()
        ],
        "true AS touched",
    )
    totals = aggregate(
        increments.unionByName(store.read(ARRIVALS), allowMissingColumns=True),
        ARRIVALS.keys,
        *[f"sum({metric}) AS {metric}" for metric in _METRIC_CONDITIONS],
        "bool_or(touched) AS touched",
    )
    store.merge(version, ARRIVALS, totals.filter("touched").drop("touched"))
