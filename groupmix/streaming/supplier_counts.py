"""Incrementally maintain practice counts per network and supplier from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groupmix.incremental.latest_supplier import LATEST, get_records_to_upsert
from groupmix.operators.keyed import aggregate
from groupmix.plans.members import get_valid_members
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store, Table, Version
from groupmix.streaming.runner import start_stream

COUNTS = Table(
    "counts",
    "pcn_code string, supplier string, n_practices bigint",
    keys=("pcn_code", "supplier"),
)


def track_supplier_counts(
    records: DataFrame, memberships: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the store's ``COUNTS`` table from a stream of supplier records.

    When a practice changes supplier, the old supplier's count is decremented and the new one's is
    incremented. Only the affected rows are written. ``memberships`` must not change for the
    lifetime of the store.
    """
    networks = stage(
        get_valid_members(memberships).select("practice_code", "pcn_code").dropna()
    )

    def process_batch(batch: DataFrame, store: Store, version: Version) -> None:
        upserts = version.write("changes", get_records_to_upsert(batch, store))
        supplier_changes = upserts.filter("NOT supplier <=> stored_supplier").join(
            networks, "practice_code"
        )
        unpivot_expr = "stack(2, supplier, 1, stored_supplier, -1) AS (supplier, step)"
        deltas = supplier_changes.selectExpr("pcn_code", unpivot_expr).dropna()
        net_deltas = aggregate(deltas, COUNTS.keys, "sum(step) AS change")
        stored_counts = store.read(COUNTS, needed_for=deltas)
        updated_counts = net_deltas.join(
            stored_counts, list(COUNTS.keys), "left"
        ).selectExpr(*COUNTS.keys, "coalesce(n_practices, 0) + change AS n_practices")
        run_concurrently(
            store.spark,
            lambda: store.merge(version, LATEST, upserts.drop("stored_supplier")),
            lambda: store.merge(
                version, COUNTS, updated_counts, remove_if="n_practices = 0"
            ),
        )

    return start_stream(records, store, process_batch, every)
