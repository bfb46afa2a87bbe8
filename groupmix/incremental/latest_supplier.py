"""Incrementally maintained table of the latest supplier for each practice."""

from pyspark.sql import DataFrame

from groupmix.plans.members import get_latest_records
from groupmix.sources.staging import run_concurrently
from groupmix.sources.store import Store, Table
from groupmix.sources.tables import STREAM_SCHEMAS

LATEST = Table(
    "latest",
    "practice_code string, src_order bigint, supplier string, extract_date date, "
    "loaded_at timestamp",
    keys=("practice_code",),
)
# Records with a null practice_code.
QUARANTINE = Table(
    "quarantine", STREAM_SCHEMAS["supplier_records"], keys=("src_order",)
)


def merge_records(records: DataFrame, store: Store) -> None:
    """Upsert a batch of supplier records into the store's ``LATEST`` and ``QUARANTINE`` tables.

    A stored row is replaced only by one with a higher ``src_order``, so the merge is idempotent and
    batches may arrive in any order.
    """
    upserts_df = get_records_to_upsert(records, store).drop("stored_supplier")
    quarantine_df = records.filter("practice_code IS NULL").distinct()
    with store.new_version() as version:
        run_concurrently(
            store.spark,
            lambda: store.merge(version, LATEST, upserts_df),
            lambda: store.merge(version, QUARANTINE, quarantine_df),
        )


def get_records_to_upsert(records: DataFrame, store: Store) -> DataFrame:
    """Return the rows to upsert into ``LATEST``, with the existing ``stored_supplier`` if any."""
    incoming_df = get_latest_records(records).select(
        "practice_code", "src_order", "supplier", "extract_date", "loaded_at"
    )
    stored_df = store.read(LATEST, needed_for=records).selectExpr(
        "practice_code", "src_order AS stored_order", "supplier AS stored_supplier"
    )
    joined_df = incoming_df.join(stored_df, "practice_code", "left")
    return joined_df.filter("stored_order IS NULL OR stored_order < src_order").drop(
        "stored_order"
    )
