"""Maintain a change feed of supplier switches, correcting it when records arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groupmix.operators.joins import skew_join, bloom_prefilter
from groupmix.operators.keyed import aggregate, last_per_key
from groupmix.operators.ordered import with_lag_columns
from groupmix.sources.staging import run_concurrently
from groupmix.sources.store import Store, Table, Version
from groupmix.streaming.runner import start_stream

SWITCHES = Table(
    "switches",
    "src_order bigint, practice_code string, from_supplier string, to_supplier string, "
    "loaded_at timestamp",
    keys=("src_order",),
)

# Up to this ratio of history rows to batch rows, sorting the full history together with the batch
# is cheaper than looking up adjacent records.
SORTED_HISTORY = 8

_PRACTICE_KEY = ["practice_code"]
_RECORD_COLUMNS = ["src_order", "practice_code", "to_supplier", "loaded_at"]
_RECORD_SCHEMA = (
    "src_order bigint, practice_code string, to_supplier string, loaded_at timestamp"
)

# The latest record for each practice.
_LATEST_RECORDS = Table("last", _RECORD_SCHEMA, keys=("practice_code",))
# Every record with its predecessor, retained because a late record can fall between any two. A
# record is appended again with is_new = false whenever a late record becomes its predecessor.
HISTORY = Table(
    "history",
    f"{_RECORD_SCHEMA}, previous_order bigint, from_supplier string, is_new boolean",
)


def track_switches(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the store's ``SWITCHES`` table with the records that change a practice's supplier."""
    valid_records = records.filter(
        "practice_code IS NOT NULL AND supplier_name IS NOT NULL"
    )
    stream = valid_records.withColumnRenamed("supplier_name", "to_supplier").select(
        _RECORD_COLUMNS
    )
    return start_stream(stream, store, _process_batch, every)


def _process_batch(batch: DataFrame, store: Store, version: Version) -> None:
    history = store.read(HISTORY)
    if history.count() <= SORTED_HISTORY * batch.count():
        # Read the stored records in place rather than rewriting them with the batch.
        stored_records = history.filter("is_new").selectExpr(*_RECORD_COLUMNS, "false")
        records = version.write(
            "compared", batch.selectExpr("*", "true AS is_new")
        ).union(stored_records)
    else:
        records = version.write(
            "compared", _with_adjacent_records(batch, store, version)
        )
    lagged = with_lag_columns(
        records,
        _PRACTICE_KEY,
        ["src_order"],
        copies_by=["is_new", "loaded_at DESC"],
        previous_order="src_order",
        from_supplier="to_supplier",
        follows_new="is_new",
    )
    # A stored record only needs correcting if its immediate predecessor is new.
    history_updates = version.write(
        HISTORY.name, lagged.filter("is_new OR follows_new")
    )
    changes = history_updates.filter("from_supplier != to_supplier OR NOT is_new")
    switch_updates = changes.select(*_RECORD_COLUMNS, "from_supplier")
    # If any stored record is later than all of a practice's new ones, history_updates includes one
    # such record, so a late arrival is never mistaken for the latest.
    latest = last_per_key(
        history_updates, _PRACTICE_KEY, ["src_order"], steady=["to_supplier"]
    )
    run_concurrently(
        store.spark,
        lambda: store.merge(
            version, SWITCHES, switch_updates, remove_if="from_supplier = to_supplier"
        ),
        lambda: store.merge(
            version, _LATEST_RECORDS, latest.filter("is_new").select(_RECORD_COLUMNS)
        ),
    )


def _with_adjacent_records(
    batch: DataFrame, store: Store, version: Version
) -> DataFrame:
    """Return the batch's new records, flagged ``is_new``, plus potentially adjacent stored records."""
    stored_latest = store.read(_LATEST_RECORDS, needed_for=batch)
    latest_lookup = stored_latest.select(
        *_PRACTICE_KEY, F.struct(_RECORD_COLUMNS).alias("last")
    )
    incoming = version.write(
        "arrived", skew_join(batch, latest_lookup, _PRACTICE_KEY, "left")
    )
    in_order = incoming.filter("last IS NULL OR last.src_order < src_order")
    new = in_order.select(_RECORD_COLUMNS)
    adjacent = in_order.filter("last IS NOT NULL").select("last.*")
    if (late := _find_late_records(incoming, store, version)) is not None:
        new = new.union(late)
        adjacent = adjacent.union(_find_adjacent_records(late, store))

    combined = new.selectExpr("*", "true AS is_new").union(
        adjacent.selectExpr("*", "false")
    )
    return aggregate(
        combined,
        _RECORD_COLUMNS[:3],
        "max(loaded_at) AS loaded_at",
        "bool_or(is_new) AS is_new",
    )


def _find_late_records(
    incoming: DataFrame, store: Store, version: Version
) -> DataFrame | None:
    """Return records older than their practice's latest that are not already stored, or None."""
    out_of_order = incoming.filter("src_order < last.src_order").select(_RECORD_COLUMNS)
    min_order, max_order = out_of_order.selectExpr(
        "min(src_order)", "max(src_order)"
    ).first()
    if min_order is None:
        return None
    # src_order mostly increases over time, so this range filter lets the scan skip most of the history.
    seen = store.read(HISTORY).filter(F.col("src_order").between(min_order, max_order))
    unseen = out_of_order.join(
        bloom_prefilter(seen, out_of_order, ["src_order"]), "src_order", "left_anti"
    )
    return version.write("late", unseen.select(_RECORD_COLUMNS))


def _find_adjacent_records(late: DataFrame, store: Store) -> DataFrame:
    """Return the stored predecessors and successors of late records.

    Each successor row also holds its predecessor, so history older than the late records is not read.
    """
    late_ranges = aggregate(
        late, _PRACTICE_KEY, "min(src_order) AS earliest", "max(src_order) AS latest"
    )
    (min_order,) = late.selectExpr("min(src_order)").first()
    recent = bloom_prefilter(
        store.read(HISTORY).filter(F.col("src_order") > min_order), late, _PRACTICE_KEY
    )
    candidates = skew_join(recent, late_ranges, _PRACTICE_KEY).filter(
        "src_order > earliest"
    )
    successors = last_per_key(candidates, ["src_order"], ["struct(previous_order)"])
    successors = successors.filter("previous_order IS NULL OR previous_order < latest")
    predecessors = successors.selectExpr(
        "previous_order", *_PRACTICE_KEY, "from_supplier", "NULL"
    )
    return (
        successors.select(_RECORD_COLUMNS)
        .union(predecessors)
        .filter("src_order IS NOT NULL")
    )
