"""Register of each publisher's practices, merged incrementally from weekly sheet snapshots."""

from pyspark.sql import DataFrame

from groupmix.incremental.staged_bundles import get_unprocessed_bundles
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_lag_columns
from groupmix.plans.bundles.inputs import (
    RELEASE_COLUMNS,
    RELEASE_ORDER,
    explode_input_rows,
    get_bundle_summaries,
)
from groupmix.plans.bundles.reports import validate_bundles
from groupmix.plans.members import filter_current_memberships
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store, Table

_PRACTICE_KEYS = ("publisher_id", "practice_code")
_SNAPSHOT_ORDER = "struct(created_at, bundle_id)"

REGISTER = Table(
    "register",
    "publisher_id bigint, practice_code string, pcn_code string, sub_icb string, "
    "first_bundle_id bigint, last_bundle_id bigint, is_active boolean, n_moves bigint",
    keys=_PRACTICE_KEYS,
)
# One row per processed bundle. The status is "ok" if it was applied, otherwise the skip reason.
LEDGER = Table(
    "ledger",
    "publisher_id bigint, created_at timestamp, bundle_id bigint, status string",
)
# Rows of the applied snapshots, replayed only when an older snapshot arrives late.
LISTINGS = Table(
    "listings",
    "publisher_id bigint, created_at timestamp, bundle_id bigint, practice_code string, "
    "pcn_code string, sub_icb string",
)


def merge_snapshots(bundles: DataFrame, store: Store) -> None:
    """Merge valid snapshots from unprocessed bundles into the store's ``REGISTER`` table.

    Practices are upserted, marked inactive when missing from a snapshot and reactivated when they
    reappear. The result is equivalent to applying each publisher's snapshots in creation order.
    """
    ledger = store.read(LEDGER)
    validated_df = validate_bundles(get_unprocessed_bundles(bundles, ledger), ["sheet"])
    valid_df = validated_df.filter("status = 'ok'")
    memberships = filter_current_memberships(
        explode_input_rows(valid_df, "sheet", RELEASE_COLUMNS)
    ).filter("practice_code IS NOT NULL")
    listings = memberships.drop("row_no", "end_date")

    publishers = stage(_get_affected_publishers(get_bundle_summaries(valid_df), ledger))
    practices = _aggregate_history(
        stage(_build_listing_history(listings, publishers, store))
    )
    register = skew_join(practices, publishers, ["publisher_id"]).selectExpr(
        *practices.columns, "last_bundle_id = final_bundle_id AS is_active"
    )
    ledger_entries = get_bundle_summaries(validated_df).select(
        *RELEASE_COLUMNS, "status"
    )
    with store.new_version() as version:
        run_concurrently(
            store.spark,
            lambda: store.merge(version, REGISTER, register),
            lambda: version.write_all(listings=listings, ledger=ledger_entries),
        )


def skipped_bundles(store: Store) -> DataFrame:
    """Return the bundles skipped for having no valid snapshot, with the ``reason``."""
    return (
        store.read(LEDGER)
        .filter("status != 'ok'")
        .withColumnRenamed("status", "reason")
    )


def _get_affected_publishers(valid_df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return publishers with new snapshots, with the latest bundle id and an out-of-order flag."""
    new_df = valid_df.selectExpr(*RELEASE_COLUMNS, "true AS is_new")
    applied_df = ledger.filter("status = 'ok'").selectExpr(
        *RELEASE_COLUMNS, "false AS is_new"
    )
    earliest_new = f"min({_SNAPSHOT_ORDER}) FILTER (WHERE is_new)"
    latest_applied = f"max({_SNAPSHOT_ORDER}) FILTER (WHERE NOT is_new)"
    return aggregate(
        new_df.unionByName(applied_df),
        ["publisher_id"],
        f"max({_SNAPSHOT_ORDER}).bundle_id AS final_bundle_id",
        f"({earliest_new} < {latest_applied}) IS TRUE AS out_of_order",
        "bool_or(is_new) AS is_affected",
    ).filter("is_affected")


def _build_listing_history(
    listings: DataFrame, publishers: DataFrame, store: Store
) -> DataFrame:
    """Union the new listings with the prior state of the affected publishers.

    In-order publishers use their register rows as a summary of all earlier snapshots. Publishers
    with a late snapshot replay their stored listings instead.
    """
    in_order_df = publishers.filter("NOT out_of_order")
    late_df = publishers.filter("out_of_order")
    if not late_df.isEmpty():
        stored_listings = skew_join(
            store.read(LISTINGS), late_df, ["publisher_id"], "left_semi"
        )
        listings = listings.unionByName(stored_listings)
    # Register rows get a null created_at, so they sort first.
    register_df = skew_join(
        store.read(REGISTER), in_order_df, ["publisher_id"], "left_semi"
    )
    return listings.selectExpr(
        "*", "bundle_id AS first_bundle_id", "0L AS n_moves"
    ).unionByName(
        register_df.withColumnRenamed("last_bundle_id", "bundle_id").drop("is_active"),
        allowMissingColumns=True,
    )


def _aggregate_history(history: DataFrame) -> DataFrame:
    lagged_df = with_lag_columns(
        history,
        _PRACTICE_KEYS,
        RELEASE_ORDER,
        pcn_before="pcn_code",
        before="bundle_id",
    )
    return aggregate(
        lagged_df,
        _PRACTICE_KEYS,
        f"max_by(pcn_code, {_SNAPSHOT_ORDER}) AS pcn_code",
        f"max_by(sub_icb, {_SNAPSHOT_ORDER}) AS sub_icb",
        f"min_by(first_bundle_id, {_SNAPSHOT_ORDER}) AS first_bundle_id",
        f"max_by(bundle_id, {_SNAPSHOT_ORDER}) AS last_bundle_id",
        "sum(n_moves) + count(before) FILTER (WHERE NOT pcn_code <=> pcn_before) AS n_moves",
    )
