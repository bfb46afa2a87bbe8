"""Republish each publisher's report as new bundles arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import last_per_key
from groupmix.operators.partitions import repartition_by_keys
from groupmix.plans.bundles.inputs import (
    RELEASE_COLUMNS,
    RELEASE_ORDER,
    decode_bundles,
    get_bundle_summaries,
    with_status,
)
from groupmix.plans.bundles.reports import (
    IS_ACCEPTED,
    REPORT_ROLES,
    get_bundle_practices,
    get_rejected_bundles,
)
from groupmix.plans.members import compute_supplier_mix
from groupmix.sources.staging import run_concurrently
from groupmix.sources.store import Store, Table, Version
from groupmix.streaming.runner import start_stream

# The source bundle of each publisher's current report.
CURRENT_BUNDLES = Table(
    "current",
    "publisher_id bigint, created_at timestamp, bundle_id bigint",
    keys=("publisher_id",),
)
REPORTS = Table(
    "reports",
    "bundle_id bigint, pcn_code string, n_emis bigint, n_tpp bigint, n_other bigint, "
    "sub_icb string",
)
QUARANTINE = Table(
    "quarantine", "bundle_id bigint, reason string, detail string", keys=("bundle_id",)
)


def track_publications(
    bundles: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each publisher's report from its latest bundle that passes validation.

    Rejected bundles go to ``QUARANTINE``. Neither they nor late-arriving older bundles replace the
    current report.
    """
    return start_stream(bundles, store, _process_batch, every)


def read_current_reports(store: Store) -> DataFrame:
    """Read each publisher's current report. It is fully replaced, so removed networks drop out."""
    return skew_join(
        store.read(REPORTS), store.read(CURRENT_BUNDLES), ["bundle_id"]
    ).select(
        "publisher_id", "pcn_code", "bundle_id", "n_emis", "n_tpp", "n_other", "sub_icb"
    )


def _process_batch(bundles: DataFrame, store: Store, version: Version) -> None:
    deduplicated_df = repartition_by_keys(bundles, ["bundle_id"]).dropDuplicates(
        ["bundle_id"]
    )
    validated_df = version.write(
        "checked", with_status(decode_bundles(deduplicated_df, REPORT_ROLES))
    )

    accepted_df = (
        get_bundle_summaries(validated_df).filter(IS_ACCEPTED).select(*RELEASE_COLUMNS)
    )
    current_df = store.read(CURRENT_BUNDLES).selectExpr(
        "publisher_id", "struct(created_at, bundle_id) AS held"
    )
    newer_bundles = (
        last_per_key(accepted_df, CURRENT_BUNDLES.keys, RELEASE_ORDER)
        .join(current_df, "publisher_id", "left")
        .filter("held IS NULL OR held < struct(created_at, bundle_id)")
        .drop("held")
    )
    practices = get_bundle_practices(
        validated_df.join(newer_bundles, "bundle_id", "left_semi")
    )
    reports = compute_supplier_mix(practices, ["bundle_id"]).selectExpr(
        "bundle_id",
        "pcn_code",
        "n_emis",
        "n_tpp",
        "n_unknown + n_other AS n_other",
        "sub_icb",
    )
    run_concurrently(
        store.spark,
        lambda: version.write(REPORTS.name, reports),
        lambda: store.merge(version, CURRENT_BUNDLES, newer_bundles),
        lambda: store.merge(version, QUARANTINE, get_rejected_bundles(validated_df)),
    )
