"""Fall back to the publisher's last usable copy when an input is missing or unusable."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.ordered import with_running_aggregates
from groupmix.plans.bundles.inputs import (
    RELEASE_COLUMNS,
    RELEASE_ORDER,
    ROLES,
    decode_bundles,
    read_bundles,
    get_bundle_summaries,
    with_status,
)
from groupmix.plans.bundles.reports import build_run_summary
from groupmix.sources.staging import stage

_SOURCE_COLUMNS = [f"{role}_source" for role in ROLES]


def missing_input_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source of each bundle's inputs, falling back to the publisher's last usable copy."""
    return choose_inputs(decode_bundles(read_bundles(spark, data_dir)))


def choose_inputs(decoded: DataFrame) -> DataFrame:
    """Return the ``origin`` (``own``, ``fallback`` or ``missing``) for each bundle and role.

    A fallback passes the same validation as a bundle's own input, including required columns.
    """
    count_exprs = ", ".join(f"'{role}', {role}_count" for role in ROLES)
    unpivot_expr = f"stack({len(ROLES)}, {count_exprs}) AS (role, n_records)"
    inputs = stage(
        get_bundle_summaries(decoded).selectExpr(*RELEASE_COLUMNS, unpivot_expr)
    )
    usable_source_expr = (
        "IF(n_records IS NULL, NULL, struct(created_at, bundle_id, n_records))"
    )
    partition_keys = ["publisher_id", "role"]
    return with_running_aggregates(
        inputs, partition_keys, RELEASE_ORDER, maxima={"source": usable_source_expr}
    ).selectExpr(
        "bundle_id",
        "role",
        "IF(source IS NULL, 'missing', IF(n_records IS NULL, 'fallback', 'own')) AS origin",
        "source.bundle_id AS source_bundle_id",
        "source.n_records",
    )


def bundle_status_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's status and totals after replacing unusable inputs with fallbacks."""
    decoded = stage(decode_bundles(read_bundles(spark, data_dir)))
    validated = stage(with_status(apply_fallback_inputs(decoded)).drop("shapes_rows"))
    return build_run_summary(validated).join(
        get_bundle_summaries(validated).select("bundle_id", *_SOURCE_COLUMNS),
        "bundle_id",
    )


def apply_fallback_inputs(decoded: DataFrame) -> DataFrame:
    """Replace unusable inputs with fallbacks, recording each source bundle in ``<role>_source``.

    The result is a drop-in replacement for ``decoded`` in any report or layer. An unusable input
    with no fallback is left unchanged, including its ``<role>_problem``.
    """
    source_id_expr = "max(coalesce(source_bundle_id, bundle_id))"
    pivot_exprs = [
        f"{source_id_expr} FILTER (WHERE role = '{role}') AS {role}_source"
        for role in ROLES
    ]
    sources = stage(aggregate(choose_inputs(decoded), ["bundle_id"], *pivot_exprs))
    summaries = get_bundle_summaries(decoded)
    metadata = summaries.select(*RELEASE_COLUMNS).join(sources, "bundle_id")
    parts = summaries.selectExpr("bundle_id", "0 AS part")
    for role, join_key in zip(ROLES, _SOURCE_COLUMNS):
        metadata_columns = [
            name for name in summaries.columns if name.startswith(f"{role}_")
        ]
        metadata = skew_join(
            metadata,
            summaries.selectExpr(f"bundle_id AS {join_key}", *metadata_columns),
            [join_key],
        )
        source_parts = decoded.selectExpr(
            f"bundle_id AS {join_key}", "part", f"{role}_before", f"{role}_rows"
        )
        resolved_parts = skew_join(
            sources.select("bundle_id", join_key), source_parts, [join_key]
        ).drop(join_key)
        parts = parts.join(resolved_parts, ["bundle_id", "part"], "full")
    return skew_join(parts, metadata, ["bundle_id"])
