"""Build the report, map layer and status for each bundle.

These jobs apply the same rules as the table-based jobs, treating each bundle as its own dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.plans.bundles.inputs import (
    ROLES,
    decode_bundles,
    explode_input_features,
    explode_input_rows,
    read_bundles,
    get_bundle_summaries,
    with_status,
)
from groupmix.plans.maps.layer import BOUNDS_COLUMNS, SHARE_COLUMNS, build_map_layer
from groupmix.plans.members import member_suppliers, compute_supplier_mix
from groupmix.plans.reports.crosstab import build_crosstab, to_csv_records
from groupmix.sources.files import write_files
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store

# Reports do not need shapes, so a bundle is accepted without them.
REPORT_ROLES = ("sheet", "csv")
IS_ACCEPTED = "status IN ('ok', 'no_shapes')"


def validate_bundles(bundles: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Decode and validate bundles, staging the result so that each is unpacked only once."""
    return stage(with_status(decode_bundles(bundles, roles)))


def get_bundle_practices(
    validated_bundles: DataFrame, key: str = "bundle_id"
) -> DataFrame:
    """Join accepted bundles' current sheet rows to the supplier on each practice's last CSV row."""
    accepted = validated_bundles.filter(IS_ACCEPTED)
    memberships, supplier_records = (
        explode_input_rows(accepted, role, [key]).withColumnRenamed(
            "row_no", "src_order"
        )
        for role in REPORT_ROLES
    )
    # Most practices appear once per file, so there is no long history to pre-aggregate.
    return member_suppliers(memberships, supplier_records, [key], steady=())


def get_rejected_bundles(
    validated_bundles: DataFrame, key: str = "bundle_id"
) -> DataFrame:
    """Return bundles that fail validation, with the ``reason`` and the input's error detail."""
    validated_roles = [
        role for role in ROLES if f"{role}_problem" in validated_bundles.columns
    ]
    when_clauses = " ".join(
        f"WHEN 'no_{role}' THEN {role}_problem" for role in validated_roles
    )
    failed = get_bundle_summaries(validated_bundles).filter("status != 'ok'")
    return failed.selectExpr(
        key, "status AS reason", f"CASE status {when_clauses} END AS detail"
    )


def compute_headline_totals(
    validated_bundles: DataFrame, supplier_mix: DataFrame, key: str = "bundle_id"
) -> DataFrame:
    """Compute ``n_pcns``, ``emis_total`` and ``tpp_total`` per accepted bundle, mapped or not."""
    totals = aggregate(
        supplier_mix,
        [key],
        "count(*) AS n_pcns",
        "sum(n_emis) AS emis_total",
        "sum(n_tpp) AS tpp_total",
    )
    return (
        get_bundle_summaries(validated_bundles)
        .filter(IS_ACCEPTED)
        .select(key)
        .join(totals, key, "left")
        .fillna(0)
    )


def write_reports(
    accepted: DataFrame,
    columns: DataFrame,
    rows: DataFrame,
    reports_dir: str,
    key: str = "bundle_id",
) -> None:
    """Write each accepted bundle's crosstab to ``<key>.csv``, header-only if it has no rows."""
    records = to_csv_records(
        accepted.select(key).join(columns, key, "left"), rows, [key]
    )
    sorted_records = repartition_by_keys(records, [key]).sortWithinPartitions(
        key, "pcn_code"
    )
    lines = sorted_records.selectExpr(
        f"{key} || '.csv' AS file_name", r"record || '\n' AS content"
    )
    write_files(lines, reports_dir)


def bundle_supplier_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each bundle's report: practice counts by network and supplier, with parent areas."""
    return publish_bundle_reports(read_bundles(spark, data_dir), output_dir)


def publish_bundle_reports(
    bundles: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``reports/<bundle_id>.csv`` and ``rejected``, and return the unpivoted counts."""
    validated_bundles = validate_bundles(
        bundles.select("bundle_id", "content"), REPORT_ROLES
    )
    columns, rows = build_crosstab(
        get_bundle_practices(validated_bundles), ["bundle_id"]
    )
    accepted = get_bundle_summaries(validated_bundles).filter(IS_ACCEPTED)
    with Store(bundles.sparkSession, output_dir).new_version() as version:
        run_concurrently(
            version.spark,
            lambda: write_reports(accepted, columns, rows, version.path("reports")),
            lambda: version.write("rejected", get_rejected_bundles(validated_bundles)),
        )
    unpivot_expr = "inline(arrays_zip(suppliers, counts)) AS (supplier, n_practices)"
    return rows.selectExpr("bundle_id", "pcn_code", unpivot_expr, "sub_icb")


def bundle_map_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each bundle's map layer: projected shapes, counts and colours."""
    layer = publish_bundle_layers(read_bundles(spark, data_dir), output_dir)
    return layer.select(
        "bundle_id", "feature_no", "pcn_code", *SHARE_COLUMNS, *BOUNDS_COLUMNS
    )


def publish_bundle_layers(
    bundles: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``layer``, ``totals`` and ``without_layer`` tables, and return ``layer``."""
    validated_bundles = validate_bundles(bundles.select("bundle_id", "content"))
    supplier_mix = stage(
        compute_supplier_mix(get_bundle_practices(validated_bundles), ["bundle_id"])
    )
    with Store(bundles.sparkSession, output_dir).new_version() as version:
        tables = version.write_all(
            layer=build_bundle_layers(validated_bundles, supplier_mix),
            totals=compute_headline_totals(validated_bundles, supplier_mix),
        )
        ids_with_layer = tables["layer"].select("bundle_id").distinct()
        unmatched = (
            get_bundle_summaries(validated_bundles)
            .filter("status = 'ok'")
            .join(ids_with_layer, "bundle_id", "left_anti")
        )
        unmatched_reasons = unmatched.selectExpr(
            "bundle_id", "'no_matching_feature'", "NULL"
        )
        version.write(
            "without_layer",
            get_rejected_bundles(validated_bundles).union(unmatched_reasons),
        )
    return tables["layer"]


def build_bundle_layers(
    validated_bundles: DataFrame, supplier_mix: DataFrame, key: str = "bundle_id"
) -> DataFrame:
    """Build map layers for the bundles that pass every validation check."""
    features = explode_input_features(validated_bundles.filter("status = 'ok'"), [key])
    return build_map_layer(supplier_mix, features, "feature_no", [key])


def bundle_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bundle and return its failure reason or its headline totals."""
    validated_bundles = with_status(decode_bundles(read_bundles(spark, data_dir)))
    return build_run_summary(stage(validated_bundles.drop("shapes_rows")))


def build_run_summary(validated_bundles: DataFrame) -> DataFrame:
    """Return one summary row per bundle. The metrics are null unless the bundle is accepted."""
    totals = compute_headline_totals(
        validated_bundles,
        compute_supplier_mix(get_bundle_practices(validated_bundles), ["bundle_id"]),
    )
    n_current_expr = f"IF({IS_ACCEPTED}, sheet_n_current, NULL) AS n_current"
    statuses = get_bundle_summaries(validated_bundles).selectExpr(
        "bundle_id", "publisher_id", "status", n_current_expr
    )
    return statuses.join(totals, "bundle_id", "left")
