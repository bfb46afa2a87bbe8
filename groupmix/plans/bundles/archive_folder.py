"""Generate reports and maps directly from a folder of ZIP bundles."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.plans.bundles.images import render_maps
from groupmix.plans.bundles.reports import (
    build_bundle_layers,
    get_bundle_practices,
    validate_bundles,
    compute_headline_totals,
    get_rejected_bundles,
    write_reports,
)
from groupmix.plans.members import compute_supplier_mix
from groupmix.plans.reports.crosstab import build_crosstab
from groupmix.sources.files import read_files, write_files
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store


def process_archive_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pixels: int = 1500,
) -> DataFrame:
    """Generate a CSV report and a PNG map for every ZIP of source files in a folder.

    For ``<name>.zip`` it writes ``reports/<name>.csv`` and ``images/<name>.png``, alongside the
    tables ``layer``, ``problems`` and ``totals``. Returns the totals.
    """
    bundle_id_expr = "left(file_name, length(file_name) - length('.zip')) AS bundle_id"
    validated = validate_bundles(
        read_files(spark, data_dir, "*.zip").selectExpr(bundle_id_expr, "content")
    )
    practices = stage(get_bundle_practices(validated))
    supplier_mix = compute_supplier_mix(practices, ["bundle_id"])
    with Store(spark, output_dir).new_version() as version:
        layer, totals, _ = version.write_all(
            layer=build_bundle_layers(validated, supplier_mix),
            totals=compute_headline_totals(validated, supplier_mix),
            problems=get_rejected_bundles(validated),
        ).values()
        columns, rows = build_crosstab(practices, ["bundle_id"])
        run_concurrently(
            spark,
            lambda: write_reports(totals, columns, rows, version.path("reports")),
            lambda: write_files(
                render_maps(layer, totals, pixels), version.path("images")
            ),
        )
    return totals
