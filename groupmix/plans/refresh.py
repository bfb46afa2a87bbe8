"""Weekly pipeline that builds each publisher's report and map from fetched pages and files.

A run has three stages. Each is committed separately, so an interrupted run resumes after the last
completed stage::

    output/runs/<run_id>/acquired/   the bundles, and the publishers that could not be fetched
    output/runs/<run_id>/checked/    the decoded and validated bundles
    output/published/                reports, images, layers, the run log, and their index

Publishers that fail are logged and keep their previously published outputs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.functions.sql import quote_literal
from groupmix.operators.keyed import aggregate
from groupmix.plans.acquisition.links import LinkRules
from groupmix.plans.acquisition.packing import pack_bundles, read_packed_bundles
from groupmix.plans.bundles.images import IS_VISIBLE, render_maps
from groupmix.plans.bundles.inputs import (
    decode_bundles,
    get_bundle_summaries,
    with_status,
)
from groupmix.plans.bundles.reports import (
    build_bundle_layers,
    get_bundle_practices,
    compute_headline_totals,
    get_rejected_bundles,
    write_reports,
)
from groupmix.plans.members import compute_supplier_mix
from groupmix.plans.reports.crosstab import build_crosstab
from groupmix.sources.canvas import png_header
from groupmix.sources.files import read_files, write_files
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store, Table, Version
from groupmix.sources.tables import read_tables

WEEKLY_PIXELS = 1500

RUN_LOG = Table(
    "run_log",
    "run_id string, publisher_id bigint, status string, reason string, detail string, "
    "n_pcns bigint, emis_total bigint, tpp_total bigint",
)
# Paths to each publisher's latest report, layer and image.
OUTPUTS = Table(
    "outputs",
    "publisher_id bigint, run_id string, report_file string, layer_table string, image_file string",
    keys=("publisher_id",),
)


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    pixels: int = WEEKLY_PIXELS,
) -> DataFrame:
    """Run the full weekly job for every publisher, resuming the run if it was interrupted."""
    tables = read_tables(spark, data_dir, "publishers", "crawl_pages", "downloads")
    run_log = run_refresh(*tables, output_dir, run_id, pixels)
    return run_log.select("publisher_id", "status", "n_pcns", "emis_total", "tpp_total")


def weekly_map_pictures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pixels: int = WEEKLY_PIXELS,
) -> DataFrame:
    """Run the weekly job and return each publisher's map image in the ``png`` column."""
    root = Store(spark, output_dir).folder
    key = "publisher_id"
    tables = read_tables(spark, data_dir, "publishers", "crawl_pages", "downloads")
    run_log = run_refresh(*tables, root, pixels=pixels)
    outputs = run_log.join(read_published_outputs(spark, root), [key, "run_id"])
    images = spark.createDataFrame([], f"{key} bigint, n_drawn bigint, png binary")
    for version in _get_output_versions(outputs, Store(spark, f"{root}/published")):
        drawn_counts = aggregate(
            version.read("layer").filter(IS_VISIBLE), [key], "count(*) AS n_drawn"
        )
        images = images.unionByName(
            _read_images(version).join(drawn_counts, key, "left").fillna(0)
        )
    return outputs.select(key, "emis_total", "tpp_total").join(images, key)


def run_refresh(
    publishers: DataFrame,
    pages: DataFrame,
    downloads: DataFrame,
    output_dir: str | None = None,
    run_id: str | None = None,
    pixels: int = WEEKLY_PIXELS,
    rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Acquire, validate and publish the bundles, and return the run log with one row per publisher.

    Calling again with the same ``run_id`` resumes that run. By default the ID is derived from the
    inputs, so unchanged inputs resume and newly fetched ones start a new run. Each map is rendered
    ``pixels`` wide and written next to its report. Later calls regenerate any image that is missing
    or has a different size.
    """
    spark = publishers.sparkSession
    root = Store(spark, output_dir).folder
    run_id = run_id or _fingerprint_inputs(publishers, pages, downloads, rules)
    published_store = Store(spark, f"{root}/published")
    is_current_run = F.col("run_id") == run_id

    def acquire_bundles(version: Version) -> None:
        pack_bundles(publishers, pages, downloads, version, rules)

    def validate_bundles(version: Version) -> None:
        version.write(
            "bundles", with_status(decode_bundles(read_packed_bundles(acquired)))
        )

    needs_image_check = F.lit(True)
    if published_store.read(RUN_LOG).filter(is_current_run).isEmpty():
        acquired = _run_step_once(
            Store(spark, f"{root}/runs/{run_id}/acquired"), acquire_bundles
        )
        checked = _run_step_once(
            Store(spark, f"{root}/runs/{run_id}/checked"), validate_bundles
        )
        _publish(
            checked.read("bundles"),
            acquired.read("failures"),
            published_store,
            run_id,
            pixels,
        )
        needs_image_check = ~is_current_run
    _regenerate_stale_images(
        published_store.read(OUTPUTS).filter(needs_image_check), published_store, pixels
    )
    return published_store.read(RUN_LOG).filter(is_current_run)


def read_published_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest published run ID and output paths for each publisher."""
    return Store(spark, f"{output_dir}/published").read(OUTPUTS)


def _run_step_once(store: Store, step: Callable[[Version], None]) -> Version:
    if committed_version := store.current():
        return committed_version
    with store.new_version() as version:
        step(version)
    return version


def _publish(
    checked_bundles: DataFrame,
    fetch_failures: DataFrame,
    store: Store,
    run_id: str,
    pixels: int,
) -> None:
    key = "publisher_id"
    valid_bundles = checked_bundles.filter("status = 'ok'")
    practices = stage(get_bundle_practices(valid_bundles, key).drop("practice_code"))
    supplier_mix = compute_supplier_mix(practices, [key])
    run_id_expr = f"{quote_literal(run_id)} AS run_id"
    totals = compute_headline_totals(valid_bundles, supplier_mix, key)
    run_log = totals.selectExpr(run_id_expr, "'published' AS status", "*")
    for status, failures in (
        ("rejected", get_rejected_bundles(checked_bundles, key)),
        ("not_fetched", fetch_failures),
    ):
        log_entries = failures.selectExpr(run_id_expr, f"'{status}' AS status", "*")
        run_log = run_log.unionByName(log_entries, allowMissingColumns=True)

    def write_maps(version: Version) -> None:
        _write_map_images(
            version.write(
                "layer", build_bundle_layers(valid_bundles, supplier_mix, key)
            ),
            totals,
            version,
            pixels,
        )

    with store.new_version() as version:
        reports_dir = version.path("reports")
        outputs = get_bundle_summaries(valid_bundles).selectExpr(
            key,
            run_id_expr,
            f"{quote_literal(reports_dir)} || '/' || {key} || '.csv' AS report_file",
            f"{quote_literal(version.path('layer'))} AS layer_table",
            f"{quote_literal(reports_dir)} || '/' || {key} || '.png' AS image_file",
        )
        run_concurrently(
            store.spark,
            lambda: write_reports(
                get_bundle_summaries(valid_bundles),
                *build_crosstab(practices, [key]),
                reports_dir,
                key,
            ),
            lambda: write_maps(version),
            lambda: version.write(RUN_LOG.name, run_log),
            lambda: store.merge(version, OUTPUTS, outputs),
        )


def _write_map_images(
    layer: DataFrame, totals: DataFrame, version: Version, pixels: int
) -> None:
    render_inputs = [
        df.withColumnRenamed("publisher_id", "bundle_id") for df in (layer, totals)
    ]
    write_files(render_maps(*render_inputs, pixels), version.path("reports"))


def _regenerate_stale_images(outputs: DataFrame, store: Store, pixels: int) -> None:
    """Re-render missing or wrongly sized images in ``outputs`` from the stored layers."""
    key = "publisher_id"
    for version in _get_output_versions(outputs, store):
        version_outputs = outputs.filter(F.col("layer_table") == version.path("layer"))
        valid_images = _read_images(version).filter(
            F.startswith("png", F.lit(png_header(pixels)))
        )
        totals = stage(
            version_outputs.join(valid_images, key, "left_anti").join(
                store.read(RUN_LOG), [key, "run_id"]
            )
        )
        if not totals.isEmpty():
            _write_map_images(
                version.read("layer").join(totals, key, "left_semi"),
                totals,
                version,
                pixels,
            )


def _get_output_versions(outputs: DataFrame, store: Store) -> list[Version]:
    """Return the store versions referenced by ``outputs``. There are at most a few per week."""
    layer_paths = {
        row.layer_table for row in outputs.select("layer_table").distinct().collect()
    }
    return [
        version for version in store.versions() if version.path("layer") in layer_paths
    ]


def _read_images(version: Version) -> DataFrame:
    return read_files(version.spark, version.path("reports"), "*.png").selectExpr(
        "bigint(substring_index(file_name, '.', 1)) AS publisher_id", "content AS png"
    )


def _fingerprint_inputs(
    publishers: DataFrame, pages: DataFrame, downloads: DataFrame, rules: LinkRules
) -> str:
    """Hash the inputs into a run ID. The logs are append-only, so hashing metadata is enough."""
    row_hashes = (
        publishers.selectExpr("xxhash64(to_json(struct(*))) AS digest")
        .union(pages.selectExpr("xxhash64('page', page_id, url, fetched_at, status)"))
        .union(
            downloads.selectExpr(
                "xxhash64('file', download_id, url, fetched_at, status)"
            )
        )
    )
    fingerprint_expr = (
        f"lower(hex(xxhash64(count(*), bit_xor(digest), {quote_literal(repr(rules))})))"
    )
    return row_hashes.selectExpr(fingerprint_expr).first()[0]
