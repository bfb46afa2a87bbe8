"""Transformations over the page crawl and file download logs."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.dates import utc_week_start
from groupmix.functions.urls import resolve_download_name, extract_host
from groupmix.operators.joins import skew_join, bloom_prefilter_if_large
from groupmix.operators.keyed import aggregate, last_per_key
from groupmix.operators.ordered import with_lag_columns, with_running_aggregates
from groupmix.operators.partitions import repartition_by_keys
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_table, read_tables

IS_SUCCESSFUL = "status < 400"
IS_FORBIDDEN = "status = 403"


def get_current_pages(
    pages: DataFrame, requested_urls: DataFrame | None = None
) -> DataFrame:
    """Return the latest fetch attempt for each URL, if it succeeded and has content.

    There is no fallback to older attempts. If ``requested_urls`` is given, only its ``url`` values
    are considered. Attempts are selected using only the URL and ID columns, so page content is
    never sorted or compared.
    """
    attempts = pages.selectExpr(
        "url", "page_id", f"{requested_urls is None} AS is_wanted"
    )
    if requested_urls is not None:
        attempts = attempts.union(requested_urls.selectExpr("url", "NULL", "true"))
    latest = aggregate(
        attempts, ["url"], "max(page_id) AS page_id", "bool_or(is_wanted) AS is_wanted"
    )
    valid_pages = pages.filter(f"{IS_SUCCESSFUL} AND html IS NOT NULL")
    return join_pages_by_id(valid_pages, latest.filter("is_wanted").select("page_id"))


def join_pages_by_id(pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Join pages to a table with unique ``page_id``, repartitioning them for parallel parsing.

    Large logs are Bloom-filtered at the scan to avoid shuffling the HTML of unselected pages.
    """
    prefiltered = bloom_prefilter_if_large(pages, selected_pages, ["page_id"])
    return repartition_by_keys(prefiltered, ["page_id"]).join(selected_pages, "page_id")


def get_current_downloads(downloads: DataFrame) -> DataFrame:
    """Return ``(url, download_id)`` of each URL's latest attempt, if it succeeded and has a body."""
    attempts = downloads.selectExpr(
        "*", f"{IS_SUCCESSFUL} AND body IS NOT NULL AS usable"
    )
    latest = last_per_key(attempts, ["url"], ["download_id"])
    return latest.filter("usable").select("url", "download_id")


def join_download_bodies(
    selected_downloads: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Join each row to the ``body`` of its successful download on ``download_id``.

    Large logs are Bloom-filtered at the scan to avoid shuffling unselected bodies.
    """
    bodies = downloads.filter(IS_SUCCESSFUL).select("download_id", "body")
    return skew_join(
        selected_downloads,
        bloom_prefilter_if_large(bodies, selected_downloads, ["download_id"]),
        ["download_id"],
    )


def union_fetch_attempts(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Union the page and download logs as ``(url, fetched_at, status, host)``."""
    columns = ["url", "fetched_at", "status"]
    attempts = pages.select(columns).unionByName(downloads.select(columns))
    return attempts.withColumn("host", extract_host("url"))


def download_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each successful download's file name from the caller, the header or the URL."""
    return resolve_download_names(read_table(spark, data_dir, "downloads"))


def resolve_download_names(downloads: DataFrame) -> DataFrame:
    """Resolve file names, recording in ``name_source`` whether the caller, header or URL was used."""
    resolved_name = resolve_download_name("url", "content_disposition", "given_name")
    return (
        downloads.filter(IS_SUCCESSFUL)
        .withColumn("name", resolved_name)
        .select("download_id", "name.*")
    )


def download_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated downloads into the version history of each source file."""
    return find_versions(read_table(spark, data_dir, "downloads"))


def find_versions(downloads: DataFrame) -> DataFrame:
    """Group each URL's consecutive downloads with identical content into versions.

    Failed attempts do not end a version; reverting to older content starts a new one. Bodies are
    hashed at the scan and never shuffled.
    """
    successful = downloads.filter(f"{IS_SUCCESSFUL} AND body IS NOT NULL")
    digest_exprs = ("sha2(body, 256) AS sha256", "bigint(length(body)) AS n_bytes")
    digests = stage(
        successful.selectExpr("url", "download_id", "fetched_at", *digest_exprs)
    )
    lagged = stage(with_lag_columns(digests, ["url"], ["download_id"], before="sha256"))
    change_flag = "int(NOT sha256 <=> before)"
    versioned = with_running_aggregates(
        lagged, ["url"], ["download_id"], sums={"n_changes": change_flag}
    )
    return aggregate(
        versioned.selectExpr("*", "int(n_changes) AS version_no"),
        ["url", "version_no"],
        "min(download_id) AS first_download_id",
        "min(sha256) AS sha256",
        "min(n_bytes) AS n_bytes",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
        "count(*) AS n_downloads",
    )


def source_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly success, HTTP 403 and failure counts per host to detect hosts blocking the job."""
    return compute_weekly_health(
        *read_tables(spark, data_dir, "crawl_pages", "downloads")
    )


def compute_weekly_health(pages: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count fetch outcomes per host and week.

    ``n_urls_down`` counts the URLs that were requested that week without any successful attempt.
    """
    outcome_conditions = {
        "n_tries": "true",
        "n_ok": IS_SUCCESSFUL,
        "n_refused": IS_FORBIDDEN,
        "n_error": f"NOT ({IS_SUCCESSFUL} OR {IS_FORBIDDEN})",
        "n_no_response": "status IS NULL",
    }
    url_counts = aggregate(
        union_fetch_attempts(pages, downloads).withColumn(
            "week_start", utc_week_start("fetched_at")
        ),
        ["host", "week_start", "url"],
        *[
            f"count_if({condition}) AS {name}"
            for name, condition in outcome_conditions.items()
        ],
    )
    return aggregate(
        url_counts,
        ["host", "week_start"],
        *[f"sum({name}) AS {name}" for name in outcome_conditions],
        "count_if(n_ok = 0) AS n_urls_down",
    )
