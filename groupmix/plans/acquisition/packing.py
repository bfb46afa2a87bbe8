"""Package each publisher's three source files into one ZIP bundle."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.urls import strip_fragment
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.plans.acquisition.fetches import (
    get_current_downloads,
    join_download_bodies,
)
from groupmix.plans.acquisition.links import LinkRules, find_mapping_files
from groupmix.plans.bundles.inputs import SHAPES_FILE
from groupmix.sources.archives import unzip_members, zip_members
from groupmix.sources.files import read_files, write_files
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store, Version
from groupmix.sources.tables import read_tables

WORKBOOK_ARCHIVE = "ePCN.zip"


def acquire_source_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one ZIP per publisher whose sources were all fetched, and return member metadata."""
    tables = read_tables(spark, data_dir, "publishers", "crawl_pages", "downloads")
    with Store(spark, output_dir).new_version() as version:
        members = pack_bundles(*tables, version)
    contents = read_packed_bundles(version).withColumn(
        "bodies", unzip_members("content")
    )
    member_digests = contents.selectExpr(
        "*", "posexplode_outer(bodies) AS (place, body)"
    ).selectExpr(
        "publisher_id",
        "place",
        "bigint(length(body)) AS n_bytes",
        "sha2(body, 256) AS sha256",
    )
    return members.join(member_digests, ["publisher_id", "place"]).drop("place")


def pack_bundles(
    publishers: DataFrame,
    pages: DataFrame,
    downloads: DataFrame,
    version: Version,
    rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Write ``bundles/<publisher_id>.zip`` and the tables ``members`` and ``failures``.

    A publisher gets a ZIP only if both pages and all three files were fetched. Otherwise it is
    recorded in ``failures`` with the first step that failed. Returns ``members``.
    """
    sources = stage(_find_sources(publishers, pages, downloads, rules))
    failures = sources.filter("reason IS NOT NULL").select("publisher_id", "reason")
    members = sources.filter("reason IS NULL").selectExpr(
        "publisher_id", "inline(members)"
    )

    file_expr = "struct(member_name AS name, body AS content) AS file"
    publisher_files = aggregate(
        repartition_by_keys(join_download_bodies(members, downloads), ["publisher_id"]),
        ["publisher_id"],
        f"sort_array(collect_list(struct(place, {file_expr}))).file AS files",
    )
    archives = publisher_files.withColumn("content", zip_members("files")).selectExpr(
        "publisher_id || '.zip' AS file_name", "content"
    )
    _, tables = run_concurrently(
        version.spark,
        lambda: write_files(archives, version.path("bundles")),
        lambda: version.write_all(members=members, failures=failures),
    )
    return tables["members"]


def read_packed_bundles(version: Version) -> DataFrame:
    """Read the ZIPs written by :func:`pack_bundles` as ``(publisher_id, content)``."""
    return read_files(version.spark, version.path("bundles"), "*.zip").selectExpr(
        "bigint(substring_index(file_name, '.', 1)) AS publisher_id", "content"
    )


def _find_sources(
    publishers: DataFrame, pages: DataFrame, downloads: DataFrame, rules: LinkRules
) -> DataFrame:
    """Return each publisher's three ``members`` with their download IDs, and any failure ``reason``."""
    unpivot_expr = f"""stack(3,
        0, 'mapping', file_name, file_url,
        1, 'workbook', '{WORKBOOK_ARCHIVE}', workbook_url,
        2, 'shapes', '{SHAPES_FILE}', shapes_url
    ) AS (place, role, member_name, address)"""
    required_files = (
        find_mapping_files(publishers, pages, rules)
        .join(publishers, "publisher_id")
        .selectExpr("publisher_id", "status AS search_status", unpivot_expr)
        .withColumn("url", strip_fragment("address"))
    )
    first_missing_expr = (
        "'no_' || min_by(role, place) FILTER (WHERE download_id IS NULL) || '_download'"
    )
    return aggregate(
        skew_join(required_files, get_current_downloads(downloads), ["url"], "left"),
        ["publisher_id"],
        "collect_list(struct(place, role, member_name, download_id)) AS members",
        f"coalesce(nullif(min(search_status), 'ok'), {first_missing_expr}) AS reason",
    )
