"""Discover mapping files by following links from index pages through publication pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.functions.sql import pushdown_barrier
from groupmix.functions.urls import last_url_segment, resolve_url, strip_fragment
from groupmix.operators.graph import shortest_path_lengths
from groupmix.operators.joins import skew_join
from groupmix.operators.partitions import repartition_if_small
from groupmix.plans.acquisition.fetches import (
    IS_SUCCESSFUL,
    get_current_pages,
    join_pages_by_id,
)
from groupmix.sources.pages import extract_anchors
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class LinkRules:
    """Case-sensitive rules for matching publication and file links. Defaults fit the usual sites."""

    publication_href: str = "patients-registered-at-a-gp-practice"
    file_class: str = "nhsd-a-box-link"
    file_text: str = "Mapping"

    def is_publication_link(self) -> Column:
        return F.col("href").contains(self.publication_href)

    def is_file_link(self) -> Column:
        text_matches = F.col("link_text").contains(self.file_text)
        return F.array_contains("classes", self.file_class) & text_matches


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a table of links with absolute target URLs from the fetched pages."""
    return list_links(
        repartition_if_small(read_table(spark, data_dir, "crawl_pages"), "page_id")
    )


def list_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor for every fetch attempt, including error pages."""
    anchors = extract_anchors(pages.select("page_id", "url", "html"))
    return anchors.withColumns(
        {
            "classes": F.array_join("classes", " "),
            "target_url": resolve_url("url", "href"),
        }
    ).drop("url")


def pages_without_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """List index and publication pages missing the expected link, e.g. after a site change."""
    return find_unlinked_pages(
        *read_tables(spark, data_dir, "publishers", "crawl_pages")
    )


def find_unlinked_pages(
    publishers: DataFrame, pages: DataFrame, rules: LinkRules = LinkRules()
) -> DataFrame:
    """Find pages missing the expected link, checking every successful fetch attempt.

    A publication page is one whose URL is a direct child of an index URL.
    """
    index_urls = publishers.select("index_url").distinct()
    parent_expr = "IF(contains(url, '/'), left(url, length(url) - instr(reverse(url), '/')), NULL)"
    urls = pages.filter(IS_SUCCESSFUL).selectExpr(
        "page_id", "url", f"{parent_expr} AS parent"
    )
    for column in ("url", "parent"):
        index_lookup = index_urls.selectExpr(
            f"index_url AS {column}", f"true AS {column}_is_index"
        )
        urls = skew_join(urls, index_lookup, [column], "left")
    page_kinds = urls.filter("url_is_index OR parent_is_index").selectExpr(
        "page_id", "IF(url_is_index, 'index', 'publication') AS page_kind"
    )

    page_columns = ["page_id", "url", "fetched_at", "page_kind"]
    classified_pages = join_pages_by_id(pages.filter("html IS NOT NULL"), page_kinds)
    reason_expr = """
        CASE
            WHEN page_kind = 'index' THEN IF(publication_link IS NULL, 'no_match', NULL)
            WHEN file_link IS NULL THEN 'no_match'
            WHEN file_link.href IS NULL THEN 'no_href'
        END AS reason"""
    links = select_first_links(
        _extract_page_anchors(classified_pages, page_columns), page_columns, rules
    )
    return links.selectExpr(*page_columns, reason_expr, "n_anchors").filter(
        "reason IS NOT NULL"
    )


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each publisher's current mapping file, or report the step at which discovery fails."""
    return find_mapping_files(
        *read_tables(spark, data_dir, "publishers", "crawl_pages")
    )


def find_mapping_files(
    publishers: DataFrame, pages: DataFrame, rules: LinkRules = LinkRules()
) -> DataFrame:
    """Follow the first publication link of the index page, then that page's first file link.

    Only the pages actually visited are parsed. ``status`` is ``ok`` or the first step that fails.
    """

    def follow_link(df: DataFrame, source_kind: str, target_kind: str) -> DataFrame:
        """Look up ``<source_kind>_url``; add ``has_<source_kind>`` and the linked ``<target_kind>_url``."""
        source_urls = df.withColumn("url", strip_fragment(f"{source_kind}_url"))
        source_pages = get_current_pages(pages, source_urls)
        page_columns = ["page_id", "url"]
        links = select_first_links(
            _extract_page_anchors(source_pages, page_columns), page_columns, rules
        ).selectExpr("url", f"{target_kind}_link.href", f"true AS has_{source_kind}")
        joined = skew_join(source_urls, links, ["url"], "left")
        target_url = pushdown_barrier(resolve_url(f"{source_kind}_url", "href"))
        return joined.withColumn(f"{target_kind}_url", target_url).drop("url", "href")

    publications = follow_link(
        publishers.select("publisher_id", "index_url"), "index", "publication"
    )
    files = follow_link(stage(publications), "publication", "file")
    status_expr = """
        CASE
            WHEN has_index IS NULL THEN 'no_index'
            WHEN publication_url IS NULL THEN 'no_publication_link'
            WHEN has_publication IS NULL THEN 'no_publication'
            WHEN file_url IS NULL THEN 'no_file_link'
            ELSE 'ok'
        END AS status"""
    manifest = files.selectExpr(
        "publisher_id", status_expr, "publication_url", "file_url"
    )
    return manifest.withColumn("file_name", last_url_segment("file_url"))


def discover_past_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow links from the index pages to any depth to find earlier publications' files."""
    return crawl_editions(*read_tables(spark, data_dir, "publishers", "crawl_pages"))


def crawl_editions(
    publishers: DataFrame, pages: DataFrame, rules: LinkRules = LinkRules()
) -> DataFrame:
    """Return each page reachable from an index page, with its ``depth`` and any ``file_url``."""
    page_columns = ["page_id", "url"]
    anchors = _extract_page_anchors(get_current_pages(pages), page_columns)
    resolved_anchors = anchors.withColumn("target", resolve_url("url", "href"))
    outgoing_urls = F.collect_set(strip_fragment("target")).alias("targets")
    summaries = stage(
        select_first_links(resolved_anchors, page_columns, rules, outgoing_urls).select(
            "url", "targets", resolve_url("url", "file_link.href").alias("file_url")
        )
    )
    links = summaries.selectExpr("url AS src", "explode(targets) AS dst").filter(
        "src != dst"
    )
    edges = skew_join(links, summaries.selectExpr("url AS dst"), ["dst"], "left_semi")
    depths = shortest_path_lengths(
        edges, publishers.selectExpr("index_url AS node").dropna()
    )
    reachable_pages = summaries.join(depths.withColumnRenamed("node", "url"), "url")
    return reachable_pages.select("url", "depth", "file_url")


def select_first_links(
    anchors: DataFrame, page_columns: list[str], rules: LinkRules, *extra_aggs: Column
) -> DataFrame:
    """Return each page's first publication and file links. A missing or empty ``href`` is null."""
    link = F.expr("struct(pos, nullif(href, '') AS href)")
    return anchors.groupBy(*page_columns).agg(
        F.min(F.when(rules.is_publication_link(), link)).alias("publication_link"),
        F.min(F.when(rules.is_file_link(), link)).alias("file_link"),
        F.expr("int(count(pos)) AS n_anchors"),
        *extra_aggs,
    )


def _extract_page_anchors(pages: DataFrame, page_columns: list[str]) -> DataFrame:
    """Extract anchors, keeping one row with null anchor fields for each page that has none."""
    return extract_anchors(pages.select(*page_columns, "html"), keep_empty=True)
