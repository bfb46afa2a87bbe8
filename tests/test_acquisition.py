"""Tests for source discovery, bundling and publishing against a pure-Python reference."""

import csv
import zipfile
from hashlib import sha256
from pathlib import Path
from urllib.parse import urljoin

from groupmix.plans.acquisition import links
from groupmix.plans.acquisition.fetches import get_current_pages, join_download_bodies
from groupmix.plans.acquisition.packing import acquire_source_bundles
from groupmix.plans.refresh import (
    RUN_LOG,
    read_published_outputs,
    weekly_map_pictures,
    weekly_refresh,
)
from groupmix.sources.canvas import png_header
from groupmix.sources.store import Store
from tests.support import plain_web as web
from tests.support.awkward import PUBLICATION_SLUG
from tests.support.builders import build_simple_bundle, build_zip
from tests.support.plain_bundles import ReferenceBundle, read_zip_entries
from tests.support.plans import count_shuffled_rows, settings
from tests.support.stops import stopped_before_commit
from tests.support.tables import assert_same_rows, write_tables


def test_page_links_lists_every_anchor(spark, tables):
    expected = [
        (page["page_id"], pos, a.href, " ".join(a.classes), a.text)
        + (None if a.href is None else urljoin(page["url"], a.href),)
        for page in tables.rows("crawl_pages")
        for pos, a in enumerate(web.parse_anchors(page["html"] or ""), 1)
    ]
    assert_same_rows(links.page_links(spark, tables.dir), expected)


def test_reports_pages_missing_expected_link(spark, tables):
    index_urls = {publisher["index_url"] for publisher in tables.rows("publishers")}
    expected = []
    for page in tables.sql(
        "FROM crawl_pages WHERE status < 400 AND html IS NOT NULL"
    ).to_pylist():
        if page["url"] in index_urls:
            page_type = "index"
            link = web.find_publication_link(page["html"])
        elif page["url"].rpartition("/")[0] in index_urls:
            page_type = "publication"
            link = web.find_file_link(page["html"])
        else:
            continue
        if not (link and link.href):
            failure = (
                page_type,
                "no_href" if link else "no_match",
                len(web.parse_anchors(page["html"])),
            )
            expected.append(
                (page["page_id"], page["url"], page["fetched_at"], *failure)
            )
    assert_same_rows(links.pages_without_link(spark, tables.dir), expected)


def test_manifest_resolves_publication_and_file_links(spark, tables):
    pages = web.LatestResponses(tables.rows("crawl_pages"), "page_id", "html")
    expected = [
        (p["publisher_id"], *web.resolve_manifest(p, pages))
        for p in tables.rows("publishers")
    ]
    assert_same_rows(links.download_manifest(spark, tables.dir), expected)


def test_unrequested_pages_and_bodies_are_filtered_before_shuffle(spark, tmp_path):
    attempts = [
        {"url": f"https://site.example/{n % 50}", "status": 200} for n in range(400)
    ]
    tables = write_tables(
        tmp_path,
        crawl_pages=[{**row, "html": "<p>"} for row in attempts],
        downloads=[{**row, "body": b"x"} for row in attempts],
    )
    requested_df = spark.createDataFrame(
        [("https://site.example/7", 9)], "url string, download_id long"
    )
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        pages_df = get_current_pages(tables.frame(spark, "crawl_pages"), requested_df)
        bodies_df = join_download_bodies(requested_df, tables.frame(spark, "downloads"))
        assert (
            count_shuffled_rows(pages_df, "html"),
            count_shuffled_rows(bodies_df, "body"),
        ) == (1, 1)
    assert (pages_df.first().page_id, bodies_df.first().body) == (358, b"x")


def test_past_editions_are_discovered_breadth_first(spark, tables):
    pages = web.LatestResponses(tables.rows("crawl_pages"), "page_id", "html")
    depths = {
        p["index_url"]: 0 for p in tables.rows("publishers") if p["index_url"] in pages
    }
    queue = list(depths)
    for url in queue:
        for anchor in web.parse_anchors(pages[url]["html"]):
            if (page := pages.fetch(web.target(url, anchor))) and page[
                "url"
            ] not in depths:
                depths[page["url"]] = depths[url] + 1
                queue.append(page["url"])
    file_urls = {
        url: web.target(url, web.find_file_link(pages[url]["html"])) for url in depths
    }
    expected = [(url, depth, file_urls[url]) for url, depth in depths.items()]
    assert_same_rows(links.discover_past_editions(spark, tables.dir), expected)


def test_bundles_only_publishers_with_all_sources(spark, tables, tmp_path):
    sources = web.get_fetched_sources(tables)
    expected = [
        (publisher, role, name, download["download_id"], len(download["body"]))
        + (sha256(download["body"]).hexdigest(),)
        for publisher, members in sources.items()
        for role, name, download in members
    ]
    assert_same_rows(acquire_source_bundles(spark, tables.dir, tmp_path), expected)

    version = Store(spark, tmp_path).current()
    files = Path(version.path("bundles")).iterdir()
    archives = {file.name: zipfile.ZipFile(file).namelist() for file in files}
    assert archives == {
        f"{key}.zip": [name for _, name, _ in sources[key]] for key in sources
    }
    failed_ids = {
        publisher["publisher_id"] for publisher in tables.rows("publishers")
    } - set(sources)
    assert {
        row.publisher_id for row in version.read("failures").dropna().collect()
    } == failed_ids


def test_refresh_publishes_only_valid_bundles(spark, tables, tmp_path):
    bundles = {
        publisher: ReferenceBundle(
            build_zip(
                *[(name or "none", download["body"]) for _, name, download in members]
            )
        )
        for publisher, members in web.get_fetched_sources(tables).items()
    }
    valid_bundles = {
        publisher: bundle
        for publisher, bundle in bundles.items()
        if bundle.status == "ok"
    }
    expected = [
        (publisher, "published", *bundle.totals)
        for publisher, bundle in valid_bundles.items()
    ]
    for publisher in {row["publisher_id"] for row in tables.rows("publishers")} - set(
        valid_bundles
    ):
        status = "rejected" if publisher in bundles else "not_fetched"
        expected.append((publisher, status, None, None, None))
    assert_same_rows(weekly_refresh(spark, tables.dir, tmp_path), expected)

    log_df = Store(spark, tmp_path / "published").read(RUN_LOG)
    assert log_df.filter("(status = 'published') != (reason IS NULL)").isEmpty()
    reports = {}
    for output in read_published_outputs(spark, tmp_path).collect():
        with open(output.report_file, encoding="utf-8", newline="") as csv_file:
            reports[output.publisher_id] = list(csv.reader(csv_file))
    assert reports == {
        publisher: bundle.report for publisher, bundle in valid_bundles.items()
    }


def test_interrupted_refresh_resumes_and_retains_outputs_of_failed_publisher(
    spark, tmp_path
):
    week1 = _write_weekly_crawl(tmp_path / "1", "TPP", 200)
    week2 = _write_weekly_crawl(tmp_path / "2", "EMIS", 403)
    output_dir = tmp_path / "output"
    weekly_refresh(spark, week1.dir, output_dir)
    initial_outputs = (
        read_published_outputs(spark, output_dir).orderBy("publisher_id").collect()
    )

    with stopped_before_commit("/published/"):
        weekly_refresh(spark, week2.dir, output_dir)
    assert_same_rows(read_published_outputs(spark, output_dir), initial_outputs)
    staged_paths = sorted((output_dir / "runs").rglob("*"))
    for _ in range(2):
        log_df = weekly_refresh(spark, week2.dir, output_dir)
        assert_same_rows(
            log_df, [(1, "published", 1, 1, 0), (2, "not_fetched", None, None, None)]
        )
    assert sorted((output_dir / "runs").rglob("*")) == staged_paths
    assert len(Store(spark, output_dir / "published").versions()) == 2

    updated, unchanged = (
        read_published_outputs(spark, output_dir).orderBy("publisher_id").collect()
    )
    assert unchanged == initial_outputs[1]
    for output in (unchanged, updated):
        assert output.image_file == output.report_file.replace(".csv", ".png")
        assert Path(output.image_file).read_bytes().startswith(png_header(1500))
    assert Path(unchanged.report_file).read_text() == "pcn_code,TPP,sub_ICB\nN1,1,A1\n"
    assert Path(updated.report_file).read_text() == "pcn_code,EMIS,sub_ICB\nN1,1,A1\n"
    layer_df = spark.read.parquet(updated.layer_table)
    assert_same_rows(
        layer_df.select("publisher_id", "pcn_code", "shape.srid"), [(1, "N1", 27700)]
    )


def test_rerun_renders_only_missing_or_wrong_size_images(spark, tmp_path):
    tables = _write_weekly_crawl(tmp_path / "1", "TPP", 200)
    output_dir = tmp_path / "output"
    initial_rows = (
        weekly_map_pictures(spark, tables.dir, output_dir)
        .orderBy("publisher_id")
        .collect()
    )
    assert [row[:4] for row in initial_rows] == [(1, 0, 1, 1), (2, 0, 1, 1)]
    files = sorted(
        Path(row.image_file)
        for row in read_published_outputs(spark, output_dir).collect()
    )
    assert [file.read_bytes() for file in files] == [row.png for row in initial_rows]

    files[0].unlink()
    initial_mtime = files[1].stat().st_mtime_ns
    assert_same_rows(weekly_map_pictures(spark, tables.dir, output_dir), initial_rows)
    assert files[1].stat().st_mtime_ns == initial_mtime
    weekly_refresh(spark, tables.dir, output_dir, pixels=300)
    assert all(file.read_bytes().startswith(png_header(300)) for file in files)


def _write_weekly_crawl(folder, supplier, second_shapes_status):
    """Write crawl tables for two publishers on one fake site that differ only in shapes URL."""
    base_url = "https://site.example"
    mapping, workbook, shapes = read_zip_entries(
        build_simple_bundle(("A", "N1", supplier))
    ).values()
    files = {"map.zip": mapping, "book": workbook, "shapes1": shapes, "shapes2": shapes}
    pages = {
        "": f"<a href={PUBLICATION_SLUG}>",
        PUBLICATION_SLUG: "<a class=nhsd-a-box-link href=map.zip>Mapping</a>",
    }
    downloads = [
        {"url": f"{base_url}/{path}", "status": 200, "body": files[path]}
        for path in files
    ]
    downloads[-1]["status"] = second_shapes_status
    shared_urls = {"index_url": f"{base_url}/", "workbook_url": f"{base_url}/book"}
    return write_tables(
        folder,
        publishers=[
            {**shared_urls, "shapes_url": f"{base_url}/shapes{n}"} for n in (1, 2)
        ],
        crawl_pages=[
            {"url": f"{base_url}/{path}", "status": 200, "html": pages[path]}
            for path in pages
        ],
        downloads=downloads,
    )
