"""Test the streaming jobs. Most tests restart the query after each new input file."""

import time
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from random import Random
from uuid import uuid4

import pytest

from groupmix.sources.store import Store
from groupmix.sources.tables import stream_table
from groupmix.streaming import arrivals, outages, publication, supplier_counts, switches
from groupmix.streaming.runner import start_stream
from tests.support.builders import build_simple_bundle
from tests.support.plans import get_final_plan, settings, work_done
from tests.support.stops import stopped_before_commit
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    write_rows,
    write_tables,
)


class FileStreamSource:
    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "inbox" / table
        self.table = table

    def deliver(self, rows):
        """Write the rows to a new Parquet file and return the streaming DataFrame."""
        write_rows(self.folder / f"{uuid4().hex}.parquet", self.table, rows)
        return stream_table(self.spark, str(self.folder), self.table)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def log(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "supplier_records")


def make_supplier_records(*rows):
    return [
        dict(zip(["src_order", "practice_code", "supplier_name"], row)) for row in rows
    ]


def test_committed_batch_is_skipped_on_replay(log, store):
    batch_sizes = []

    def commit_and_fail(batch, target, version):
        batch_sizes.append(batch.count())
        target.publish(rows=batch)
        raise OSError("power cut")

    stream = log.deliver(make_supplier_records((1, "A", "TPP")))
    with pytest.raises(Exception, match="power cut"):
        start_stream(stream, store, commit_and_fail, None).awaitTermination()
    start_stream(stream, store, commit_and_fail, None).awaitTermination()
    assert batch_sizes == [1]


def test_counts_update_when_practices_change_supplier(spark, tmp_path, log, store):
    rows = [{"practice_code": code, "pcn_code": "N"} for code in "ABCDD"]
    memberships = write_tables(tmp_path, memberships=rows).frame(spark, "memberships")

    def run(*rows):
        stream = log.deliver(make_supplier_records(*rows))
        supplier_counts.track_supplier_counts(
            stream, memberships, store
        ).awaitTermination()
        return store.read(supplier_counts.COUNTS)

    first = run((5, "A", "TPP"), (6, "B", "TPP"), (7, "C", "Other"), (8, "D", "TPP"))
    assert_same_rows(first, [("N", "TPP", 2), ("N", "Other", 1)])
    with stopped_before_commit():
        run((9, "A", "EMIS"), (1, "B", "EMIS"), (10, "C", None))
    assert_same_rows(run((9, "A", "EMIS")), [("N", "TPP", 1), ("N", "EMIS", 1)])


def test_late_records_correct_supplier_switches(log, store):
    def run(*rows):
        switches.track_switches(
            log.deliver(make_supplier_records(*rows)), store
        ).awaitTermination()
        return store.read(switches.SWITCHES).select(
            "src_order", "from_supplier", "to_supplier"
        )

    first = run(
        (10, "A", "x"), (20, "A", "y"), (30, "A", "y"), (11, "B", "x"), (12, None, "y")
    )
    assert_same_rows(first, [(20, "x", "y")])
    second = run(
        (15, "A", "y"), (25, "A", "z"), (20, "A", "y"), (40, "B", "y"), (41, "B", None)
    )
    expected = [(15, "x", "y"), (25, "y", "z"), (30, "z", "y"), (40, "x", "y")]
    assert_same_rows(second, expected)
    assert_same_rows(run((50, "A", "x"), (51, "B", "y")), [*expected, (50, "y", "x")])


def test_duplicate_or_late_record_reprocesses_only_adjacent_records(log, store):
    def run_and_get_compared(*rows):
        switches.track_switches(
            log.deliver(make_supplier_records(*rows)), store
        ).awaitTermination()
        return sorted(
            row.src_order for row in store.current().read("compared").collect()
        )

    run_and_get_compared(*[(order, "A", "x") for order in range(10, 5000, 10)])
    assert run_and_get_compared((20, "A", "x")) == []
    assert run_and_get_compared((2505, "A", "y")) == [2500, 2505, 2510]
    assert run_and_get_compared((2507, "A", "x")) == [2505, 2507, 2510]
    assert run_and_get_compared((1, "A", "z")) == [1, 10]
    switches_df = store.read(switches.SWITCHES).select(
        "src_order", "from_supplier", "to_supplier"
    )
    assert_same_rows(switches_df, [(10, "z", "x"), (2505, "x", "y"), (2507, "y", "x")])


def test_large_out_of_order_batch_is_shuffled_once_with_history(spark, store):
    def process_and_verify(rows):
        schema = "src_order bigint, practice_code string, to_supplier string, loaded_at timestamp"
        batch = spark.createDataFrame(
            [(*row, DEFAULT_TIMESTAMP) for row in rows], schema
        )
        with work_done(spark) as metrics, store.new_version() as version:
            switches._process_batch(batch, store, version)
        seen.update(rows)
        pairs = pairwise(sorted(seen, key=lambda row: (row[1], row[0])))
        expected = [
            (b[0], a[2], b[2]) for a, b in pairs if a[1] == b[1] and a[2] != b[2]
        ]
        switches_df = store.read(switches.SWITCHES).select(
            "src_order", "from_supplier", "to_supplier"
        )
        assert_same_rows(switches_df, expected)
        return metrics.shuffled_rows

    rng, seen = Random(1), set()
    rows = [(n, rng.choice("AAABCD"), rng.choice("x" * 29 + "y")) for n in range(4020)]
    rng.shuffle(rows)
    process_and_verify(rows[:2000] + rows[:20] * 200)
    assert process_and_verify(rows[1900:4000]) < 1.5 * 4100
    process_and_verify(
        rows[3990:] + [(5000 + n, code, "z") for n, code in enumerate("ABCD")]
    )


def test_redelivered_records_are_deduplicated(log, store):
    def run(*src_orders):
        loaded_at = datetime(2024, 3, 31, 23, tzinfo=UTC)
        defaults = {
            "practice_code": "A",
            "supplier_name": "TPP",
            "loaded_at": loaded_at,
        }
        extract_dates = {1: date(2024, 3, 1), 2: date(2024, 2, 29), 3: None}
        rows = [
            {"src_order": order, "extract_date": extract_dates[order], **defaults}
            for order in src_orders
        ]
        arrivals.track_arrivals(log.deliver(rows), store).awaitTermination()
        return store.read(arrivals.ARRIVALS)

    assert_same_rows(run(2, 2), [(date(2024, 3, 31), None, 1, 1, 0)])
    with stopped_before_commit():
        run(1, 2)
    run()
    assert_same_rows(run(3, 1), [(date(2024, 3, 31), None, 3, 1, 1)])


def test_late_failure_merges_two_outages(spark, tmp_path, store):
    pages, downloads = (
        FileStreamSource(spark, tmp_path, name) for name in ("crawl_pages", "downloads")
    )

    def at(minutes):
        return DEFAULT_TIMESTAMP + timedelta(minutes=minutes)

    def make_attempts(statuses):
        return [
            {"url": "x", "fetched_at": at(t), "status": statuses[t]} for t in statuses
        ]

    def run(page_statuses, download_statuses):
        streams = [
            pages.deliver(make_attempts(page_statuses)),
            downloads.deliver(make_attempts(download_statuses)),
        ]
        outages.track_outages(*streams, store).awaitTermination()
        return store.read(outages.OUTAGES)

    unmerged = [
        (None, at(0), at(0), 1, 1),
        (None, at(20), at(20), 1, 0),
        (None, at(31), at(31), 1, 0),
    ]
    assert_same_rows(run({0: 403, 10: 200}, {20: None, 31: 500}), unmerged)
    assert_same_rows(
        run({-10: 404}, {10: 403}), [(None, at(-10), at(20), 4, 2), unmerged[2]]
    )

    # A later failure matches only the adjacent outage, with the time filter pushed down to the scan.
    schema = "host string, started_at timestamp, ended_at timestamp"
    adjacent_df = outages.find_adjacent_outages(
        spark.createDataFrame([(None, at(41), at(41))], schema), store
    )
    with settings(spark, {"maxMetadataStringLength": 1000}):
        assert "GreaterThanOrEqual(ended_at" in get_final_plan(adjacent_df)
    assert_same_rows(adjacent_df, unmerged[2:])
    assert_same_rows(
        run({31: 403}, {}).filter("n_failures = 2"), [(None, at(31), at(31), 2, 1)]
    )


def test_only_a_newer_valid_bundle_replaces_a_report(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, "bundles")

    def run(contents):
        rows = [
            {"bundle_id": n, "publisher_id": 1, "content": contents[n]}
            for n in contents
        ]
        publication.track_publications(
            source.deliver(rows * 2), store
        ).awaitTermination()
        return publication.read_current_reports(store)

    old_bundle = build_simple_bundle(("A", "N1", "TPP"), ("B", "N2", "Unknown"))
    assert_same_rows(
        run({2: old_bundle}), [(1, "N1", 2, 0, 1, 0, "A1"), (1, "N2", 2, 0, 0, 1, "A1")]
    )
    new_bundle = build_simple_bundle(("A", "N1", "EMIS"))
    assert_same_rows(run({3: new_bundle}), [(1, "N1", 3, 1, 0, 0, "A1")])
    assert_same_rows(
        run({1: old_bundle, 3: new_bundle, 4: None}), [(1, "N1", 3, 1, 0, 0, "A1")]
    )
    assert_same_rows(store.read(publication.QUARANTINE), [(4, "damaged", None)])


def test_running_stream_picks_up_new_files(log, store):
    query = arrivals.track_arrivals(
        log.deliver(make_supplier_records((1, "A", "TPP"))), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        log.deliver(make_supplier_records((1, "A", "TPP"), (2, "B", "TPP")))
        deadline = time.monotonic() + 120
        while len(store.versions()) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.read(arrivals.ARRIVALS).select("n_records"), [(2,)])
