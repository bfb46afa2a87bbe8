"""Tests that incremental merges are unaffected by batching, replays and interrupted runs."""

from datetime import timedelta

import pytest

from groupmix.incremental import latest_supplier, membership_register, staged_bundles
from groupmix.sources.store import Store
from tests.support import plain_bundles
from tests.support.builders import build_simple_bundle, build_zip
from tests.support.stops import stopped_before_commit
from tests.support.tables import DEFAULT_TIMESTAMP, assert_same_rows, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.mark.parametrize("small_batch", [0, 100])
def test_upsert_overwrites_only_with_newer_records(
    spark, tmp_path, store, monkeypatch, small_batch
):
    monkeypatch.setattr("groupmix.sources.store.SMALL_BATCH_ROWS", small_batch)
    updates = [
        ("A", "TPP"),
        ("B", "TPP"),
        (None, "TPP"),
        ("A", "EMIS"),
        ("B", None),
        ("C", "EMIS"),
    ]
    rows = [
        {"practice_code": code, "supplier_name": supplier} for code, supplier in updates
    ]
    records_df = write_tables(tmp_path, supplier_records=rows).frame(
        spark, "supplier_records"
    )

    def read_latest():
        return store.read(latest_supplier.LATEST).select(
            "practice_code", "src_order", "supplier"
        )

    latest_supplier.merge_records(records_df.filter("src_order IN (2, 3, 4)"), store)
    with stopped_before_commit():
        latest_supplier.merge_records(records_df, store)
    assert_same_rows(read_latest(), [("A", 4, "EMIS"), ("B", 2, "TPP")])

    for batch_df in (
        records_df.filter("src_order > 4"),
        records_df.filter("src_order < 4"),
    ):
        latest_supplier.merge_records(batch_df.union(batch_df), store)
    assert_same_rows(
        read_latest(), [("A", 4, "EMIS"), ("B", 5, None), ("C", 6, "EMIS")]
    )
    assert_same_rows(store.read(latest_supplier.QUARANTINE).select("src_order"), [(3,)])


def test_bundles_are_staged_exactly_once_after_interrupted_run(spark, tmp_path, store):
    valid_bundle = build_simple_bundle(("A", "N1", "TPP"), ("B", "N1", "EMIS"))
    shapes_only = build_zip(("pcn_map.json", '{"features": [{}]}'))
    rows = [
        {"content": content}
        for content in (valid_bundle, valid_bundle, shapes_only, None)
    ]
    bundles_df = write_tables(tmp_path, bundles=rows).frame(spark, "bundles")

    staged_bundles.load_new_bundles(bundles_df.filter("bundle_id IN (1, 4)"), store)
    with stopped_before_commit():
        staged_bundles.load_new_bundles(bundles_df, store)
    for _ in range(2):
        staged_bundles.load_new_bundles(bundles_df, store)

    expected = [(n, n, "complete", 2, 2, 1) for n in (1, 2)]
    expected += [(3, 3, "partial", 0, 0, 1), (4, 4, "failed", 0, 0, 0)]
    assert_same_rows(staged_bundles.load_summary(store), expected)
    reasons = [(3, "sheet", "absent"), (3, "csv", "absent")]
    reasons += [(4, role, "damaged") for role in ("sheet", "csv", "shapes")]
    assert_same_rows(store.read(staged_bundles.UNUSABLE), reasons)


def test_register_applies_snapshots_in_creation_order(spark, tmp_path, store):
    snapshots = [
        {"A": "N1", "B": "N1", "C": None},
        {"A": "N2", "C": None},
        {"A": "N3", "B": "N2", None: "N1"},
        {"A": "N3", "B": "N1", "C": "N1"},
        {},
    ]
    contents = [
        build_simple_bundle(*[(*row, "TPP") for row in snapshot.items()])
        for snapshot in snapshots
    ]
    contents.append(build_simple_bundle(("A", "N1", "TPP"), ("A", "N2", "TPP")))
    rows = [
        {
            "publisher_id": 7,
            "created_at": DEFAULT_TIMESTAMP + timedelta(weeks=week),
            "content": content,
        }
        for week, content in enumerate(contents)
    ]
    tables = write_tables(
        tmp_path, bundles=rows + [{"publisher_id": 8, "content": contents[0]}]
    )
    ref_bundles = [
        plain_bundles.ReferenceBundle(**row) for row in tables.rows("bundles")
    ]

    # The batches cover, in order: B deleted, B reinserted, a late-arriving snapshot, all deleted.
    received_ids = []
    for batch_ids in ([1, 2, 7], [4, 6], [3], [5]):
        received_ids += batch_ids
        bundles_df = tables.frame(spark, "bundles")
        membership_register.merge_snapshots(
            bundles_df[bundles_df.bundle_id.isin(received_ids)], store
        )
        expected = plain_bundles.build_membership_register(
            bundle for bundle in ref_bundles if bundle.id in received_ids
        )
        assert len(expected) == 6
        assert_same_rows(store.read(membership_register.REGISTER), expected)
    skipped_df = membership_register.skipped_bundles(store).select(
        "bundle_id", "reason"
    )
    assert_same_rows(skipped_df, [(6, "duplicate_practice")])
