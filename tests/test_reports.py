"""Test the main report and the map layer on a small hand-written dataset."""

import json
from datetime import date, timedelta

import pytest

from groupmix.cli import main
from groupmix.incremental.latest_supplier import LATEST
from groupmix.plans.history.backfill import (
    backfill,
    compute_count_deltas,
    read_latest_snapshots,
)
from groupmix.plans.history.timeline import build_timeline
from groupmix.plans.maps.layer import build_map_layer, pcn_map_layer
from groupmix.plans.members import read_member_suppliers, compute_supplier_mix
from groupmix.plans.reports import counts
from groupmix.plans.reports.crosstab import pivot_counts
from groupmix.sources.store import Store
from groupmix.sources.tables import MissingColumnsError
from groupmix.streaming.supplier_counts import COUNTS
from tests.support.builders import box
from tests.support.plans import get_final_plan, count_shuffled_rows, settings
from tests.support.tables import assert_same_rows, write_rows, write_tables

MEMBERSHIPS = [
    (
        "P1",
        "G1",
        "B9",
        "29990101",
    ),  # Treated as ended even though the end date is in the future.
    (
        "P2",
        "G1",
        "B1",
        None,
    ),  # No supplier record, but still determines the parent area.
    ("P3", "G1", "B2", None),  # Changed supplier.
    ("P4", "G1", "B2", None),
    (
        "P1",
        "G2",
        "70F",
        None,
    ),  # Changed network; the new area code looks like a number.
    (
        "P5",
        "G3",
        "B3",
        None,
    ),  # Latest supplier is null, so the network is left out of the report.
    ("P6", "G4", None, None),  # Supplier is neither EMIS nor TPP.
    ("P7", None, "B5", None),  # No network.
    ("P8", "G1", "B1", None),  # Duplicate current memberships.
    ("P8", "G2", "B1", None),
]
SUPPLIER_RECORDS = [
    ("P3", "TPP"),
    ("P3", "EMIS"),
    ("P4", "TPP"),
    ("P1", "EMIS"),
    ("P5", "TPP"),
]
SUPPLIER_RECORDS += [
    ("P5", None),
    ("P6", "Unknown"),
    ("P7", "TPP"),
    ("P8", "TPP"),
    ("P9", "Other"),
]

MEMBERSHIP_ROWS = [
    dict(
        zip(["practice_code", "pcn_code", "sub_icb", "end_date"], row),
        start_date="20200101",
    )
    for row in MEMBERSHIPS
]
SUPPLIER_RECORD_ROWS = [
    {
        "practice_code": code,
        "supplier_name": supplier,
        "extract_date": date(2024, 1 + (n > 0), 1),
    }
    for n, (code, supplier) in enumerate(SUPPLIER_RECORDS)
]
EXPECTED_REPORT = [
    ("G1", 1, 1, 0, 0, "B1"),
    ("G2", 1, 0, 0, 0, "70F"),
    ("G4", 0, 0, 1, 0, None),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    polygons = [[box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(-5, 0, -4, 1)]]
    geometry = json.dumps({"type": "MultiPolygon", "coordinates": polygons})
    return write_tables(
        tmp_path_factory.mktemp("example"),
        memberships=MEMBERSHIP_ROWS,
        supplier_records=SUPPLIER_RECORD_ROWS,
        pcn_features=[
            {"code": code, "geometry": geometry} for code in ("G1", "G4", "G9")
        ],
    )


@pytest.fixture
def inputs(spark, example):
    return [example.frame(spark, name) for name in ("memberships", "supplier_records")]


def test_publish_replaces_previous_run_and_quarantines_duplicates(
    spark, inputs, tmp_path
):
    memberships, records = inputs
    counts.publish_counts(memberships, records.filter("src_order = 1"), tmp_path)
    assert_same_rows(
        counts.publish_counts(memberships, records, tmp_path), EXPECTED_REPORT
    )
    version = Store(spark, tmp_path).current()
    assert_same_rows(version.read("counts"), EXPECTED_REPORT)
    assert_same_rows(
        version.read("quarantine"), memberships.filter("practice_code = 'P8'")
    )


def test_validation_failure_aborts_before_writing(inputs, tmp_path):
    memberships, records = inputs
    with pytest.raises(counts.DuplicateMembershipError, match="P8"):
        counts.publish_counts(memberships, records, tmp_path, strict=True)
    with pytest.raises(MissingColumnsError, match="sub_icb, end_date"):
        counts.publish_counts(
            memberships.drop("end_date", "sub_icb"), records, tmp_path
        )
    assert not any(tmp_path.iterdir())
    valid_df = memberships.filter("practice_code != 'P8'")
    assert_same_rows(
        counts.publish_counts(valid_df, records, tmp_path, strict=True), EXPECTED_REPORT
    )


def test_csv_has_one_column_per_counted_supplier(spark, example, tmp_path):
    counts.publish_counts_csv(spark, example.dir, tmp_path)
    expected = (
        b"pcn_code,EMIS,TPP,Unknown,sub_ICB\nG1,1,1,0,B1\nG2,1,0,0,70F\nG4,0,0,1,\n"
    )
    assert (tmp_path / counts.REPORT_FILE).read_bytes() == expected


def test_layer_preserves_geometry_and_totals_include_unmapped_networks(
    spark, example, tmp_path
):
    pcn_map_layer(spark, example.dir, tmp_path)
    version = Store(spark, tmp_path).current()
    assert_same_rows(version.read("totals"), [(2, 1)])
    mixed_row, unknown_row = version.read("layer").orderBy("pcn_code").collect()
    assert (mixed_row.color_index, mixed_row.color.alpha, unknown_row.color) == (
        128,
        1,
        (0, 0, 0, 0),
    )
    assert (mixed_row.shape.type, mixed_row.shape.srid) == ("MultiPolygon", 27700)
    (shell, hole), (island,) = mixed_row.shape.parts
    assert island[0].x < shell[0].x < hole[0].x < shell[1].x and shell[0] == shell[4]


def test_layer_plan_avoids_python_udfs_and_prunes_columns(spark, example):
    mix = compute_supplier_mix(read_member_suppliers(spark, example.dir))
    plan = get_final_plan(
        build_map_layer(mix, example.frame(spark, "pcn_features"), "feature_id")
    )
    for operator in ("Python", "Arrow", "Cartesian", "NestedLoop", "Window"):
        assert operator not in plan
    assert "struct<src_order:bigint,practice_code:string,supplier_name:string>" in plan
    assert "PushedFilters: [IsNull(end_date)]" in plan


def test_layer_filters_unmatched_shapes_before_shuffle(spark):
    point = json.dumps({"type": "Point", "coordinates": [-1, 52]})
    features = spark.createDataFrame(
        [(n, f"G{n}", point) for n in range(300)],
        "feature_id bigint, code string, geometry string",
    )
    mix = spark.createDataFrame(
        [("G7", 1, 2)], "pcn_code string, n_emis bigint, n_tpp bigint"
    )
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        layer = build_map_layer(mix, features, "feature_id")
        assert count_shuffled_rows(layer, "geometry") == 1
        assert_same_rows(layer.select("feature_id", "n_positions"), [(7, 1)])


def test_rerunning_a_date_replaces_only_its_snapshot(inputs, tmp_path):
    memberships, records = inputs
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    # The backfill is date-aware, so P8 is not quarantined: its later row determines its network.
    feb_rows = [
        (february, "G1", 1, 1, 0),
        (february, "G2", 1, 1, 0),
        (february, "G4", 0, 0, 1),
    ]
    assert_same_rows(
        backfill(memberships, records, tmp_path), [(january, "G1", 0, 1, 0), *feb_rows]
    )
    assert_same_rows(
        backfill(memberships.filter("false"), records, tmp_path, [january]), feb_rows
    )


def test_backfill_emits_deltas_only_on_change_dates(spark, tmp_path):
    periods = [("G1", "20200101", "99991231"), ("G2", "20240301", "20240331")]
    columns = ["pcn_code", "start_date", "end_date"]
    days = [date(2024, 1, 1) + timedelta(n) for n in range(300)]
    tables = write_tables(
        tmp_path,
        memberships=[
            dict(zip(columns, period), practice_code="P1") for period in periods
        ],
        supplier_records=[
            SUPPLIER_RECORD_ROWS[3] | {"extract_date": day} for day in days
        ],
    )
    timeline = build_timeline(
        *(tables.frame(spark, name) for name in ("memberships", "supplier_records"))
    )
    move_date = date(2024, 3, 1)
    return_date = date(2024, 4, 1)
    expected = [("G1", days[0], 1), ("G1", move_date, -1), ("G2", move_date, 1)]
    expected += [("G2", return_date, -1), ("G1", return_date, 1)]
    assert_same_rows(
        compute_count_deltas(timeline).select("pcn_code", "day", "n_emis"), expected
    )


def test_spelling_variants_share_a_pivot_column(spark, tmp_path):
    newer_records = [("P4", "T.P.P."), ("P1", "emis"), ("P2", "A.N. `Other`")]
    rows = SUPPLIER_RECORD_ROWS + [
        {"practice_code": code, "supplier_name": name} for code, name in newer_records
    ]
    tables = write_tables(tmp_path, memberships=MEMBERSHIP_ROWS, supplier_records=rows)
    pivoted_df = counts.pcn_counts_by_usual_name(spark, tables.dir)
    assert pivoted_df.columns == [
        "pcn_code",
        "A.N. `Other`",
        "EMIS",
        "TPP",
        "Unknown",
        "sub_icb",
    ]
    expected = [
        ("G1", 1, 1, 1, 0, "B1"),
        ("G2", 0, 1, 0, 0, "70F"),
        ("G4", 0, 0, 0, 1, None),
    ]
    assert_same_rows(pivoted_df, expected)


def test_pivot_adds_suffix_on_column_name_collision(spark):
    rows = [
        ("G1", name, "B1", n)
        for n, name in enumerate(["PCN_CODE", "EMIS", "emis", "emis"])
    ]
    schema = "pcn_code string, supplier string, sub_icb string, src_order int"
    pivoted_df = pivot_counts(spark.createDataFrame(rows, schema))
    assert pivoted_df.columns == [
        "pcn_code",
        "EMIS",
        "PCN_CODE_supplier",
        "emis_supplier",
        "sub_icb",
    ]
    assert_same_rows(pivoted_df, [("G1", 1, 1, 2, "B1")])
    with settings(spark, {"pivotMaxValues": 2}):
        capped_df = pivot_counts(spark.createDataFrame(rows, schema))
    assert tuple(capped_df.first()) == ("G1", 1, 1, "B1", {"emis": 2})


def test_cli_runs_batch_and_streaming_jobs(spark, example, tmp_path, capsys):
    with pytest.raises(counts.DuplicateMembershipError):
        main(["pcn_supplier_counts", example.dir, str(tmp_path / "counts"), "--strict"])
    main(["duplicate_current_memberships", example.dir, str(tmp_path / "duplicates")])
    result = spark.read.parquet(capsys.readouterr().out.strip() + "/result")
    assert_same_rows(result, [("P8", 2, 2, 9, 10)])

    write_rows(tmp_path / "memberships.parquet", "memberships", MEMBERSHIP_ROWS)
    write_rows(
        tmp_path / "supplier_records.parquet" / "1.parquet",
        "supplier_records",
        SUPPLIER_RECORD_ROWS,
    )
    main(["stream_pcn_supplier_counts", str(tmp_path), str(tmp_path / "live")])
    assert Store(spark, tmp_path / "live").read(COUNTS).count() == 4


def test_cli_runs_upserts_and_passes_dates(spark, example, tmp_path):
    main(["upsert_latest_supplier", example.dir, str(tmp_path / "latest")])
    latest_df = (
        Store(spark, tmp_path / "latest")
        .read(LATEST)
        .select("practice_code", "supplier")
    )
    assert_same_rows(latest_df, dict(SUPPLIER_RECORDS).items())

    main(
        [
            "pcn_counts_backfill",
            example.dir,
            str(tmp_path / "past"),
            "--dates",
            "2024-01-15",
        ]
    )
    snapshots = read_latest_snapshots(Store(spark, tmp_path / "past"))
    assert_same_rows(snapshots, [(date(2024, 1, 15), "G1", 0, 1, 0)])
