"""The jobs over raw bundles, against the same bundles worked out one by one."""

import csv
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest

from groupmix.operators.national_grid import to_national_grid
from groupmix.plans.bundles import contents, fallback, releases, reports
from groupmix.plans.bundles.inputs import decode_bundles
from groupmix.sources.store import Store
from tests.support.builders import build_simple_bundle, build_zip
from tests.support.plain_bundles import (
    ReferenceBundle,
    group_by_publisher,
    read_zip_entries,
    parse_polygons,
)
from tests.support.tables import assert_same_rows, to_tuples, write_tables


@pytest.fixture
def bundles(tables):
    return [ReferenceBundle(**row) for row in tables.rows("bundles")]


def test_archives_open_two_levels_deep(spark, tables, tmp_path):
    listed, unopened = [], []
    for row in tables.rows("bundles"):
        own = read_zip_entries(row["content"])
        nested = {
            name: read_zip_entries(data)
            for name, data in (own or {}).items()
            if name[-4:] == ".zip"
        }
        for container, files in {"": own, **nested}.items():
            place = (row["bundle_id"], container)
            unopened += [place] * (files is None)
            for name, data in (files or {}).items():
                listed.append((*place, name, len(data), sha256(data).hexdigest()))

    assert_same_rows(contents.archive_members(spark, tables.dir, tmp_path), listed)
    written = Store(spark, tmp_path).current()
    assert_same_rows(written.read("unopened"), unopened)
    assert written.read("entries").filter("sha2(content, 256) = sha256").count() == len(
        listed
    )


def test_inputs_are_located_by_name(spark, tables, bundles):
    expected = []
    for bundle in bundles:
        exact = {"workbook": "ePCN.xlsx", "shapes": "pcn_map.json"}
        matches = {
            role: [name] * (name in bundle.files) for role, name in exact.items()
        }
        for role, names in {"mapping": bundle.csv_names, **matches}.items():
            picked = (names[0], len(bundle.files[names[0]])) if names else (None, None)
            expected.append((bundle.id, role, len(names), *picked))
    assert_same_rows(contents.locate_bundle_inputs(spark, tables.dir), expected)


def test_csv_rows_keep_their_order(spark, tables, bundles, tmp_path):
    expected = [
        (bundle.id, number, code, name, area, supplier)
        for bundle in bundles
        for number, (code, supplier, name, area) in enumerate(bundle.csv or [], 1)
    ]
    assert_same_rows(contents.read_mapping_csv(spark, tables.dir, tmp_path), expected)
    assert _get_invalid_bundle_ids(spark, tmp_path) == {
        bundle.id for bundle in bundles if bundle.csv is None
    }


def test_sheet_rows_keep_their_order(spark, tables, bundles, tmp_path):
    expected = [
        (b.id, n, *row) for b in bundles for n, row in enumerate(b.sheet or [], 1)
    ]
    assert_same_rows(
        contents.read_membership_sheet(spark, tables.dir, tmp_path), expected
    )
    assert _get_invalid_bundle_ids(spark, tmp_path) == {
        bundle.id for bundle in bundles if bundle.sheet is None
    }


def test_features_stay_whatever_their_geometry(spark, tables, bundles, tmp_path):
    def summary(geometry):
        if not (parts := parse_polygons(geometry)):
            return (None,) * 6
        rings = [ring for rings in parts for ring in rings]
        sizes = (0, 0) if geometry["type"] == "Point" else (len(parts), len(rings))
        return geometry["type"], *sizes, sum(map(len, rings)), *map(float, rings[0][0])

    expected = [
        (bundle.id, number, code, name, *summary(geometry))
        for bundle in bundles
        for number, (code, name, geometry) in enumerate(bundle.shapes or [], 1)
    ]
    assert_same_rows(
        contents.read_feature_collections(spark, tables.dir, tmp_path), expected
    )
    assert _get_invalid_bundle_ids(spark, tmp_path) == {
        bundle.id for bundle in bundles if bundle.shapes is None
    }
    assert (
        Store(spark, tmp_path)
        .current()
        .read("features")
        .filter("shape.srid != 4326")
        .isEmpty()
    )


def test_status_names_the_first_failed_check(spark, tables, bundles):
    expected = [
        (
            b.id,
            b.publisher,
            b.status,
            *((len(b.current), *b.totals) if b.accepted else [None] * 4),
        )
        for b in bundles
    ]
    assert_same_rows(reports.bundle_run_status(spark, tables.dir), expected)


def test_each_accepted_bundle_gets_its_own_report(spark, tables, bundles, tmp_path):
    cells = [
        (
            bundle.id,
            network,
            supplier,
            bundle.counts[network, supplier],
            bundle.parents[network],
        )
        for bundle in bundles
        for network in bundle.networks
        for supplier in bundle.suppliers
    ]
    assert_same_rows(reports.bundle_supplier_counts(spark, tables.dir, tmp_path), cells)

    written = Store(spark, tmp_path).current()
    rejected = [(bundle.id, bundle.status) for bundle in bundles if not bundle.accepted]
    assert_same_rows(written.read("rejected").drop("detail"), rejected)
    files = {}
    for file in Path(written.path("reports")).iterdir():
        with file.open(encoding="utf-8", newline="") as text:
            files[file.name] = list(csv.reader(text))
    assert files == {
        f"{bundle.id}.csv": bundle.report for bundle in bundles if bundle.accepted
    }


def test_layers_hold_the_counted_features(spark, tables, bundles, tmp_path):
    mapped = [
        (
            bundle,
            number,
            code,
            [p for rings in parse_polygons(shape) or [] for r in rings for p in r],
        )
        for bundle in bundles
        for number, (code, _, shape) in enumerate(bundle.shapes or [], 1)
        if code in bundle.networks
    ]
    corners = {
        tuple(map(float, point * 2)) for *_, points in mapped for point in points
    }
    both = spark.createDataFrame(
        list(corners), "lon double, lat double, x double, y double"
    )
    grid = {(lon, lat): (x, y) for lon, lat, x, y in to_tuples(to_national_grid(both))}
    expected = []
    for bundle, number, code, points in mapped:
        emis = bundle.counts[code, "EMIS"]
        tpp = bundle.counts[code, "TPP"]
        share = emis / (emis + tpp) if emis + tpp else None
        color = None if share is None else min(int(256 * share), 255)
        axes = list(zip(*map(grid.get, points))) or [[None], [None]]
        expected.append((bundle.id, number, code, emis, tpp, share, color))
        expected[-1] += (*map(min, axes), *map(max, axes))
    assert_same_rows(reports.bundle_map_layer(spark, tables.dir, tmp_path), expected)

    written = Store(spark, tmp_path).current()
    assert_same_rows(
        written.read("totals"), [(b.id, *b.totals) for b in bundles if b.accepted]
    )
    without = {(bundle.id,) for bundle in bundles} - {row[:1] for row in expected}
    assert_same_rows(written.read("without_layer").select("bundle_id"), without)
    wrong = "shape.srid != 27700 OR (color.alpha = 0) != (emis_proportion IS NULL)"
    assert written.read("layer").filter(wrong).isEmpty()


def test_changes_between_accepted_bundles(spark, tables, bundles):
    expected = [
        (new.id, *cell, new.publisher, old.id, old.counts[cell], new.counts[cell])
        for series in group_by_publisher(
            bundle for bundle in bundles if bundle.accepted
        )
        for old, new in pairwise(series)
        for cell in old.counts | new.counts
        if old.counts[cell] != new.counts[cell]
    ]
    assert_same_rows(releases.release_count_changes(spark, tables.dir), expected)


def test_header_drift_between_parsed_files(spark, tables, bundles):
    expected = []
    for role in ("sheet", "csv"):
        for series in group_by_publisher(
            b for b in bundles if b.grids[role].headers is not None
        ):
            for old, new in pairwise(series):
                before, after = old.grids[role].headers, new.grids[role].headers
                expected += [
                    (new.id, role, header, "added", old.id) for header in after - before
                ]
                expected += [
                    (new.id, role, header, "removed", old.id)
                    for header in before - after
                ]
    assert_same_rows(releases.source_header_drift(spark, tables.dir), expected)


def test_unusable_inputs_fall_back_to_the_last_usable(spark, tables, bundles):
    expected = []
    for role in ("sheet", "csv", "shapes"):
        for series in group_by_publisher(bundles):
            source = (None, None)
            for bundle in series:
                origin = "missing" if source[0] is None else "fallback"
                if getattr(bundle, role) is not None:
                    origin = "own"
                    source = (bundle.id, len(getattr(bundle, role)))
                expected.append((bundle.id, role, origin, *source))
    assert_same_rows(fallback.missing_input_fallback(spark, tables.dir), expected)


def test_substituted_inputs_give_the_totals_of_a_bundle_made_of_them(
    spark, tables, bundles
):
    expected = []
    for series in group_by_publisher(bundles):
        usable = {}
        for bundle in series:
            names = {
                "sheet": ["ePCN.xlsx"],
                "csv": bundle.csv_names,
                "shapes": ["pcn_map.json"],
            }
            for role in (role for role in names if getattr(bundle, role) is not None):
                usable[role] = (bundle.id, names[role][0], bundle.files[names[role][0]])
            mended = ReferenceBundle(build_zip(*[file for _, *file in usable.values()]))
            status = (
                "damaged" if bundle.damaged and "sheet" not in usable else mended.status
            )
            figures = (
                (len(mended.current), *mended.totals) if mended.accepted else [None] * 4
            )
            sources = [usable.get(role, [bundle.id])[0] for role in names]
            expected.append((bundle.id, bundle.publisher, status, *figures, *sources))
    assert_same_rows(fallback.bundle_status_with_fallback(spark, tables.dir), expected)


def test_the_jobs_agree_on_a_bundle_of_many_parts(spark, tmp_path, monkeypatch):
    for module in ("sources.archives", "plans.bundles.inputs"):
        monkeypatch.setattr(f"groupmix.{module}.PART_BYTES", 1500)
        monkeypatch.setattr(f"groupmix.{module}.HELD_BYTES", 4000)
    practices = [
        (f"P{n}", f"N{n % 70}", ["EMIS", "TPP"][n % 3 == 0]) for n in range(300)
    ]
    sound = build_simple_bundle(*practices)
    without_csv = build_zip(*list(read_zip_entries(sound).items())[1:])
    given = [sound, without_csv, build_simple_bundle(*practices, practices[0])]
    tables = write_tables(
        tmp_path, bundles=[{"content": c, "publisher_id": 1} for c in given]
    )
    assert decode_bundles(tables.frame(spark, "bundles")).count() > 30

    bundles = [ReferenceBundle(**row) for row in tables.rows("bundles")]
    assert [bundle.status for bundle in bundles] == [
        "ok",
        "no_csv",
        "duplicate_practice",
    ]
    test_status_names_the_first_failed_check(spark, tables, bundles)
    test_each_accepted_bundle_gets_its_own_report(
        spark, tables, bundles, tmp_path / "reports"
    )
    test_sheet_rows_keep_their_order(spark, tables, bundles, tmp_path / "sheets")
    test_features_stay_whatever_their_geometry(
        spark, tables, bundles, tmp_path / "features"
    )
    test_substituted_inputs_give_the_totals_of_a_bundle_made_of_them(
        spark, tables, bundles
    )

    shapes = read_zip_entries(sound)["pcn_map.json"]
    is_shapes = "bundle_id = 1 AND member = 'pcn_map.json'"
    listed = contents.archive_members(spark, tables.dir, tmp_path / "files").filter(
        is_shapes
    )
    assert_same_rows(
        listed, [(1, "", "pcn_map.json", len(shapes), sha256(shapes).hexdigest())]
    )
    parts = Store(spark, tmp_path / "files").current().read("entries").filter(is_shapes)
    assert b"".join(row.content for row in parts.orderBy("part").collect()) == shapes


def _get_invalid_bundle_ids(spark, output_dir) -> set[int]:
    listed = (
        Store(spark, output_dir).current().read("unusable").filter("reason IS NOT NULL")
    )
    return {row.bundle_id for row in listed.collect()}
