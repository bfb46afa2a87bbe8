"""Tests for file readers and writers, the versioned store and the shared folder."""

import csv
import json
import random
from io import BytesIO, StringIO
from pathlib import Path
from unittest.mock import Mock

import pytest

from groupmix.plans.bundles.inputs import CSV_HEADERS
from groupmix.plans.reports.mapping_files import (
    NUMBERED_HEADERS,
    latest_in_csv_folder,
    salvage_csv_folder,
)
from groupmix.sources import store as store_module
from groupmix.sources.csv_files import (
    read_csv_folder,
    read_raw_records,
    write_csv_folder,
    write_single_file,
)
from groupmix.sources.feature_files import iter_feature_json
from groupmix.sources.files import read_files, write_files
from groupmix.sources.folders import get_shared_folder
from groupmix.sources.staging import stage
from groupmix.sources.store import Store, Table
from groupmix.sources.tables import MissingColumnsError
from groupmix.sources.tabular import iter_csv_rows
from groupmix.sources.workbooks import iter_sheet_rows
from tests.support.builders import SHEET_NAME, build_workbook, build_zip
from tests.support.plain_bundles import read_zip_entries
from tests.support.plans import settings, work_done
from tests.support.stops import stopped_before_commit
from tests.support.tables import assert_same_rows, to_tuples


def generate_csv_edge_cases(n: int) -> list[str]:
    """Generate synthetic strings from characters that commonly break CSV parsing."""
    rng = random.Random(8)
    characters = 'ab ,"\r\n\\#é\t\ufeff\x00'
    return ["".join(rng.choices(characters, k=rng.randrange(1, 6))) for _ in range(n)]


def test_csv_folder_round_trip_preserves_values_and_order(spark, tmp_path):
    texts = [*generate_csv_edge_cases(3000), "0902", "425E1", "x" * 100_000]
    rows = [*zip(texts, reversed(texts)), ("NA", ""), (None, "null")]
    numbered_rows = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(numbered_rows, "n int, a string, b string")
    folder = str(tmp_path / "csv")
    headers = {"a": "First", "b": "Second"}
    write_csv_folder(df.repartition(5), folder, headers, ["n"], n_files=12)

    result_df = read_csv_folder(spark, folder, {"b": "Second", "a": "First"}).orderBy(
        "src_order"
    )
    assert to_tuples(result_df.select("a", "b")) == [
        *rows[:-2],
        (None, None),
        (None, None),
    ]
    with pytest.raises(MissingColumnsError, match="Third"):
        read_csv_folder(spark, folder, {"c": "Third"})


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    code, name, area, supplier = CSV_HEADERS.values()
    files = {
        "b late.csv": [
            [supplier, "NOTES", area, name, code],
            ["TPP", "", "0902", "New", "A"],
        ],
        "a early.csv": [
            [code, name, area, supplier],
            ["A", "Old", "1", "EMIS"],
            ["B", "x"],
        ],
        "c empty.csv": [],
    }
    for file_name, rows in files.items():
        with open(
            tmp_path / file_name, "w", encoding="utf-8-sig", newline=""
        ) as stream:
            csv.writer(stream).writerows(rows)
    expected = [("A", 2, "New", "0902", "TPP"), ("B", 1, "x", None, None)]
    assert_same_rows(latest_in_csv_folder(spark, str(tmp_path)), expected)


def test_large_multiline_csv_with_stray_quotes_is_read_in_splits(spark, tmp_path):
    rng = random.Random(9)
    names = [
        '"St Mary" Surgery',
        '5" Lane',
        '"a\r\n""b"",\n\nc"',
        '"\n"',
        '",\n,"',
        "a",
        '""x"',
    ]
    text = "\r\nCODE,NAME\r\n" + "".join(
        f"{n},{rng.choice(names)}\r\n" for n in range(900)
    )
    (tmp_path / "large.csv").write_bytes(text.encode())
    with settings(spark, {"files.maxPartitionBytes": 300}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
        df = read_csv_folder(spark, str(tmp_path), {"code": "CODE", "name": "NAME"})
    expected = to_tuples(csv.reader(StringIO(text, newline="")))[2:]
    assert to_tuples(df.orderBy("src_order").select("code", "name")) == expected


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    text = 'CODE,NAME\n0,"a\nb"\n' + "".join(f'{n},"a"\n' for n in range(1, 5000))
    (tmp_path / "large.csv").write_text(text)
    conf = {"files.maxPartitionBytes": 9000, "execution.arrow.maxRecordsPerBatch": 2}
    with settings(spark, conf | {"autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        rows = read_csv_folder(
            spark, str(tmp_path), {"code": "CODE", "name": "NAME"}
        ).collect()
    rows.sort(key=lambda row: row.src_order)
    assert [row[:2] for row in rows] == [("0", "a\nb")] + [
        (str(n), "a") for n in range(1, 5000)
    ]
    assert metrics.shuffled_rows < 100


def test_malformed_lines_are_quarantined_without_affecting_others(spark, tmp_path):
    # These lines are synthetic and deliberately malformed.
    lines = [
        '1,A,"St Mary" Surgery,TPP',
        '2,B,"Open,TPP',
        '3,C,"a"", b",NA',
        '4,D,"a",b",TPP',
        "5",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join([",".join(NUMBERED_HEADERS.values()), *lines])
    )
    expected = [(1, "ok", "A", "St Mary Surgery", "TPP"), (3, "ok", "C", 'a", b', None)]
    expected += [
        (*row, *[None] * 3)
        for row in [(2, "unclosed_quote"), (4, "too_long"), (5, "ok")]
    ]
    assert_same_rows(
        salvage_csv_folder(spark, str(tmp_path / "in"), tmp_path / "out"), expected
    )
    quarantine_df = Store(spark, tmp_path / "out").current().read("quarantine")
    assert_same_rows(
        quarantine_df, [(2, "unclosed_quote", lines[1]), (4, "too_long", lines[3])]
    )


def test_multiline_records_round_trip_across_splits(spark, tmp_path):
    quoted = [
        '"' + text.replace('"', '""') + '"'
        for text in generate_csv_edge_cases(600) + ["x\n" * 900]
    ]
    records = list(
        enumerate(f"{n},{text}" for n, text in enumerate(quoted + quoted[:9]))
    )
    path = tmp_path / "report.csv"
    path.write_text("an older and much longer report\n" * 9000)
    df = spark.createDataFrame(records, "n long, record string").repartition(4)
    conf = {
        "adaptive.coalescePartitions.enabled": False,
        "files.maxPartitionBytes": 500,
    }
    with settings(spark, conf):
        write_single_file(df, str(path), ["n"])
        assert_same_rows(read_raw_records(spark, str(path)), records)
    assert path.read_bytes() == "".join(f"{record}\n" for _, record in records).encode()


def test_write_files_concatenates_chunks_and_rejects_path_traversal(spark, tmp_path):
    folder = str(tmp_path / "a b%20c")
    schema = "file_name string, content string"
    chunks_df = spark.createDataFrame(
        [("a.gz", "1"), ("a.gz", "2"), ("b", "3")], schema
    )
    write_files(chunks_df.coalesce(1), folder)
    assert_same_rows(read_files(spark, folder), [("a.gz", b"12"), ("b", b"3")])
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(spark.createDataFrame([("../c", "4")], schema), folder)
    assert sorted(file.name for file in Path(folder).iterdir()) == ["a.gz", "b"]


def test_reads_all_rows_of_large_sheet():
    rows = [(f"P{n}", None, n) for n in range(5000)]
    expected = [{"A": code, "Z": str(number)} for code, _, number in rows]
    assert (
        list(iter_sheet_rows(BytesIO(build_workbook(rows)), SHEET_NAME))[1:] == expected
    )


def test_missing_cell_address_is_inferred_from_previous_cell():
    entries = read_zip_entries(build_workbook([], header=("a", None, "z", "aa", "ab")))
    for address in (b"A1", b"AA1", b"AB1"):
        sheet = entries["xl/worksheets/sheet1.xml"]
        entries["xl/worksheets/sheet1.xml"] = sheet.replace(b' r="%s"' % address, b"")
    (row,) = iter_sheet_rows(BytesIO(build_zip(*entries.items())), SHEET_NAME)
    assert row == {"A": "a", "Z": "z", "AA": "aa", "AB": "ab"}


def test_csv_reader_tolerates_stray_quotes_and_rejects_unclosed_quotes():
    rows = iter_csv_rows(BytesIO(b'A,"St Mary" Surgery,5" Lane\n\n"x\ny"'))
    assert list(rows) == [{0: "A", 1: "St Mary Surgery", 2: '5" Lane'}, {0: "x\ny"}]
    with pytest.raises(csv.Error):
        list(iter_csv_rows(BytesIO(b'A,"St Mary\nB,TPP\n')))


@pytest.mark.parametrize("read_chars", [1, 7, 1000])
def test_feature_streaming_is_independent_of_buffer_size(read_chars, monkeypatch):
    monkeypatch.setattr("groupmix.sources.feature_files._READ_CHARS", read_chars)
    features = [{"name": 'é\\"]' * n, "at": [-1.5e-7, n]} for n in range(30)] + [
        None,
        12345.678,
    ]
    text = json.dumps({"crs": {"features": []}, "features": features, "n": 1}, indent=1)
    assert [
        *map(json.loads, iter_feature_json(BytesIO(text.encode("utf-8-sig"))))
    ] == features
    invalid_docs = [
        text[:-1],
        f"{text}x",
        "",
        "[]",
        "{}",
        '{"features": {}}',
        '{"features": [1,]}',
    ]
    for doc in [*invalid_docs, '{"features": [NaN]}', '{1: 2, "features": []}']:
        with pytest.raises(ValueError):
            list(iter_feature_json(BytesIO(doc.encode())))


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish(numbers=spark.range(1))
    with stopped_before_commit():
        store.publish(numbers=spark.range(2))
    assert store.current().read("numbers").count() == 1
    store.publish(numbers=spark.range(3))
    assert (store.current().number, store.current().read("numbers").count()) == (2, 3)


def test_concurrent_writers_are_rejected(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(RuntimeError, match="Another run"), store.new_version():
        store.publish(numbers=spark.range(1))
    assert len(store.versions()) == 1


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "FULL_COPY_EVERY", 3)
    store = Store(spark, tmp_path)
    table = Table("stock", "item string, n int", keys=("item",))
    stock = {}
    for changes in [
        {"a": 1, None: 1},
        {"a": 0, "b": 2},
        {"c": 3},
        {"a": 4, None: 0},
        {},
        {"b": 0},
    ]:
        with store.new_version() as version:
            changes_df = spark.createDataFrame(
                list(changes.items()), table.schema
            ).coalesce(1)
            store.merge(version, table, changes_df, remove_if="n = 0")
        stock |= changes
        assert_same_rows(store.read(table), [item for item in stock.items() if item[1]])
    assert len(store.read(table).inputFiles()) == 1


def test_staged_tables_are_written_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(shared_uri) for file in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
