"""Helpers for writing Parquet input tables and comparing query results."""

import math
from datetime import UTC, datetime
from itertools import count, repeat
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_ID = pa.int64()
_TEXT = pa.string()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_PRACTICE_FIELDS = dict.fromkeys(
    ["practice_code", "practice_name", "pcn_code", "sub_icb"], _TEXT
)
_FETCH_ATTEMPT_FIELDS = {"url": _TEXT, "fetched_at": _TIME, "status": _INT}
SCHEMAS = {
    "supplier_records": {
        "src_order": _ID,
        "loaded_at": _TIME,
        "extract_date": pa.date32(),
    }
    | _PRACTICE_FIELDS
    | {"supplier_name": _TEXT, "list_size": _INT},
    "memberships": {
        "src_order": _ID,
        **_PRACTICE_FIELDS,
        "start_date": _TEXT,
        "end_date": _TEXT,
    },
    "pcn_features": {
        "feature_id": _ID,
        "code": _TEXT,
        "name": _TEXT,
        "geometry": _TEXT,
    },
    "premises": {"premises_id": _ID, "practice_code": _TEXT}
    | dict.fromkeys(["lon", "lat"], pa.float64()),
    "areas": dict.fromkeys(
        ["sub_icb", "sub_icb_name", "icb_code", "region_code"], _TEXT
    ),
    "publishers": {"publisher_id": _ID}
    | dict.fromkeys(["index_url", "workbook_url", "shapes_url"], _TEXT),
    "crawl_pages": {"page_id": _ID, **_FETCH_ATTEMPT_FIELDS, "html": _TEXT},
    "downloads": {"download_id": _ID, **_FETCH_ATTEMPT_FIELDS}
    | {"given_name": _TEXT, "content_disposition": _TEXT, "body": pa.binary()},
    "bundles": {
        "bundle_id": _ID,
        "publisher_id": _ID,
        "created_at": _TIME,
        "content": pa.binary(),
    },
}
DEFAULT_TIMESTAMP = datetime(2024, 12, 1, tzinfo=UTC)


class InputTables:
    """A directory of Parquet input tables, readable through DuckDB, Spark or as Python dicts."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def sql(self, query: str) -> pa.Table:
        return self._database.sql(query).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    def frame(self, spark, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.dir}/{name}.parquet")


def write_tables(folder: Path, **rows: list[dict]) -> InputTables:
    """Write every input table to ``folder``. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, []))
    return InputTables(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet. Missing IDs auto-increment; missing timestamps use a fixed default."""
    schema = SCHEMAS[table_name]
    filled_rows = [dict(row) for row in rows]
    for name, data_type in schema.items():
        if data_type is _ID:
            defaults = count(max((row.get(name, 0) for row in rows), default=0) + 1)
        else:
            defaults = repeat(DEFAULT_TIMESTAMP if data_type is _TIME else None)
        for row, default in zip(filled_rows, defaults):
            row.setdefault(name, default)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, pa.schema(schema)), path)


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any collection of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance.

    Column names and types must also match when comparing a DataFrame with an Arrow table.
    """
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert _get_column_types(actual) == _get_column_types(expected)
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    reprs = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    floats = [value for value in row if isinstance(value, float)]
    return reprs, [round(value, 4) for value in floats], floats


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
