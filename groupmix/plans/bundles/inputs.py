"""Decode a bundle's three inputs: the membership sheet, the mapping CSV and the shapes.

Decoding needs no shuffle, and a corrupt bundle cannot affect another. A bundle's records are
streamed into *parts* of bounded size, one row per part, so its uncompressed size is not limited;
most bundles fit in one part. Bundle-level metadata is denormalised onto every part, so records
can be filtered on it without a join.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.geojson import parse_feature
from groupmix.functions.sql import pushdown_barrier
from groupmix.operators.partitions import repartition_if_small
from groupmix.sources.archives import (
    HELD_BYTES,
    PART_BYTES,
    ArchiveMember,
    open_members,
    select_member,
    unpack_rows,
)
from groupmix.sources.feature_files import iter_feature_json
from groupmix.sources.tables import read_table
from groupmix.sources.tabular import select_by_header, iter_csv_rows
from groupmix.sources.workbooks import MissingSheetError, iter_sheet_rows

# File, sheet and column names used by the publishers.
WORKBOOK_FILE = "ePCN.xlsx"
MAPPING_FILES = "gp-reg-pat-prac-map*.csv"
SHAPES_FILE = "pcn_map.json"
SHEET_NAME = "PCN Core Partner Details"
SHEET_HEADERS = {
    "practice_code": "Partner\nOrganisation\nCode",
    "pcn_code": "PCN Code",
    "sub_icb": "Practice\nParent\nSub ICB Loc Code",
    "end_date": "Practice to PCN\nRelationship\nEnd Date",
}
CSV_HEADERS = {
    "practice_code": "PRACTICE_CODE",
    "practice_name": "PRACTICE_NAME",
    "sub_icb": "SUB_ICB_CODE",
    "supplier_name": "SUPPLIER_NAME",
}
OPTIONAL_CSV_COLUMNS = ("practice_name", "sub_icb")

ROLES = ("sheet", "csv", "shapes")

# Sort keys that order a publisher's bundles chronologically.
RELEASE_ORDER = ("created_at", "bundle_id")
RELEASE_COLUMNS = ("publisher_id", *RELEASE_ORDER)

_FILE_PATTERNS = {"sheet": WORKBOOK_FILE, "csv": MAPPING_FILES, "shapes": SHAPES_FILE}
_OPTIONAL_HEADERS = {CSV_HEADERS[name] for name in OPTIONAL_CSV_COLUMNS}

_METADATA_FIELDS = {
    "problem": pa.string(),
    "headers": pa.list_(pa.string()),
    "count": pa.int64(),
}
_SHEET_METADATA_FIELDS = {"n_current": pa.int64(), "n_practices": pa.int64()}

# Approximate per-record overhead in bytes, excluding the record's text.
_RECORD_BYTES = 64

# (offset of the first record, records, approximate size in bytes)
_Chunk = tuple[int, list, int]


def read_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bundles table, repartitioning it for parallelism if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "bundles"), "bundle_id")


def decode_bundles(
    bundles: DataFrame, roles: Sequence[str] = ROLES, all_columns: bool = False
) -> DataFrame:
    """Decode each bundle's ``content`` into one or more rows, numbered by ``part`` from 0.

    Every row carries metadata for each whole input: ``<role>_problem``, which is null if the input
    is usable and otherwise ``damaged``, ``absent``, ``unreadable``, ``missing_sheet`` or
    ``missing_headers``; ``<role>_headers`` if it could be parsed; and the record count
    ``<role>_count`` if it is usable. ``<role>_rows`` holds this part's records, starting at offset
    ``<role>_before``. The CSV's optional columns, which no report uses, are included only if
    ``all_columns`` is set.
    """
    excluded_columns = () if all_columns else OPTIONAL_CSV_COLUMNS
    csv_headers = {
        name: header
        for name, header in CSV_HEADERS.items()
        if name not in excluded_columns
    }
    headers_by_role = {"sheet": SHEET_HEADERS, "csv": csv_headers, "shapes": {}}

    def decode_bundle(content: bytes | None) -> Iterator[tuple[dict, int]]:
        members, unopened = open_members(content)
        bundle_metadata, chunks_by_role = {}, []
        for role in roles:
            member = None if unopened else select_member(members, _FILE_PATTERNS[role])
            metadata, chunks = {"problem": "damaged" if unopened else "absent"}, []
            if member:
                metadata, chunks = _read_input(
                    member, role, list(headers_by_role[role].values())
                )
            bundle_metadata |= {
                f"{role}_{name}": value for name, value in metadata.items()
            }
            chunks_by_role.append(chunks)
        for part, (_, *part_chunks) in enumerate(
            zip_longest([0], *chunks_by_role, fillvalue=(0, None, 0))
        ):
            row = bundle_metadata | {"part": part}
            for role, (offset, records, _) in zip(roles, part_chunks):
                row |= {f"{role}_before": offset, f"{role}_rows": records}
            yield row, sum(size for _, _, size in part_chunks)

    fields = {"part": pa.int32()}
    for role in roles:
        record_fields = dict.fromkeys(headers_by_role[role], pa.string())
        role_fields = (
            _METADATA_FIELDS
            | (_SHEET_METADATA_FIELDS if role == "sheet" else {})
            | {"before": pa.int32()}
        )
        role_fields["rows"] = pa.list_(
            pa.struct(record_fields) if record_fields else pa.string()
        )
        fields |= {
            f"{role}_{name}": data_type for name, data_type in role_fields.items()
        }
    return unpack_rows(bundles, decode_bundle, pa.struct(fields))


def get_bundle_summaries(decoded: DataFrame) -> DataFrame:
    """Return one metadata row per bundle, without its records."""
    record_columns = [f"{role}_{name}" for role in ROLES for name in ("before", "rows")]
    return decoded.filter("part = 0").drop("part", *record_columns)


def explode_input_rows(
    decoded: DataFrame, role: str, keys: Sequence[str] = ("bundle_id",)
) -> DataFrame:
    """Explode usable sheets or CSV files into one row per record, with a 1-based ``row_no``."""
    rows = decoded.selectExpr("*", f"posexplode({role}_rows) AS (place, fields)")
    return rows.selectExpr(*keys, f"{role}_before + place + 1 AS row_no", "fields.*")


def explode_input_features(
    decoded: DataFrame, keys: Sequence[str] = ("bundle_id",)
) -> DataFrame:
    """Explode usable GeoJSON files into one row per feature.

    Each row has a 1-based ``feature_no``, ``code``, ``name``, ``properties`` and ``geometry``.
    """
    raw_features = decoded.selectExpr(
        *keys, "shapes_before", "posexplode(shapes_rows) AS (place, text)"
    )
    return raw_features.withColumn(
        "feature", pushdown_barrier(parse_feature("text"))
    ).selectExpr(
        *keys,
        "shapes_before + place + 1 AS feature_no",
        "feature.properties['code'] AS code",
        "feature.properties['name'] AS name",
        "feature.*",
    )


def find_unusable_inputs(decoded: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Return ``(bundle_id, role, reason)`` for each unusable input."""
    problem_exprs = ", ".join(f"'{role}', {role}_problem" for role in roles)
    unpivot_expr = f"stack({len(roles)}, {problem_exprs}) AS (role, reason)"
    return (
        get_bundle_summaries(decoded)
        .selectExpr("bundle_id", unpivot_expr)
        .filter("reason IS NOT NULL")
    )


def with_status(decoded: DataFrame) -> DataFrame:
    """Add ``status``: the first validation check that a bundle fails, or ``ok``.

    The sheet is always validated, including for duplicate practice codes among current rows, with
    nulls treated as equal. The other inputs are validated only if they were decoded.
    """

    def is_unusable_sql(role: str) -> str:
        return (
            f"{role}_problem IS NOT NULL"
            if f"{role}_problem" in decoded.columns
            else "false"
        )

    status_expr = f"""
        CASE
            WHEN sheet_problem = 'damaged' THEN 'damaged'
            WHEN {is_unusable_sql("sheet")} THEN 'no_sheet'
            WHEN {is_unusable_sql("csv")} THEN 'no_csv'
            WHEN sheet_n_practices < sheet_n_current THEN 'duplicate_practice'
            WHEN {is_unusable_sql("shapes")} THEN 'no_shapes'
            ELSE 'ok'
        END AS status"""
    return decoded.selectExpr("*", status_expr)


def _read_input(
    member: ArchiveMember, role: str, selected_headers: list[str]
) -> tuple[dict, Iterable[_Chunk]]:
    """Return an input's metadata and record chunks. An input too large to buffer is read twice."""
    metadata = {"count": 0, "n_current": 0}
    buffered_chunks = []
    n_bytes = 0
    practice_codes = set()
    try:
        headers, chunks = _open_input(member, role, selected_headers)
        for offset, records, size in chunks:
            if (n_bytes := n_bytes + size) <= HELD_BYTES:
                buffered_chunks.append((offset, records, size))
            metadata["count"] += len(records)
            if role == "sheet":
                current_codes = [
                    code for code, *_, end_date in records if end_date is None
                ]
                metadata["n_current"] += len(current_codes)
                practice_codes.update(current_codes)
    except MissingSheetError:
        return {"problem": "missing_sheet"}, []
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise in ZIP, XML, CSV, JSON or text decoding; don't fail the task.
        return {"problem": "unreadable"}, []
    if set(selected_headers) - _OPTIONAL_HEADERS - set(headers):
        return {"problem": "missing_headers", "headers": headers}, []
    metadata |= {"headers": headers, "n_practices": len(practice_codes)}
    return metadata, (
        buffered_chunks
        if n_bytes <= HELD_BYTES
        else _open_input(member, role, selected_headers)[1]
    )


def _open_input(
    member: ArchiveMember, role: str, selected_headers: list[str]
) -> tuple[list[str], Iterator[_Chunk]]:
    if role == "shapes":
        return [], _chunk_records(
            (text, len(text)) for text in iter_feature_json(member.open())
        )
    rows = (
        iter_sheet_rows(member.open(), SHEET_NAME)
        if role == "sheet"
        else iter_csv_rows(member.open())
    )
    headers, records = select_by_header(rows, selected_headers)
    return headers, _chunk_records(
        (fields, sum(map(len, filter(None, fields)))) for fields in records
    )


def _chunk_records(sized_records: Iterator[tuple[object, int]]) -> Iterator[_Chunk]:
    offset, records, size = 0, [], 0
    for record, n_chars in sized_records:
        records.append(record)
        if (size := size + n_chars + _RECORD_BYTES) >= PART_BYTES:
            yield offset, records, size
            offset = offset + len(records)
            records = []
            size = 0
    if records:
        yield offset, records, size
