"""Read and write ZIP archives in binary columns. Members are streamed, never extracted to disk."""

import hashlib
import io
import warnings
import zipfile
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from groupmix.functions.sql import quote_literal

# Approximate limit on uncompressed bytes per value. Parquet readers batch thousands of rows.
PART_BYTES = 32 << 10

# Approximate limit on uncompressed bytes that a task buffers, per file or per output batch.
HELD_BYTES = 8 << 20

_ENTRY_TYPE = pa.struct(
    {
        "container": pa.string(),
        "member": pa.string(),
        "entry_no": pa.int32(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "part": pa.int32(),
        "content": pa.binary(),
    }
)


class ArchiveMember(NamedTuple):
    """An archived file with a verified checksum. ``container`` is empty for the outer archive."""

    container: str
    archive: zipfile.ZipFile
    info: zipfile.ZipInfo
    sha256: str

    def open(self) -> BinaryIO:
        # Seeking backwards in a compressed file decompresses it again, so buffer small files.
        if self.info.file_size <= HELD_BYTES:
            return io.BytesIO(self.archive.read(self.info))
        return self.archive.open(self.info)


def expand_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Explode each ``content`` archive into a row per file, expanding ``*.zip`` one level deep.

    Adds ``container, member, n_bytes, sha256``, and ``entry_no`` in extraction order. A file's
    ``content`` may be split across several rows, numbered by ``part`` from 0. An unreadable archive
    produces one row with a null ``member``.
    """

    def iter_entries(content: bytes | None) -> Iterator[tuple[dict, int]]:
        members, unreadable_containers = open_members(content)
        yield from (
            ({"container": container, "part": 0}, 0)
            for container in unreadable_containers
        )
        for entry_no, member in enumerate(members):
            metadata = (
                member.container,
                member.info.filename,
                entry_no,
                member.info.file_size,
            )
            entry = dict(zip(_ENTRY_TYPE.names, (*metadata, member.sha256, 0)))
            if not with_content:
                yield entry, 0
                continue
            with member.open() as file:
                for part in range(max(-(-member.info.file_size // PART_BYTES), 1)):
                    chunk = file.read(PART_BYTES)
                    yield entry | {"part": part, "content": chunk}, len(chunk)

    return unpack_rows(archives, iter_entries, _ENTRY_TYPE)


def unpack_rows(
    archives: DataFrame,
    unpack: Callable[[bytes | None], Iterator[tuple[dict, int]]],
    row_type: pa.StructType,
) -> DataFrame:
    """Flat-map ``unpack`` over ``content``, replacing that column with the fields of ``row_type``.

    ``unpack`` yields ``(row, size_in_bytes)`` pairs. The sizes are used to limit each output batch.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, content in enumerate(batch["content"]):
                for row, size in unpack(content.as_py()):
                    source_indices.append(source_index)
                    rows.append(row)
                    if (buffered_bytes := buffered_bytes + size + 100) >= HELD_BYTES:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough_cols = batch.drop_columns("content").take(source_indices).columns
        return pa.record_batch(
            [*passthrough_cols, *pa.array(rows, row_type).flatten()], names=schema.names
        )

    schema = StructType([*archives.drop("content").schema, *from_arrow_type(row_type)])
    return archives.mapInArrow(unpack_batches, schema)


def open_members(content: bytes | None) -> tuple[list[ArchiveMember], list[str]]:
    """Return an archive's members (outer, then nested) and the names of unreadable containers."""
    outer_members = _verified("", lambda: io.BytesIO(content))
    members_by_container = {"": outer_members}
    for member in outer_members or ():
        if member.info.filename.endswith(".zip"):
            members_by_container[member.info.filename] = _verified(
                member.info.filename, member.open
            )
    members = [
        member for files in members_by_container.values() for member in files or ()
    ]
    return members, [
        name for name, files in members_by_container.items() if files is None
    ]


def select_member(members: list[ArchiveMember], pattern: str) -> ArchiveMember | None:
    """Return the member whose name matches a ``*`` glob, ignoring any inside a directory.

    If several names match, use the first in sort order. For duplicate names, use the last extracted.
    """
    by_name = {
        m.info.filename: m for m in members if "/" not in m.container + m.info.filename
    }
    return by_name.get(
        min((name for name in by_name if fnmatchcase(name, pattern)), default=None)
    )


def is_candidate_sql(pattern: str) -> str:
    """Build a SQL predicate for expanded archive rows that :func:`select_member` would consider."""
    like_pattern = (
        pattern.replace("\\", "\\\\")
        .replace("%", r"\%")
        .replace("_", r"\_")
        .replace("*", "%")
    )
    return f"member LIKE {quote_literal(like_pattern)} AND NOT contains(container || member, '/')"


def zip_members(members: Column | str) -> Column:
    """Pack an array of ``(name, content)`` structs into a ZIP. The output bytes are deterministic."""

    def build_zip(files: list[dict]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
            warnings.filterwarnings("ignore", "Duplicate name")
            for file in files:
                archive.writestr(zipfile.ZipInfo(file["name"]), file["content"])
        return buffer.getvalue()

    @F.arrow_udf("binary")
    def zip_udf(file_lists: pa.Array) -> pa.Array:
        return pa.array([build_zip(files.as_py()) for files in file_lists], pa.binary())

    return zip_udf(members)


def unzip_members(content: Column | str) -> Column:
    """Extract the content of every entry in a valid ZIP, in stored order and regardless of name."""

    def extract_entries(data: bytes) -> list[bytes]:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            return [archive.read(info) for info in archive.infolist()]

    @F.arrow_udf("array<binary>")
    def unzip_udf(archives: pa.Array) -> pa.Array:
        return pa.array(
            [extract_entries(data.as_py()) for data in archives], pa.list_(pa.binary())
        )

    return unzip_udf(content)


def _verified(
    container: str, open_file: Callable[[], BinaryIO]
) -> list[ArchiveMember] | None:
    """Verify and return an archive's members, keeping the last entry for each name.

    Returns None if the archive cannot be opened or any member cannot be read.
    """
    members_by_name = {}
    try:
        archive = zipfile.ZipFile(open_file())
        for info in (
            info for info in archive.infolist() if not info.filename.endswith("/")
        ):
            digest = hashlib.sha256()
            with archive.open(info) as file:
                while chunk := file.read(1 << 20):
                    digest.update(chunk)
            members_by_name[info.filename] = ArchiveMember(
                container, archive, info, digest.hexdigest()
            )
    except MemoryError:
        raise
    except Exception:
        # A corrupt archive can raise almost any exception, from zipfile or its decompressors.
        return None
    return list(members_by_name.values())
