"""Distributed writes of named files, such as archives, reports and images."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from groupmix.sources.folders import make_folder
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Version


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write rows of ``(file_name, content)`` as files in ``folder``.

    A file may span several rows, which must be consecutive within one partition.
    """
    uri = make_folder(chunks.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_filesystem(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        n_files = 0
        for name, file_chunks in groupby(rows, key=itemgetter(0)):
            if not name or "/" in name or name.startswith("."):
                raise ValueError(f"{name!r} is not a plain file name")
            with whole_file(file_system, root, name) as output:
                for _, chunk in file_chunks:
                    output.write(chunk)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    files = chunks.selectExpr("file_name", "CAST(content AS binary) AS content")
    files.mapInArrow(write_partition, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def publish_files(files: DataFrame, version: Version, name: str) -> DataFrame:
    """Write one file per row to the version's ``name`` folder, plus a ``<name>_index`` table.

    Return the index, in which each row's content is replaced by its size and SHA-256 digest.
    """
    files = stage(files)
    index_df = files.selectExpr(
        "* EXCEPT (content)",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
    _, written_index_df = run_concurrently(
        version.spark,
        lambda: write_files(files, version.path(name)),
        lambda: version.write(f"{name}_index", index_df),
    )
    return written_index_df


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files in ``folder`` whose names match a glob as rows of ``(file_name, content)``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files.selectExpr("substring_index(path, '/', -1) AS file_name", "content")


@contextmanager
def whole_file(
    file_system: fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Write a file atomically, using a hidden temporary file that is renamed on success.

    A failed or retried task therefore never leaves a partial file at the target path.
    """
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 16) as output:
        yield output
    file_system.move(temp_path, f"{folder}/{name}")


def resolve_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use on an executor."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
