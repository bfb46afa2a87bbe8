"""Versioned output folders with atomic commits.

Each job run writes plain Parquet tables and files to a new numbered folder, then creates an empty
commit marker of the same name::

    output/00000002-5f0c1b7e/counts/...
    output/00000002-5f0c1b7e/quarantine/...
    output/committed/00000002-5f0c1b7e

Only committed versions are visible. Unlike an in-place overwrite, a run that fails partway leaves
the previous version current and readable. A store supports one writer at a time.

Nothing is deleted. If a job overwrites its output on every run, the folder's owner may expire all
but the current version. If it appends or merges, earlier versions are still part of its tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.operators.keyed import last_per_key
from groupmix.sources.folders import create_marker, list_folder, generate_folder_path
from groupmix.sources.staging import run_concurrently

# Number of versions between full snapshots of a keyed table. Bounds the deltas a read must merge.
FULL_COPY_EVERY = 16

# Maximum row count of a batch whose keys may be broadcast.
SMALL_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class Table:
    """A table that each version of a store appends to. With ``keys``, rows are upserted instead."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """The output folder of a single run."""

    spark: SparkSession
    number: int
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back, so that reusing the result does not recompute it."""
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


class Store:
    """A versioned store rooted at ``folder``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else generate_folder_path(spark, "output")
        )

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first. Version numbers start at 1."""
        return [
            Version(self.spark, int(name.partition("-")[0]), f"{self.folder}/{name}")
            for name in list_folder(self.spark, f"{self.folder}/committed")
        ]

    def current(self) -> Version | None:
        versions = self.versions()
        return versions[-1] if versions else None

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        previous = self.current()
        number = previous.number + 1 if previous else 1
        name = f"{number:08d}-{uuid4().hex[:8]}"
        yield Version(self.spark, number, f"{self.folder}/{name}")
        if self.current() != previous:
            raise RuntimeError(
                f"Another run committed to {self.folder} in the meantime"
            )
        create_marker(self.spark, f"{self.folder}/committed/{name}")

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Commit ``tables`` as the new current version and return the written tables."""
        with self.new_version() as version:
            return version.write_all(**tables)

    def read(self, table: Table, needed_for: DataFrame | None = None) -> DataFrame:
        """Read all rows of ``table``, or if it is keyed, the latest row per key unless deleted.

        A caller that only joins the table to a batch on its keys may pass that batch as
        ``needed_for``. If it is small, other keys are filtered out at the scan and never shuffled.
        """
        if not table.keys:
            return self._scan(table.name, table.schema, self.versions())
        versions = self._since_full_copy()
        changes = self._changes(table, versions)
        if (
            versions
            and needed_for is not None
            and needed_for.count() <= SMALL_BATCH_ROWS
        ):
            keys = list(table.keys)
            changes = changes.join(
                F.broadcast(needed_for.select(keys)), keys, "left_semi"
            )
        latest_df = (
            _resolve_latest_rows(changes, table)
            if len(versions) > 1
            else changes.filter("NOT _removed")
        )
        return latest_df.drop("_version", "_removed")

    def merge(
        self,
        version: Version,
        table: Table,
        changes: DataFrame,
        remove_if: str = "false",
    ) -> None:
        """Upsert rows by key as part of ``version``, deleting those that match ``remove_if``.

        ``changes`` must have one row per key. Usually only this delta is written, so the cost
        scales with the size of the change rather than the size of the table.
        """
        rows = changes.selectExpr(
            "*", f"{remove_if} AS _removed", f"{version.number} AS _version"
        )
        if version.number % FULL_COPY_EVERY == 0:
            rows = _resolve_latest_rows(
                self._changes(table, self._since_full_copy()).unionByName(rows), table
            )
        rows.write.parquet(version.path(table.name))

    def _since_full_copy(self) -> list[Version]:
        versions = self.versions()
        last_snapshot = max(
            (v.number for v in versions if v.number % FULL_COPY_EVERY == 0), default=0
        )
        return [version for version in versions if version.number >= last_snapshot]

    def _changes(self, table: Table, versions: list[Version]) -> DataFrame:
        return self._scan(
            table.name, f"{table.schema}, _removed boolean, _version int", versions
        )

    def _scan(self, name: str, schema: str, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        if not versions:
            return self.spark.createDataFrame([], schema).filter("false")
        return reader.parquet(*[version.path(name) for version in versions])


def _resolve_latest_rows(changes: DataFrame, table: Table) -> DataFrame:
    return last_per_key(changes, table.keys, ["_version"]).filter("NOT _removed")
