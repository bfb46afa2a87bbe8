"""Batch and streaming readers for the input tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

# Schemas of the streaming tables. They cannot be inferred from files that have not arrived yet.
STREAM_SCHEMAS = {
    "supplier_records": (
        "src_order bigint, loaded_at timestamp, extract_date date, practice_code string, "
        "practice_name string, pcn_code string, sub_icb string, supplier_name string, list_size int"
    ),
    "crawl_pages": "page_id bigint, url string, fetched_at timestamp, status int, html string",
    "downloads": (
        "download_id bigint, url string, fetched_at timestamp, status int, given_name string, "
        "content_disposition string, body binary"
    ),
    "bundles": "bundle_id bigint, publisher_id bigint, created_at timestamp, content binary",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files landing anywhere under ``folder`` as a stream of table ``name``."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def require_columns(
    available: Collection[str], input_name: str, required: Iterable[str]
) -> None:
    """Raise :class:`MissingColumnsError` for ``input_name`` if any required column is missing."""
    missing = [column for column in required if column not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )
