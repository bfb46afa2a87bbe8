"""Jobs that read directly from a folder of mapping files."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate
from groupmix.plans.bundles.inputs import CSV_HEADERS
from groupmix.sources.csv_files import read_csv_folder, read_csv_lines
from groupmix.sources.staging import stage
from groupmix.sources.store import Store

# Headers of a mapping file that includes a record sequence number.
NUMBERED_HEADERS = {
    "number": "SRC_ORDER",
    "practice_code": "PRACTICE_CODE",
    "practice_name": "PRACTICE_NAME",
    "supplier": "SUPPLIER_NAME",
}


def latest_in_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each practice's latest record in a CSV folder, ordered by file name and position."""
    records = read_csv_folder(spark, data_dir, CSV_HEADERS).filter(
        "practice_code IS NOT NULL"
    )
    # A practice's records are mostly duplicates, so deduplicating per file leaves few rows to sort.
    deduplicated = aggregate(
        records.selectExpr("*", "src_order.*"),
        [*CSV_HEADERS, "file"],
        "count(*) AS n",
        "max(place) AS place",
    )
    values_expr = "struct(practice_name, sub_icb, supplier_name AS supplier)"
    latest_expr = f"max_by({values_expr}, struct(file, place)) AS last"
    latest_records = aggregate(
        deduplicated, ["practice_code"], "sum(n) AS n_records", latest_expr
    )
    return latest_records.select("practice_code", "n_records", "last.*")


def salvage_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with malformed quoting, quarantining only the lines that cannot be parsed.

    Writes parsed lines to ``records``, and each malformed line with its ``status`` to
    ``quarantine``. Returns every line's status, along with its fields if it was parsed.
    """
    order_col, *data_cols = NUMBERED_HEADERS
    lines = read_csv_lines(spark, data_dir, NUMBERED_HEADERS).selectExpr(
        f"try_cast({order_col} AS bigint) AS src_order",
        "status",
        *data_cols,
        "record AS line",
    )
    lines = stage(lines)
    published = Store(spark, output_dir).publish(
        records=lines.filter("status = 'ok'").drop("line"),
        quarantine=lines.filter("status != 'ok'").drop(*data_cols),
    )
    quarantined = published["quarantine"].drop("line")
    return published["records"].unionByName(quarantined, allowMissingColumns=True)
