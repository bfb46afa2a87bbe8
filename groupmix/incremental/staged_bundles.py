"""Load bundles into staging tables exactly once, so downstream jobs need not unpack them again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.plans.bundles.inputs import (
    decode_bundles,
    explode_input_features,
    explode_input_rows,
    get_bundle_summaries,
    find_unusable_inputs,
)
from groupmix.sources.staging import stage
from groupmix.sources.store import Store, Table

LEDGER = Table(
    "ledger",
    "bundle_id bigint, publisher_id bigint, created_at timestamp, load_status string",
)
SHEET_ROWS = Table(
    "sheet_rows",
    "bundle_id bigint, row_no int, practice_code string, pcn_code string, sub_icb string, "
    "end_date string",
)
CSV_ROWS = Table(
    "csv_rows",
    "bundle_id bigint, row_no int, practice_code string, practice_name string, sub_icb string, "
    "supplier_name string",
)
FEATURES = Table(
    "features",
    "bundle_id bigint, feature_no int, code string, name string, properties map<string, string>, "
    "geometry string",
)
UNUSABLE = Table("unusable", "bundle_id bigint, role string, reason string")


def get_unprocessed_bundles(bundles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the bundles that are not in the ledger, repartitioned for parallel decoding.

    The anti join reads only the ids. A min/max filter on the new ids then lets the scan skip most
    older content.
    """
    new_ids = stage(bundles.select("bundle_id").join(ledger, "bundle_id", "left_anti"))
    min_id, max_id = new_ids.selectExpr("min(bundle_id)", "max(bundle_id)").first()
    candidates_df = bundles.filter(F.col("bundle_id").between(min_id, max_id))
    return repartition_by_keys(
        candidates_df.join(new_ids, "bundle_id", "left_semi"), ["bundle_id"]
    )


def load_new_bundles(bundles: DataFrame, store: Store) -> None:
    """Append the usable inputs of bundles that are not yet in the store's ledger.

    Rows and ledger entries are committed atomically, so an interrupted run neither loses nor
    duplicates data.
    """
    decoded_df = stage(
        decode_bundles(
            get_unprocessed_bundles(bundles, store.read(LEDGER)), all_columns=True
        )
    )
    status_sql = """
        CASE size(array_compact(array(sheet_problem, csv_problem, shapes_problem)))
            WHEN 0 THEN 'complete'
            WHEN 3 THEN 'failed'
            ELSE 'partial'
        END AS load_status"""
    store.publish(
        sheet_rows=explode_input_rows(decoded_df, "sheet"),
        csv_rows=explode_input_rows(decoded_df, "csv"),
        features=explode_input_features(decoded_df),
        unusable=find_unusable_inputs(decoded_df),
        ledger=get_bundle_summaries(decoded_df).selectExpr(
            "bundle_id", "publisher_id", "created_at", status_sql
        ),
    )


def load_summary(store: Store) -> DataFrame:
    """Return each loaded bundle with its ``load_status`` and stored row count per table."""
    summary = store.read(LEDGER).drop("created_at")
    for table in (SHEET_ROWS, CSV_ROWS, FEATURES):
        counts = aggregate(
            store.read(table), ["bundle_id"], f"count(*) AS n_{table.name}"
        )
        summary = summary.join(counts, "bundle_id", "left")
    return summary.fillna(0)
