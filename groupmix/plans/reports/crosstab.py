"""Crosstab layout for published reports: one row per network, one column per observed supplier.

Counts are stored as arrays and pivoted to columns only on request, because each dataset has its own
suppliers and Spark cannot distinguish column names that differ only in case.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.functions.text import csv_field_sql
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.plans.members import PARENT_AREA_AGG
from groupmix.sources.staging import stage

# Appended to a supplier's column name until the name is unique, ignoring case.
COLLISION_SUFFIX = "_supplier"


def build_crosstab(
    practices: DataFrame, scope_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the report's columns and rows as two DataFrames.

    The first lists the sorted ``suppliers`` of each dataset, as identified by ``scope_cols``. The
    second has one row per counted network, with those ``suppliers``, the corresponding ``counts``
    (0 where missing), and its ``sub_icb``.
    """
    network_keys = [*scope_cols, "pcn_code"]
    cells = stage(
        aggregate(
            practices.filter("pcn_code IS NOT NULL"),
            [*network_keys, "supplier"],
            "count(*) AS n",
            "min(src_order) AS src_order",
            PARENT_AREA_AGG,
        )
    )
    columns = aggregate(
        cells, scope_cols, "sort_array(collect_set(supplier)) AS suppliers"
    )
    entries_expr = (
        "collect_list(struct(supplier, n)) FILTER (WHERE supplier IS NOT NULL)"
    )
    rows = aggregate(
        cells,
        network_keys,
        f"map_from_entries({entries_expr}) AS filled",
        PARENT_AREA_AGG,
    )
    rows = rows.filter("size(filled) > 0")
    rows = (
        skew_join(rows, columns, scope_cols)
        if scope_cols
        else rows.withColumn("suppliers", columns.scalar())
    )
    counts_expr = (
        "transform(suppliers, supplier -> coalesce(filled[supplier], 0)) AS counts"
    )
    return columns, rows.selectExpr(*network_keys, "suppliers", counts_expr, "sub_icb")


def pivot_counts(practices: DataFrame) -> DataFrame:
    """Pivot a single dataset to ``pcn_code``, one column per supplier, and ``sub_icb``.

    Suppliers beyond ``spark.sql.pivotMaxValues`` go into a trailing map column, ``more_suppliers``.
    """
    columns, rows = build_crosstab(practices)
    max_values = int(practices.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    suppliers, n_suppliers = columns.selectExpr(
        f"slice(suppliers, 1, {max_values})", "size(suppliers)"
    ).first()
    column_names = []
    used_names = {"pcn_code", "sub_icb", "more_suppliers"}
    for name in suppliers:
        while name.lower() in used_names:
            name += COLLISION_SUFFIX
        column_names.append(name)
        used_names.add(name.lower())
    count_cols = [
        F.col("counts")[index].alias(name) for index, name in enumerate(column_names)
    ]
    overflow_expr = (
        f"slice(arrays_zip(suppliers, counts), {max_values + 1}, {n_suppliers})"
    )
    overflow_col = F.expr(
        f"map_from_entries(filter({overflow_expr}, cell -> cell.counts > 0)) AS more_suppliers"
    )
    return rows.select(
        "pcn_code",
        *count_cols,
        "sub_icb",
        *([overflow_col] if n_suppliers > max_values else []),
    )


def to_csv_records(
    columns: DataFrame, rows: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Format a crosstab as CSV ``record`` strings. Sorting by ``pcn_code`` puts the header first."""
    names_expr = f"transform(suppliers, name -> {csv_field_sql('name')})"
    header_expr = f"concat_ws(',', 'pcn_code', {names_expr}, 'sub_ICB') AS record"
    fields_expr = f"{csv_field_sql('pcn_code')}, CAST(counts AS array<string>), {csv_field_sql('sub_icb')}"
    data_records = rows.selectExpr(
        *scope_cols, "pcn_code", f"concat_ws(',', {fields_expr}) AS record"
    )
    return data_records.unionByName(
        columns.selectExpr(*scope_cols, header_expr), allowMissingColumns=True
    )
