"""Build each practice's network and supplier history from memberships and the supplier log."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.functions.dates import parse_compact_date
from groupmix.operators.keyed import aggregate, last_per_key
from groupmix.sources.store import Store
from groupmix.sources.tables import read_tables

_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def practice_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``timeline`` table: validity periods for each practice's network and supplier."""
    periods = build_timeline(
        *read_tables(spark, data_dir, "memberships", "supplier_records")
    )
    return Store(spark, output_dir).publish(timeline=periods)["timeline"]


def build_timeline(memberships: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per practice and maximal period of constant ``pcn_code`` and ``supplier``.

    On each day, the network comes from the latest-starting active membership, and the supplier
    from the latest record on or before that day, however old. Either may be null, but days where
    both are null are omitted. ``valid_to`` is inclusive, and null for an open-ended period.

    Both inputs are first deduplicated by day, so the date range bounds the rows per practice.
    """
    keys = ["practice_code", "day"]
    dated_records = records.withColumn("day", F.unix_date("extract_date")).dropna(
        subset=keys
    )
    daily_records = last_per_key(
        dated_records, keys, ["src_order"], steady=["supplier_name"]
    )
    events = _find_network_changes(memberships).unionByName(
        daily_records.selectExpr(*keys, "struct(supplier_name) AS report"),
        allowMissingColumns=True,
    )
    practice_window = "OVER (PARTITION BY practice_code ORDER BY day)"
    state_expr = f"""struct(
        (last(network) IGNORE NULLS {practice_window}).pcn_code AS pcn_code,
        (last(report) IGNORE NULLS {practice_window}).supplier_name AS supplier)"""
    return (
        events.selectExpr(*keys, f"{state_expr} AS state")
        .selectExpr("*", f"lag(state) {practice_window} AS before")
        .filter("NOT state <=> before")
        .selectExpr(
            "practice_code",
            "date_from_unix_date(day) AS valid_from",
            f"date_from_unix_date(lead(day) {practice_window} - 1) AS valid_to",
            "state.*",
        )
        .filter("pcn_code IS NOT NULL OR supplier IS NOT NULL")
    )


def _find_network_changes(memberships: DataFrame) -> DataFrame:
    """Return ``(practice_code, day, network)`` when the effective membership changes or ends."""
    open_ended_last_day = F.when(F.col("end_date").isNull(), _MAX_EPOCH_DAY)
    day_columns = {
        "first_day": F.unix_date(parse_compact_date("start_date")),
        "last_day": open_ended_last_day.otherwise(
            F.unix_date(parse_compact_date("end_date"))
        ),
    }
    dated_memberships = memberships.withColumns(day_columns).filter(
        "practice_code IS NOT NULL"
    )
    periods = last_per_key(
        dated_memberships, ["practice_code", *day_columns], ["src_order"]
    )
    period_expr = "struct(first_day, src_order, last_day, pcn_code)"
    periods_by_practice = aggregate(
        periods,
        ["practice_code"],
        f"sort_array(collect_list({period_expr}) FILTER (WHERE first_day <= last_day)) AS periods",
    )

    def resolve_batch(firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        change_type = pa.struct({"day": pa.int32(), "top": pa.int32()})
        return pa.array(
            map(_resolve_active_periods, firsts.to_pylist(), lasts.to_pylist()),
            pa.list_(change_type),
        )

    resolve_udf = F.arrow_udf(resolve_batch, "array<struct<day: int, top: int>>")
    changes = periods_by_practice.select(
        "*", F.inline(resolve_udf("periods.first_day", "periods.last_day"))
    )
    network_expr = "struct(get(periods, top).pcn_code AS pcn_code) AS network"
    return changes.selectExpr("practice_code", "day", network_expr)


def _resolve_active_periods(
    firsts: list[int], lasts: list[int]
) -> list[tuple[int, int]]:
    """Return ``(day, index)`` at each change of the latest-starting active period; -1 if none."""
    active_index_by_day, active_stack = {}, []
    for index, next_start in enumerate(
        [*firsts[1:], _MAX_EPOCH_DAY + 1][: len(firsts)]
    ):
        active_index_by_day[firsts[index]] = index
        active_stack.append(index)
        while active_stack and (day := lasts[active_stack[-1]] + 1) < next_start:
            while active_stack and lasts[active_stack[-1]] < day:
                active_stack.pop()
            active_index_by_day[day] = active_stack[-1] if active_stack else -1
    return list(active_index_by_day.items())
