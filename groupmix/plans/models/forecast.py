"""Markov chain forecast of supplier market shares."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from groupmix.functions.sql import let_sql
from groupmix.operators.keyed import aggregate
from groupmix.plans.history.monthly import MONTHLY_WINDOW, monthly_records
from groupmix.plans.members import MAIN_SUPPLIERS
from groupmix.sources.tables import read_table

SUPPLIER_GROUPS = (*MAIN_SUPPLIERS, "other")
MONTHS_AHEAD = 36


def supplier_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project supplier shares three years ahead from the observed monthly switching rates."""
    return forecast_shares(read_table(spark, data_dir, "supplier_records"))


def forecast_shares(records: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Forecast shares by repeatedly applying the monthly transition matrix to the latest shares.

    Transition rates are estimated from records in consecutive months. A group that is never the
    source of such a pair is treated as an absorbing state.
    """
    group_ids = range(len(SUPPLIER_GROUPS))
    # Encode the groups as integers first to avoid the sort Spark needs to aggregate strings.
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {group_id}" for group_id, name in enumerate(MAIN_SUPPLIERS)
    )
    encoded = records.selectExpr(
        "*", f"CASE supplier_name {when_clauses} ELSE {group_ids[-1]} END AS now"
    )
    is_consecutive_sql = (
        f"lead(month_start) {MONTHLY_WINDOW} = add_months(month_start, 1)"
    )
    next_group_sql = (
        f"IF({is_consecutive_sql}, lead(now) {MONTHLY_WINDOW}, NULL) AS next"
    )
    per_month = aggregate(
        monthly_records(encoded).selectExpr("*", next_group_sql),
        ["month_start"],
        _array_sql(f"avg(int(now = {src}))" for src in group_ids) + " AS shares",
        *[
            f"count_if(now = {src} AND next = {dst}) AS from_{src}_to_{dst}"
            for src in group_ids
            for dst in group_ids
        ],
    )

    def transition_rate_sql(src: int, dst: int) -> str:
        row_total_sql = " + ".join(f"from_{src}_to_{other}" for other in group_ids)
        return f"coalesce(try_divide(sum(from_{src}_to_{dst}), sum({row_total_sql})), {int(src == dst)})"

    markov_chain = per_month.selectExpr(
        "max_by(shares, month_start) AS start",
        _array_sql(
            _array_sql(transition_rate_sql(src, dst) for dst in group_ids)
            for src in group_ids
        )
        + " AS rates",
    ).filter("start IS NOT NULL")
    next_shares_sql = _array_sql(
        " + ".join(f"last[{src}] * rates[{src}][{dst}]" for src in group_ids)
        for dst in group_ids
    )
    forecast_sql = f"""
        aggregate(array_repeat(0, {months_ahead}), array(start),
            (path, _) -> array_append(path, {let_sql("last", "element_at(path, -1)", next_shares_sql)}))"""
    return markov_chain.selectExpr(
        f"posexplode({forecast_sql}) AS (months_ahead, shares)"
    ).selectExpr(
        "months_ahead",
        f"inline(arrays_zip(array{SUPPLIER_GROUPS}, shares)) AS (supplier_group, share)",
    )


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
