"""Skew-resistant lag columns and running aggregates per key.

A plain window sorts all rows of a key in one task. Here a skewed key is first split into ordered
slices, the window runs per slice, and a small amount of state is carried across each boundary. The
boundaries come from a fixed-size sample of rows, as in a range partitioner; they affect only
partitioning, never the result.

``order_by`` must be unique within a key. Null is treated as a regular key. The input is read more
than once, so stage it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import get_shuffle_partitions

# Keys with fewer than roughly this many rows are not worth splitting.
MIN_SLICE_ROWS = 10_000

_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 24


def with_lag_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    copies_by: Sequence[str] = (),
    **columns: str,
) -> DataFrame:
    """Add, for each ``new_name=column``, the column's value from the key's previous row.

    With ``copies_by``, a key's rows may tie on ``order_by``. Tied rows are deduplicated by keeping
    the first in ``copies_by`` order, which needs no extra shuffle or sort.
    """
    sliced, has_splits = _slice(rows, keys, order_by)
    if has_splits:
        # A boundary row ends one slice; copy it to the start of the next so that lag() can see it.
        replicated = sliced.selectExpr(
            "*", "explode(IF(_at_cut, array(0, 1), array(0))) AS _copy"
        )
        sliced = replicated.withColumn("_slice", F.expr("_slice + _copy"))
    window = f"OVER ({_window_spec_sql(keys, [*order_by, *copies_by])})"
    if copies_by:
        is_duplicate = " AND ".join(
            f"lag({name}) {window} <=> {name}" for name in ["_slice", *order_by]
        )
        sliced = sliced.selectExpr("*", f"{is_duplicate} AS _repeats").filter(
            "NOT _repeats"
        )
    lags = [f"lag({column}) {window} AS {alias}" for alias, column in columns.items()]
    result = sliced.selectExpr("*", *lags)
    return (result.filter("_copy = 0") if has_splits else result).selectExpr(
        *rows.columns, *columns
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row.

    ``sums`` and ``maxima`` map each new column to the SQL expression to sum or take the maximum of.
    Nulls are ignored, and a sum of only nulls is 0.
    """
    specs = [
        (name, "sum", f"coalesce({expr}, 0)") for name, expr in (sums or {}).items()
    ]
    specs += [(name, "max", expr) for name, expr in (maxima or {}).items()]
    sliced, has_splits = _slice(rows, keys, order_by)
    running_window = (
        f"OVER ({_window_spec_sql(keys, order_by)} ROWS UNBOUNDED PRECEDING)"
    )
    partial_aggs = sliced.selectExpr(
        "*", *[f"{agg}({expr}) {running_window} AS {name}" for name, agg, expr in specs]
    )
    if not has_splits:
        return partial_aggs.drop("_slice")

    # Small enough to broadcast: one row per slice of a split key, so at most two per boundary.
    preceding_window = """OVER (
        PARTITION BY _key ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    carry_over = aggregate(
        sliced.filter("_was_cut"),
        ["_key", "_slice"],
        *[
            f"{agg}({agg}({expr})) {preceding_window} AS _{name}"
            for name, agg, expr in specs
        ],
    )
    return partial_aggs.join(
        F.broadcast(carry_over), ["_key", "_slice"], "left"
    ).selectExpr(
        *rows.columns,
        *[f"{name} + coalesce(_{name}, 0) AS {name}" for name in sums or ()],
        *[f"greatest({name}, _{name}) AS {name}" for name in maxima or ()],
    )


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*keys, '_slice'])} ORDER BY {', '.join(order_by)}"


def _slice(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the rows with a 0-based slice index per key, and whether any key was split."""
    spark = rows.sparkSession
    unsplit = rows.selectExpr("*", "0 AS _slice")
    n_rows = rows.count()
    if n_rows <= 2 * MIN_SLICE_ROWS:
        return unsplit, False

    key_expr = f"struct({', '.join(keys)})"
    sort_expr = f"struct({', '.join(order_by)})"
    keyed = unsplit.selectExpr("*", f"{key_expr} AS _key", f"{sort_expr} AS _place")
    n_slices = min(
        n_rows // MIN_SLICE_ROWS, 2 * get_shuffle_partitions(spark), _MAX_SLICES
    )
    boundaries = _cuts(keyed, draw_rate=_SAMPLES_PER_SLICE * n_slices / n_rows)
    collected = boundaries.toArrow()
    if collected.num_rows == 0:
        return unsplit, False

    # Binary search for the number of boundaries before each row, unrolled into plain projections.
    # There are at most about n_slices boundaries, regardless of table size.
    sliced = keyed.join(
        F.broadcast(spark.createDataFrame(collected, boundaries.schema)), "_key", "left"
    )
    for bit in reversed(
        range(
            max(
                len(key_boundaries) for key_boundaries in collected["_cuts"]
            ).bit_length()
        )
    ):
        candidate = f"_slice + {1 << bit}"
        step = f"IF(try_element_at(_cuts, {candidate}) < _place, {candidate}, _slice)"
        sliced = sliced.withColumn("_slice", F.expr(step))
    flagged = sliced.selectExpr(
        "*", "get(_cuts, _slice) <=> _place AS _at_cut", "_cuts IS NOT NULL AS _was_cut"
    )
    return flagged.drop("_cuts", "_place"), True


def _cuts(keyed: DataFrame, draw_rate: float) -> DataFrame:
    """Return the slice upper bounds of each skewed key, sampling a ``draw_rate`` fraction of rows."""
    sampled = keyed.filter(f"xxhash64(_key, _place) / pow(2, 64) + 0.5 < {draw_rate}")
    boundaries_expr = f"""
        transform(
            sequence({_SAMPLES_PER_SLICE}, size(_drawn), {_SAMPLES_PER_SLICE}),
            n -> element_at(_drawn, n)
        ) AS _cuts"""
    per_key = aggregate(sampled, ["_key"], "sort_array(collect_set(_place)) AS _drawn")
    return per_key.filter(f"size(_drawn) >= {_SAMPLES_PER_SLICE}").selectExpr(
        "_key", boundaries_expr
    )
