"""Deduplicate and aggregate a table to one row per key.

These use aggregations rather than window functions, so each task pre-aggregates its rows before the
shuffle and a hot key costs no more than any other. Null is treated as an ordinary key value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steady: Sequence[str] = (),
) -> DataFrame:
    """Return the last row for each key by ``order_by``, preserving null values.

    Aggregating a string column forces a sort-based aggregation. ``steady`` lists string columns
    that rarely change within a key: grouping by them first needs no sort and leaves few rows to sort.
    """
    if steady:
        df = _pick_per_key(df, [*keys, *steady], order_by, "max_by")
    return _pick_per_key(df, keys, order_by, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order_by``, preserving null values."""
    return _pick_per_key(df, keys, order_by, "min_by")


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    value_exprs = [
        f"first(`{name}`) AS `{name}`" for name in df.columns if name not in keys
    ]
    return (
        aggregate(df, keys, "count(*) AS _n", *value_exprs).filter("_n = 1").drop("_n")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggregates: str
) -> DataFrame:
    """Return the keys that occur more than once, with ``n_rows`` and any extra SQL aggregates."""
    return aggregate(df, keys, "count(*) AS n_rows", *extra_aggregates).filter(
        "n_rows > 1"
    )


def aggregate(df: DataFrame, keys: Sequence[str], *expressions: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` with the aggregates written in SQL, as in ``selectExpr``."""
    return df.groupBy(*keys).agg(*map(F.expr, expressions))


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # One aggregate per column lets the optimizer prune unused columns down to the scan. A single
    # ordering column must not be null; with several, nulls sort first.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_exprs = [
        f"{agg_func}(`{name}`, {sort_key}) AS `{name}`"
        for name in df.columns
        if name not in keys
    ]
    return aggregate(df, keys, *value_exprs)
