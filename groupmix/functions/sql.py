"""Helpers for composing longer Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding: evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by inlining the projected expression, so an
    expensive expression is re-evaluated for every reference. Generator output is not inlined.
    """
    return F.explode(F.array(column))
