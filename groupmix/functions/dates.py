"""Date expressions that do not depend on the session time zone or parser settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_compact_date(text: str) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight digits; return null for anything else."""
    iso_date = (
        f"concat_ws('-', left({text}, 4), substring({text}, 5, 2), right({text}, 2))"
    )
    return F.expr(
        rf"IF({text} RLIKE r'\A(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS date), NULL)"
    )


def to_utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    midnight = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return F.expr(f"date_from_unix_date(int({midnight} DIV {_MICROS_PER_DAY}))")


def utc_week_start(timestamp: str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.next_day(F.date_sub(to_utc_date(timestamp), 7), "Monday")
