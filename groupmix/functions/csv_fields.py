"""Lenient parsing of CSV records into fields.

A double quote opens a quoted section only at the start of a field. Inside it, commas and line
breaks are literal, a doubled quote is an escaped quote, and an unescaped quote closes the section.
Any other quote is literal, so the field ``"St Mary" Surgery`` parses as ``St Mary Surgery``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from groupmix.sources.tabular import MISSING_MARKERS

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'


def has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into raw fields, keeping quotes. The record must have no unclosed quote."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    quoted, rest = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"(.*)', n) for n in (1, 2)
    )
    stripped = F.replace(field, F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(F.octet_length(field) - F.octet_length(stripped) == 2, stripped)
        .otherwise(F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest))
    )


def null_if_missing(col_name: str) -> Column:
    """Replace missing-value markers in the column with null."""
    return F.when(~F.col(col_name).isin(*MISSING_MARKERS), F.col(col_name))
