"""Text functions. Two need tables that only Python has, and run once per distinct value."""

import html
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_entities(text: Column | str) -> Column:
    """Decode HTML's named and numeric character escapes, once."""
    return _map_distinct_values(html.unescape, text)


def normalize_name(text: Column | str) -> Column:
    """What is left of a name without case, spacing, punctuation, accents and Unicode form."""

    def key(name: str) -> str:
        plain = unicodedata.normalize("NFKD", name).lower()
        return "".join(char for char in plain if char.isalpha() or char.isdecimal())

    return _map_distinct_values(key, text)


def csv_field_sql(text: str) -> str:
    """SQL for a value as a CSV field: nothing for null, and quoted only where it must be."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return rf"""IF({text} RLIKE r'[,"\r\n]', {quoted}, coalesce({text}, ''))"""


def _map_distinct_values(function: Callable[[str], str], text: Column | str) -> Column:
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = pa.array(map(function, encoded.dictionary.to_pylist()), values.type)
        return results.take(encoded.indices)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, "string")(text)
