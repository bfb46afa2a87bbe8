"""Stream records from open CSV files and workbook sheets, selecting columns by header name."""

import csv
import io
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import BinaryIO

# Strings that represent null in the source data.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def iter_csv_rows(file: BinaryIO) -> Iterator[dict[int, str]]:
    """Yield each non-blank row of a UTF-8 CSV file as a dict of values keyed by column index.

    Quoting follows RFC 4180, but stray quotes are tolerated: ``"St Mary" Surgery`` parses as
    ``St Mary Surgery``. Only a quote that is still open at the end of the file is an error.
    """
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(file, "utf-8-sig", newline="")
    # Append a blank sentinel line. It parses as an empty record unless a quote is left unclosed.
    records = chain([[]], csv.reader(chain(text_stream, ["\n"])))
    for fields, next_fields in pairwise(records):
        if fields:
            yield dict(enumerate(fields))
    if next_fields:
        raise csv.Error("The file ends within a quoted field")


def select_by_header(
    rows: Iterator[dict], column_names: Sequence[str]
) -> tuple[list[str], Iterator[tuple]]:
    """Return the first row's headers and each remaining row's values for ``column_names``.

    Missing-value markers and absent cells become None. For duplicate headers, the leftmost column
    is used.
    """
    header_row = next(rows, {})
    null_markers = frozenset(MISSING_MARKERS)
    column_by_header = {
        header: column for column, header in reversed(header_row.items())
    }
    columns = [column_by_header.get(header) for header in column_names]
    records = (
        tuple(
            None if value in null_markers else value for value in map(row.get, columns)
        )
        for row in rows
    )
    return [header for header in header_row.values() if header], records
