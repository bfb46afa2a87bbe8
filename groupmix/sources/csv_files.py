"""Order-preserving reads and writes of CSV files on the shared file system."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.functions.csv_fields import (
    has_unclosed_quote,
    split_raw_fields,
    null_if_missing,
    unquote,
)
from groupmix.functions.sql import pushdown_barrier
from groupmix.operators.keyed import aggregate
from groupmix.sources.folders import (
    concatenate_files,
    list_folder,
    create_scratch_folder,
)
from groupmix.sources.staging import stage
from groupmix.sources.tables import require_columns

# RFC 4180 with no trimming. By default, Spark escapes with a backslash and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY split)"

# For each initial state of a split (0 = outside quotes, 1 = inside): the quote state at the start
# and end of a line, and the running count of records started.
_QUOTE_STATE_COLUMNS = [
    f"{name}_{state}" for state in (0, 1) for name in ("begins", "ends", "starts")
]


def write_csv_folder(
    df: DataFrame,
    folder: str,
    columns: Mapping[str, str],
    order_by: Sequence[str],
    n_files: int,
    distinct: bool = False,
) -> None:
    """Write a new folder of CSV files, sorted by ``order_by`` across file names and within files.

    ``columns`` maps each output column to its header. With ``distinct``, rows are deduplicated
    without an extra shuffle.
    """
    if n_files > 100_000:
        raise ValueError(
            "Beyond 100,000 files, Spark's file names no longer sort by number"
        )
    partitioned_df = df.repartitionByRange(n_files, *order_by)
    sorted_df = (
        partitioned_df.distinct() if distinct else partitioned_df
    ).sortWithinPartitions(*order_by)
    sorted_df.select(*columns).toDF(*columns.values()).write.csv(
        folder, quoteAll=True, **_CSV_OPTIONS
    )


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a folder of CSV files as strings. ``columns`` maps each column name to its header.

    Column order may differ between files. ``src_order`` sorts the records by file name and then
    position. Missing-value markers become null. The schema is not inferred, since codes such as
    ``0902`` and ``425E1`` look like numbers.
    """
    records = split_records(spark, folder)
    record_expr = r"trim(TRAILING '\r' FROM record) AS record"
    indexed_df = records.selectExpr(
        "file", "0L AS split", "record_no AS place", record_expr
    )
    return _parse_columns_by_header(indexed_df.filter("record != ''"), columns).select(
        *columns, "src_order"
    )


def read_csv_lines(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`read_csv_folder`, but read one record per line to isolate malformed lines.

    Adds the raw ``record`` and its ``status``: ``unclosed_quote``, ``too_long`` if it has more
    fields than its header, or ``ok``. Only the fields before a parse error are reliable.
    """
    lines = _select_lines(spark.read.text(folder)).withColumnRenamed("line", "record")
    status = (
        F.when(has_unclosed_quote(F.col("record")), "unclosed_quote")
        .when(F.size("fields") > F.size("header"), "too_long")
        .otherwise("ok")
    )
    records = _parse_columns_by_header(stage(lines.filter("record != ''")), columns)
    return records.select(*columns, "src_order", "record", status.alias("status"))


def write_single_file(records: DataFrame, file: str, order_by: Sequence[str]) -> None:
    """Atomically overwrite one UTF-8 file with the ``record`` column as LF-terminated lines.

    Sorting and encoding run in parallel; only concatenating the part files is serial.
    """
    spark = records.sparkSession
    parts_dir = create_scratch_folder(spark)
    records.orderBy(*order_by).select("record").write.mode("append").text(
        parts_dir, lineSep="\n"
    )
    part_names = sorted(
        list_folder(spark, parts_dir), key=lambda name: (int(name.split("-")[1]), name)
    )
    concatenate_files(spark, [f"{parts_dir}/{name}" for name in part_names], file)


def read_raw_records(spark: SparkSession, file: str) -> DataFrame:
    """Return the raw records of a CSV file as ``(record_no, record)``, numbered from 0."""
    return split_records(spark, file).drop("file")


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """Split CSV files into ``(file, record_no, record)``, allowing line breaks in quoted fields.

    Input splits are read in parallel. A split may start inside a quoted field, so its lines are
    scanned under both initial quote states, and one summary row per split is then enough to resolve
    the actual state. Only the lines of multiline records are shuffled.
    """
    line = F.col("line")
    end_states = has_unclosed_quote(line), has_unclosed_quote(
        F.concat(F.lit('"'), line)
    )
    lines = _select_lines(spark.read.text(path, lineSep="\n"))
    lines = lines.withColumns(
        {f"ends_{state}": ends.cast("int") for state, ends in enumerate(end_states)}
    )
    state_fields = ", ".join(f"{name} int" for name in _QUOTE_STATE_COLUMNS)
    schema = f"file string, split bigint, place bigint, line string, {state_fields}"
    lines = stage(lines.mapInArrow(_track_line_quote_state, schema))

    last_value_sql = "array(max_by({0}_0, place), max_by({0}_1, place)) AS {0}"
    splits = aggregate(
        lines,
        ["file", "split"],
        last_value_sql.format("ends"),
        last_value_sql.format("starts"),
    )
    splits = _propagate_quote_state(splits, _FILE_WINDOW).selectExpr(
        "file",
        "split",
        "begins[0] AS way",
        f"sum(starts[begins[0]]) {_FILE_WINDOW} - starts[begins[0]] AS earlier",
    )
    numbered_lines = lines.join(
        F.broadcast(stage(splits)), ["file", "split"]
    ).selectExpr(
        "file",
        "earlier + IF(way = 0, starts_0, starts_1) - 1 AS record_no",
        "IF(way = 0, begins_0 + ends_0, begins_1 + ends_1) = 0 AS is_whole",
        "struct(split, place, line) AS piece",
    )
    record_key = ["file", "record_no"]
    concat_expr = r"array_join(sort_array(collect_list(piece)).line, '\n') AS record"
    multiline_records = aggregate(
        numbered_lines.filter("NOT is_whole"), record_key, concat_expr
    )
    return multiline_records.union(
        numbered_lines.filter("is_whole").select(*record_key, "piece.line")
    )


def _select_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


def _track_line_quote_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply the logic of :func:`_propagate_quote_state` to each split's lines as they are read."""
    split_key = None
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices
        splits = batch["split"]
        boundaries = np.flatnonzero(
            np.diff(file_ids, prepend=-1) | np.diff(splits, prepend=-1)
        )
        for chunk in (
            batch[start:end] for start, end in pairwise([*boundaries, len(batch)])
        ):
            if split_key != (
                split_key := (chunk["file"][0].as_py(), chunk["split"][0].as_py())
            ):
                running_states = [(0, 0), (1, 0)]
            ends_if_outside = chunk["ends_0"].to_numpy()
            ends_if_inside = chunk["ends_1"].to_numpy()
            toggle_parity = np.cumsum(ends_if_outside > ends_if_inside) & 1
            last_reset = np.maximum.accumulate(
                np.where(ends_if_outside == ends_if_inside, np.arange(len(chunk)), -1)
            )
            state_arrays = []
            for initial_state, (state, n_started) in enumerate(running_states):
                ends = (
                    np.append(ends_if_outside ^ toggle_parity, state)[last_reset]
                    ^ toggle_parity
                )
                begins = np.append(state, ends[:-1])
                starts = n_started + np.cumsum(1 - begins)
                running_states[initial_state] = ends[-1], starts[-1]
                state_arrays += [begins, ends, starts]
            passthrough = {
                name: chunk[name] for name in ("file", "split", "place", "line")
            }
            yield pa.record_batch(
                passthrough
                | dict(zip(_QUOTE_STATE_COLUMNS, np.array(state_arrays, np.int32)))
            )


def _propagate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Propagate the quote state (0 = outside quotes, 1 = inside) through the rows of a window.

    In the input, ``ends`` holds a row's end state, indexed by its start state. In the result,
    ``begins`` and ``ends`` hold its start and end states, indexed by the state at the start of the
    window. Each row preserves, toggles or resets the state, so the result depends only on the last
    reset and the toggles since then.
    """
    reset_expr = "IF(ends[0] = ends[1], ends[0] ^ swapped, NULL)"
    end_states_expr = (
        "array(coalesce(settled, 0) ^ swapped, coalesce(settled, 1) ^ swapped)"
    )
    return (
        transitions.selectExpr(
            "*", f"int(count_if(ends[0] > ends[1]) {window} & 1) AS swapped"
        )
        .selectExpr("*", f"last({reset_expr}) IGNORE NULLS {window} AS settled")
        .selectExpr("* EXCEPT (ends, swapped, settled)", f"{end_states_expr} AS ends")
        .selectExpr("*", f"coalesce(lag(ends) {window}, array(0, 1)) AS begins")
    )


def _parse_columns_by_header(
    records: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add ``columns`` and ``src_order`` to data rows, using each file's first record as ``header``.

    The broadcast tables have one row per file, so they scale with the folder listing.
    """
    first_split_df = records.filter("split = 0")
    header_positions = aggregate(first_split_df, ["file"], "min(place) AS place")
    header = F.transform(split_raw_fields("record"), unquote).alias("header")
    headers = first_split_df.join(F.broadcast(header_positions), ["file", "place"])
    headers = stage(
        headers.select("file", F.col("place").alias("header_place"), header)
    )
    invalid_headers = headers.filter(
        F.size(F.array_except(F.lit(list(columns.values())), "header")) > 0
    )
    if invalid_row := invalid_headers.first():
        require_columns(invalid_row.header, invalid_row.file, columns.values())

    # Resolve column indices once per file, and split each record into fields only once.
    indices = F.array(
        *[
            F.array_position("header", header_name) - 1
            for header_name in columns.values()
        ]
    )
    data_df = records.join(
        F.broadcast(headers.withColumn("at", indices.cast("array<int>"))), "file"
    )
    data_df = data_df.filter("split > 0 OR place != header_place")
    parsed_columns = {
        name: unquote(F.get("fields", F.col("at")[i])) for i, name in enumerate(columns)
    }
    return (
        data_df.withColumn("fields", pushdown_barrier(split_raw_fields("record")))
        .withColumns(parsed_columns)
        .withColumns({name: null_if_missing(name) for name in columns})
        .withColumn("src_order", F.struct("file", "split", "place"))
    )
