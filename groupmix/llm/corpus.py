"""Document cleaning and deduplication, and helpers that pass text to NumPy in bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import offsets
from groupmix.operators.keyed import find_duplicate_keys
from groupmix.sources.staging import stage

# Intermediate arrays are tens of times larger than their text; this keeps them near CPU cache size.
SLICE_BYTES = 1 << 19

# A batch sent to a Python worker is held in several copies, outside the executor's heap.
BATCH_BYTES = 2_000_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum number of duplicate ids to broadcast.
BROADCAST_IDS = 1_000_000


def clean_text_column() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)``, so other input columns cannot collide with intermediate ones.

    Also sets the session's Arrow batch size to a value suited to text, unless already configured.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        clean_text_column().alias("text"),
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_column`` for each id.

    Ties go to the row with the greatest JSON representation, so task retries are deterministic.
    Only rows with duplicate ids are shuffled, unless more than ``BROADCAST_IDS`` ids are duplicated.
    """

    def select_max_per_id(candidates_df: DataFrame) -> DataFrame:
        max_row = F.max_by(
            F.struct("*"), F.struct(order_column, F.to_json(F.struct("*")))
        )
        return (
            candidates_df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")
        )

    valid_df = df.filter(F.col(id_column).isNotNull())
    duplicate_ids = find_duplicate_keys(valid_df.select(id_column), [id_column]).select(
        id_column
    )
    n_duplicate_ids = duplicate_ids.count()
    if not n_duplicate_ids:
        return valid_df
    if n_duplicate_ids > BROADCAST_IDS:
        return stage(select_max_per_id(valid_df))
    broadcast_ids = F.broadcast(stage(duplicate_ids))
    join_condition = valid_df[id_column] == broadcast_ids[id_column]
    deduplicated_df = stage(
        select_max_per_id(valid_df.join(broadcast_ids, join_condition, "left_semi"))
    )
    return valid_df.join(broadcast_ids, join_condition, "left_anti").union(
        deduplicated_df
    )


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split a batch by text size and row count. A row over ``max_bytes`` gets its own slice."""
    sizes = sum(
        pc.binary_length(c).to_numpy() for c in batch.columns if c.type == pa.string()
    )
    byte_offsets = offsets(sizes)
    start = 0
    while start < batch.num_rows:
        n_fitting = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        n_rows = min(max(n_fitting, 1), max_rows)
        yield batch.slice(start, n_rows)
        start += n_rows


def iter_task_slices(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a task's batches. Workers are reused, so unused Arrow memory is freed first."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for batch in batches:
        yield from slice_batch(batch, **limits)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, **limits: int
) -> DataFrame:
    """Map each slice of ``df`` to the columns of ``schema``. Text values must not be null."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in iter_task_slices(batches, **limits)
        )

    return df.mapInArrow(map_batches, schema)


def map_text_column(
    func: Callable[[pa.Array], pa.Array], return_type: str, **limits: int
) -> Column:
    """Compute a ``return_type`` column by applying ``func`` to ``text``, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_batch(pa.record_batch({"text": texts}), **limits)
        return pa.concat_arrays([func(batch["text"]) for batch in slices])

    return F.arrow_udf(apply_to_slices, return_type)(clean_text_column())
