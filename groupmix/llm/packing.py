"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to
minimize the sum of N(g) squared, which keeps gaps of every size available for later pieces (Csirik,
Johnson, Kenyon, Orlin, Shor and Weber, *On the sum-of-squares algorithm for bin packing*, 2006).
The original algorithm targets an unbounded stream. A corpus is finite, so this version packs the
longest pieces first and opens a new sequence only when a piece fits in no open one.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import to_binary_array, run_indices, concat_ranges
from groupmix.llm.corpus import deduplicate_by_id, select_texts
from groupmix.llm.tokens import TASK_BYTES, Encoder
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import estimate_task_count
from groupmix.sources.staging import stage

# Pieces are hash-partitioned into pools of about this size, each packed by a single task.
POOL_PIECES = 1 << 16

_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


def tokenize_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize full texts and return ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. ``start`` is the piece's token offset in the document, and ``ids`` holds
    little-endian unsigned 32-bit integers.

    A null or empty text yields only the end token. Rows with a null ``doc_id`` are dropped, and
    duplicate IDs resolve to the greatest text. Other columns are ignored, and empty input returns
    no rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, counts in encoder.encode(batches):
            n_pieces = -(-counts // capacity)
            doc_idx = run_indices(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            end = counts[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(token_ids, end - start),
                }
            )

    texts = select_texts(deduplicate_by_id(docs))
    return texts.coalesce(estimate_task_count(texts, TASK_BYTES)).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties, so the result is
    independent of input partitioning. Only those columns and ``length`` are sent to the packing
    tasks. Other columns pass through, but an existing ``sequence_id`` or ``offset`` is replaced.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    n_pools = pieces.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(_LONGEST_FIRST)
        sequences, piece_offsets = pack_sum_of_squares(
            pool["length"].to_numpy(), capacity
        )
        sequence_ids = sequences * n_pools + pool["pool"].to_numpy()
        columns = [pool["doc_id"], pool["piece"], sequence_ids, piece_offsets]
        return pa.table(columns, names=["doc_id", "piece", "sequence_id", "offset"])

    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), n_pools).alias("pool")
    pools = pieces.select("doc_id", "piece", "length", pool_id).groupBy("pool")
    schema = "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    return pieces.join(
        stage(pools.applyInArrow(pack_pool, schema)), ["doc_id", "piece"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into unpadded ``(sequence_id, n_tokens, pieces, ids)`` rows."""
    return aggregate(
        packed,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, length, doc_id, piece))) AS pieces",
        "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence index and offset."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    sequences, piece_offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for row, length in enumerate(lengths.tolist()):
        remaining_gaps = np.flatnonzero(gap_counts[length:])
        if len(remaining_gaps):
            # Placing a piece decrements the old gap's count and increments the new gap's count,
            # unless it fills the sequence and closes it.
            cost_increase = np.where(
                remaining_gaps > 0, 2 * gap_counts[remaining_gaps] + 1, 0
            )
            cost_decrease = 2 * gap_counts[remaining_gaps + length] - 1
            gap = int(remaining_gaps[np.argmin(cost_increase - cost_decrease)]) + length
            sequence = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, sequence = capacity, n_sequences
            n_sequences += 1
        sequences[row], piece_offsets[row] = sequence, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence)
            gap_counts[gap - length] += 1
    return sequences, piece_offsets
