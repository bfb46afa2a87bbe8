"""Hash-only first probe of the segment index, run over every line in the corpus.

Each line has about a dozen keys, and almost none match another line's. Keys are therefore computed
without materializing substrings and shuffled in serialized form, one row per chunk and key range.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groupmix.llm.arrays import (
    to_binary_array,
    to_code_points,
    offsets,
    run_indices,
    concat_ranges,
    mix64,
)
from groupmix.llm.corpus import iter_task_slices

# Approximate limit on the keys a task holds at once, either as a chunk to partition or a key range.
_KEYS_PER_CHUNK = 1 << 17

# The base of the polynomial substring hash, and its inverse modulo 2**64.
_HASH_BASES = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)

# ``is_met`` marks a line that is already known to share a key with a different line.
_ENTRY_DTYPE = np.dtype(
    {
        "names": ["key", "doc_id", "line_no", "digest", "is_indexed", "is_met"],
        "formats": ["<u8", "<i8", "<i4", "<u4", "?", "?"],
    }
)


@dataclass(frozen=True)
class EditBudget:
    """Edit distance threshold: one edit per ``chars_per_edit`` characters of the shorter line.

    An edit inserts, deletes or substitutes a character. Lines too short for one edit must match
    exactly. ``max_edits`` caps the threshold and is only required for enumerating ``probes``.
    """

    max_edits: int | None = None
    chars_per_edit: int = 16

    def __post_init__(self):
        if self.max_edits not in (None, *range(1, 31)) or self.chars_per_edit < 2:
            raise ValueError(f"{self} is out of range")

    def sql(self, length: str) -> str:
        return f"int(least({self.max_edits}, ({length}) DIV {self.chars_per_edit}))"

    def probes(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each ``(allowed_edits, length_diff, segment, shift)`` at which to probe the index.

        The indexed line is ``length_diff`` characters shorter and has ``allowed_edits + 1``
        segments. In a match, some unedited segment has no more edits than segments on either side.
        """
        for allowed_edits in range(1, self.max_edits + 1):
            for length_diff, segment in np.ndindex(
                allowed_edits + 1, allowed_edits + 1
            ):
                for shift in range(-segment, segment + 1):
                    if abs(length_diff - shift) <= allowed_edits - segment:
                        yield allowed_edits, length_diff, segment, shift


def find_candidate_lines(
    texts: DataFrame, n_lines: int, budget: EditBudget
) -> DataFrame:
    """Return candidate ``(doc_id, line_no)`` rows, which may contain false positives.

    The result includes the first occurrence of every line that matches a different line.
    """
    n_ranges = n_lines * len(list(budget.probes())) // _KEYS_PER_CHUNK + 1

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in map(_deduplicate_entries, _iter_entry_chunks(batches, budget)):
            entries = entries.take(np.argsort(entries["key"], kind="stable"))
            key_range = ((entries["key"] >> 32) * np.uint64(n_ranges) >> 32).astype(
                np.int64
            )
            range_ids, counts = np.unique(key_range, return_counts=True)
            yield pa.record_batch(
                {"key_range": range_ids, "entries": to_binary_array(entries, counts)}
            )

    def find_key_matches(rows: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(rows["entries"].to_pylist()), _ENTRY_DTYPE)
        order, sizes, is_shared, is_indexed = _group_by_key(entries)
        matched = entries[
            order[np.repeat(is_shared & is_indexed, sizes) | entries["is_met"][order]]
        ]
        return pa.table(
            {"doc_id": matched["doc_id"].copy(), "line_no": matched["line_no"].copy()}
        )

    partitioned = texts.mapInArrow(
        partition_entries, "key_range bigint, entries binary"
    )
    return partitioned.groupBy("key_range").applyInArrow(
        find_key_matches, "doc_id bigint, line_no int"
    )


def _iter_entry_chunks(
    batches: Iterator[pa.RecordBatch], budget: EditBudget
) -> Iterator[np.ndarray]:
    chunk = []
    for batch in iter_task_slices(batches):
        chunk.append(_build_entries(batch, budget))
        if sum(map(len, chunk)) >= _KEYS_PER_CHUNK:
            yield np.concatenate(chunk)
            chunk = []
    if chunk:
        yield np.concatenate(chunk)


def _build_entries(batch: pa.RecordBatch, budget: EditBudget) -> np.ndarray:
    """Build every line's key entries, hashing substrings as differences of prefix sums."""
    code_points, n_chars = to_code_points(batch["text"], "\n")
    ends = np.flatnonzero(code_points == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    powers, inverses = (
        np.cumprod(np.full(len(code_points), base, np.uint64)) for base in _HASH_BASES
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers, out=prefix_sums[1:])

    def hash_substrings(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((prefix_sums[end] - prefix_sums[start]) * inverses[start])

    n_lines = np.diff(np.searchsorted(ends, offsets(n_chars)))
    lines = np.zeros(len(ends), _ENTRY_DTYPE)
    lines["doc_id"] = batch["doc_id"].to_numpy()[run_indices(n_lines)]
    lines["line_no"] = concat_ranges(0, n_lines)
    lines["digest"] = hash_substrings(starts, ends) + (ends - starts).astype(np.uint64)

    entries = []
    for allowed_edits, length_diff, segment, shift in budget.probes():
        lengths = ends - starts - length_diff
        idx = np.flatnonzero(
            np.minimum(lengths // budget.chars_per_edit, budget.max_edits)
            == allowed_edits
        )
        bounds = (
            starts[idx] + shift + lengths[idx] * n // (allowed_edits + 1)
            for n in (segment, segment + 1)
        )
        entries.append(lines.take(idx))
        entries[-1]["key"] = hash_substrings(*bounds) + mix64(
            (lengths[idx] << 5 | segment).astype(np.uint64)
        )
        entries[-1]["is_indexed"] = length_diff == shift == 0
    return np.concatenate(entries)


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Keep one entry per key in a chunk, so that a common segment cannot skew its key range.

    Later duplicates of a line are dropped. Entries of different lines that share a key are flagged
    as matched and emitted under salted keys.
    """
    entries = entries.take(np.argsort(entries["doc_id"], kind="stable"))
    order, sizes, is_shared, is_indexed = _group_by_key(entries)
    first_entries = entries.take(np.minimum.reduceat(order, offsets(sizes)[:-1]))
    first_entries["is_indexed"], first_entries["is_met"] = is_indexed, is_shared
    matched = entries[order[np.repeat(is_shared, sizes)]]
    matched["key"], matched["is_met"] = (
        mix64(matched["key"] ^ matched["doc_id"].astype(np.uint64)),
        True,
    )
    return np.concatenate([first_entries, matched])


def _group_by_key(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group entries by key.

    Return the sort order and, per key, its entry count, whether different lines share it, and
    whether any of its entries is an indexed segment.
    """
    order = np.argsort(entries["key"])
    keys = entries["key"][order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    digests = entries["digest"][order]
    has_distinct_lines = np.minimum.reduceat(digests, starts) != np.maximum.reduceat(
        digests, starts
    )
    is_matched, is_indexed = (
        np.logical_or.reduceat(entries[flag][order], starts)
        for flag in ("is_met", "is_indexed")
    )
    return (
        order,
        np.diff(starts, append=len(keys)),
        has_distinct_lines | is_matched,
        is_indexed,
    )
