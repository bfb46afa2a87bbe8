"""Near-duplicate matching for arbitrarily long lines, whose edit budget grows with their length.

Enumerating the substrings that could be another line's segment is cubic in the budget. Instead,
lines are partitioned into blocks by length, with each line shuffled and staged once. A task indexes
the segments of one block and probes it with every substring of the staged lines of equal or
slightly greater length. No matching pair is missed. A line is read once for each block that may
contain a match for it.

In a dense cluster of near duplicates, every pair of lines shares most of its segments. Such a line
is compared with all lines of compatible length instead, and its many pairs are verified with a
bit-parallel edit distance.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from groupmix.llm.arrays import (
    MAX_COMPARE_WIDTH,
    to_code_points,
    common_prefix_lengths,
    offsets,
    run_indices,
    concat_ranges,
)
from groupmix.llm.corpus import iter_task_slices
from groupmix.operators.keyed import aggregate
from groupmix.sources.files import resolve_executor_filesystem
from groupmix.sources.folders import make_folder, create_scratch_folder

# Approximate maximum number of characters that a task indexes at once.
BLOCK_CHARS = 1 << 25

# A small corpus gets smaller blocks, down to this size, to spread dense clusters across tasks.
_SMALL_BLOCK_CHARS = 1 << 20
_BLOCKS_PER_CORE = 4

# Approximate maximum length ratio between the longest and shortest lines of a block.
_MAX_BLOCK_LENGTH_RATIO = 1.25

# A line with this many candidate matches in a block is treated as part of a dense cluster.
_DENSE_PAIRS_THRESHOLD = 32

_CHUNK_SIZE = 1 << 17
_BAND_BITS = 64

_PAIR_FIELDS = {
    "doc_id": "bigint",
    "line_no": "int",
    "source_doc_id": "bigint",
    "source_line_no": "int",
    "edits": "int",
}

# Matrices with one row per field of ``_PAIR_FIELDS`` and one column per pair.
_PairBatches = Iterator[np.ndarray]


class Texts(NamedTuple):
    """Texts stored as slices of a shared array of code points."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Texts":
        return Texts(self.codes, self.starts[rows], self.lengths[rows])


class _LengthBand(NamedTuple):
    """A run of adjacent length buckets (``grades``) and the blocks their lines are assigned to."""

    grades: list[int]
    shortest: int
    longest: int
    blocks: range


def find_similar_long_lines(lines: DataFrame, chars_per_edit: int) -> DataFrame:
    """Return all matching pairs of distinct ``(doc_id, line_no, length, text)`` rows.

    The budget is one edit per ``chars_per_edit`` characters of the shorter line. The earlier line
    is the source.
    """
    return _match_blocks(lines, lines, chars_per_edit, iter, _PAIR_FIELDS)


def find_long_line_links(
    lines: DataFrame, lengths: DataFrame, exact_dups: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Like :func:`find_similar_long_lines`, but return only each line's first pair per block.

    ``n_links`` counts the line's pairs in that block, which avoids quadratic output when many lines
    all match each other. ``lengths`` holds the ``length`` of every line, which saves a scan of the
    texts. Lines whose ``(doc_id, line_no, length)`` is in ``exact_dups`` are excluded.
    """
    with_tombstones = lines.unionByName(exact_dups, allowMissingColumns=True)
    return _match_blocks(
        with_tombstones,
        lengths,
        chars_per_edit,
        _first_link_per_line,
        _PAIR_FIELDS | {"n_links": "bigint"},
    )


def _match_blocks(
    lines: DataFrame,
    lengths: DataFrame,
    chars_per_edit: int,
    transform_pairs: Callable[[_PairBatches], _PairBatches],
    fields: dict[str, str],
) -> DataFrame:
    """Partition the lines into blocks and apply ``transform_pairs`` to each block's matching pairs.

    A row without text is a tombstone that excludes the line with the same key.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id in (
            block_id for batch in batches for block_id in batch["id"].to_pylist()
        ):
            for pair_batch in transform_pairs(
                _find_block_pairs(folder, bands, block_id, chars_per_edit)
            ):
                dtypes = (
                    np.int32 if sql_type == "int" else np.int64
                    for sql_type in fields.values()
                )
                yield pa.record_batch(
                    dict(zip(fields, map(np.ascontiguousarray, pair_batch, dtypes)))
                )

    spark = lines.sparkSession
    schema = ", ".join(map(" ".join, fields.items()))
    # Length buckets are logarithmic, so there are at most a few thousand to collect.
    bucket_expr = "int(256 * ln(length)) AS grade"
    stats_exprs = (
        "min(length) AS shortest",
        "max(length) AS longest",
        "sum(length) AS n_chars",
    )
    bucket_stats = aggregate(
        lengths.selectExpr("length", bucket_expr), ["grade"], *stats_exprs
    ).collect()
    bands = _plan_length_bands(bucket_stats, spark.sparkContext.defaultParallelism)
    if not bands:
        return spark.createDataFrame([], schema).filter("false")

    n_blocks = bands[-1].blocks.stop
    block_lookup = [
        {"grade": bucket, "first": band.blocks.start, "n": len(band.blocks)}
        for band in bands
        for bucket in band.grades
    ]
    block_expr = "int(first + pmod(xxhash64(doc_id, line_no), n)) AS block"
    partitioned = (
        lines.selectExpr("*", bucket_expr)
        .join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(block_lookup))),
            "grade",
            "left",
        )
        .selectExpr(block_expr, "doc_id", "line_no", "length", "text")
        .repartitionById(n_blocks, "block")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY block, doc_id, line_no) AS n_rows"
        )
        .filter("n_rows = 1")
        .drop("n_rows")
    )
    folder = make_folder(spark, create_scratch_folder(spark))
    partitioned.write.parquet(
        folder, mode="append", partitionBy="block", compression="zstd"
    )
    return spark.range(n_blocks, numPartitions=n_blocks).mapInArrow(
        match_partition, schema
    )


def _plan_length_bands(bucket_stats: list[Row], n_cores: int) -> list[_LengthBand]:
    """Pack adjacent length buckets into blocks. An oversized bucket gets several blocks."""
    target_chars = sum(row.n_chars for row in bucket_stats) // (
        _BLOCKS_PER_CORE * n_cores
    )
    block_chars = min(max(target_chars, _SMALL_BLOCK_CHARS), BLOCK_CHARS)
    groups: list[list[Row]] = []
    for row in sorted(bucket_stats):
        is_within_ratio = (
            groups and row.longest <= _MAX_BLOCK_LENGTH_RATIO * groups[-1][0].shortest
        )
        if (
            not is_within_ratio
            or sum(bucket.n_chars for bucket in [*groups[-1], row]) > block_chars
        ):
            groups.append([])
        groups[-1].append(row)
    block_counts = [
        -(-sum(row.n_chars for row in group) // block_chars) for group in groups
    ]
    return [
        _LengthBand(
            [row.grade for row in group],
            group[0].shortest,
            group[-1].longest,
            range(*block_bounds),
        )
        for group, block_bounds in zip(groups, pairwise(offsets(block_counts).tolist()))
    ]


def _find_block_pairs(
    folder: str, bands: list[_LengthBand], number: int, chars_per_edit: int
) -> _PairBatches:
    """Yield the pairs whose shorter line (the earlier one on a tie) is in block ``number``."""
    block_band = next(band for band in bands if number in band.blocks)
    max_length = block_band.longest + block_band.longest // chars_per_edit
    probe_blocks = (
        n
        for band in bands
        if block_band.shortest <= band.shortest <= max_length
        for n in band.blocks
    )
    if block_lines := list(_read_blocks(folder, [number], max_length)):
        block_lines = pa.concat_batches(block_lines)
        yield from _BlockIndex(block_lines, chars_per_edit).matches(
            _read_blocks(folder, probe_blocks, max_length)
        )


def _read_blocks(
    folder: str, block_ids: Iterable[int], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Read the staged lines of the given blocks, skipping those longer than ``max_length``."""
    file_system, root = resolve_executor_filesystem(folder)
    for block_id in block_ids:
        file_infos = file_system.get_file_info(
            fs.FileSelector(f"{root}/block={block_id}", True)
        )
        for path in (
            info.path for info in file_infos if info.base_name.endswith(".parquet")
        ):
            with pq.ParquetFile(
                path, filesystem=file_system, buffer_size=1 << 20
            ) as file:
                for batch in file.iter_batches(
                    8 * _CHUNK_SIZE // max_length + 1, use_threads=False
                ):
                    yield batch.filter(pc.less_equal(batch["length"], max_length))


def _first_link_per_line(pairs: _PairBatches) -> _PairBatches:
    """Keep each line's pair with the earliest source, and append a row of per-line pair counts."""

    def merge_links(link_batches: list[np.ndarray]) -> np.ndarray:
        links = np.hstack(link_batches)
        links = links[:, np.lexsort(links[3::-1])]
        group_starts = np.flatnonzero(
            np.append(True, (links[:2, 1:] != links[:2, :-1]).any(axis=0))
        )
        return np.vstack(
            [links[:-1, group_starts], np.add.reduceat(links[-1], group_starts)]
        )

    buffer, n_unmerged = [], 0
    for pair_batch in pairs:
        buffer.append(np.vstack([pair_batch, np.ones_like(pair_batch[0])]))
        if (n_unmerged := n_unmerged + pair_batch.shape[1]) > max(
            _CHUNK_SIZE, buffer[0].shape[1]
        ):
            buffer, n_unmerged = [merge_links(buffer)], 0
    if buffer:
        yield merge_links(buffer)


class _BlockIndex:
    """An inverted index of similar-length lines, keyed by segment prefix and position zone."""

    def __init__(self, rows: pa.RecordBatch, chars_per_edit: int):
        self.rows = rows
        self.lengths = rows["length"].to_numpy().astype(np.int64)
        self.places = _line_keys(rows)
        self.allowed = self.lengths // chars_per_edit
        self.by_length = np.argsort(self.lengths, kind="stable")
        self.fit_from = self.lengths[self.by_length]
        self.fit_to = self.fit_from + self.allowed[self.by_length]
        self.gram = int((self.lengths // (self.allowed + 1)).min())
        self.zone_bits = int(self.allowed.max()).bit_length() + 1
        self.sketch_bits = min(max(int(3 * self.lengths.max()).bit_length(), 6), 24)
        # Use longer n-grams for long texts, which share most of their short n-grams by chance.
        self.sketch_gram = 4 if self.lengths.max() < 512 else 7

        self.absent = np.empty((len(rows), 1 << self.sketch_bits - 6), np.uint64)
        row_offset, postings = 0, []
        for part in iter_task_slices([rows], max_bytes=_CHUNK_SIZE):
            texts = _to_texts(part)
            self.absent[row_offset : row_offset + len(part)] = ~self._sketches(texts, 1)
            postings.append(self._postings(texts, row_offset))
            row_offset += len(part)
        self.postings = np.concatenate(postings)
        del postings
        self.postings.sort()
        keys = (self.postings >> 32).astype(np.uint32)
        self.slot_shift = 32 - len(keys).bit_length()
        self.slots = np.zeros((1 << 32 - self.slot_shift) + 1, np.int32)
        np.add.at(self.slots, (keys >> self.slot_shift) + 1, np.int32(1))
        np.cumsum(self.slots, dtype=np.int32, out=self.slots)
        # A per-slot bitmask over four more key bits rejects most misses without reading postings.
        self.marks = np.zeros(len(self.slots), np.uint16)
        np.bitwise_or.at(self.marks, keys >> self.slot_shift, _key_bitmask(keys))

    def matches(self, batches: Iterator[pa.RecordBatch]) -> _PairBatches:
        """Match probe lines against indexed lines that are shorter, or equally long and earlier."""
        rows, pairs, buffered_cost = [], [], 0
        for part in iter_task_slices(batches, max_bytes=_CHUNK_SIZE):
            for probe_ids, index_ids in self._close(part):
                unique_ids, probe_ids = np.unique(probe_ids, return_inverse=True)
                pairs.append([probe_ids + sum(map(len, rows)), index_ids])
                rows.append(part.take(unique_ids))
                # Texts dominate memory use, and the pairs of a dense cluster share their texts.
                weight = (
                    1
                    if len(probe_ids) >= _DENSE_PAIRS_THRESHOLD * len(unique_ids)
                    else 4
                )
                if (
                    buffered_cost := buffered_cost
                    + weight * self.allowed[index_ids].sum()
                ) >= 4 * _CHUNK_SIZE:
                    yield from self._verified(
                        pa.concat_batches(rows), *np.hstack(pairs)
                    )
                    rows, pairs, buffered_cost = [], [], 0
        if rows:
            yield from self._verified(pa.concat_batches(rows), *np.hstack(pairs))

    def _close(self, part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs that pass the sketch filter.

        Probe sketches use non-overlapping n-grams, so an edit changes at most one of them.
        """
        texts = _to_texts(part)
        line_keys = _line_keys(part)
        sketches = self._sketches(texts, self.sketch_gram)
        # A repetitive text has too few distinct n-grams for its sketch to reject anything.
        is_selective = (
            np.bitwise_count(sketches).sum(axis=1) * self.sketch_gram
            > 0.8 * texts.lengths
        )
        for probe_ids, index_ids in self._candidates(texts, is_selective):
            unmatched_bits = sketches.take(probe_ids, axis=0) & self.absent.take(
                index_ids, axis=0
            )
            is_close = (
                np.bitwise_count(unmatched_bits).sum(axis=1, dtype=np.int32)
                <= self.allowed[index_ids]
            )
            probe_ids = probe_ids[is_close]
            index_ids = index_ids[is_close]
            is_ordered = texts.lengths[probe_ids] > self.lengths[index_ids]
            is_ordered |= _is_later(line_keys[:, probe_ids], self.places[:, index_ids])
            if is_ordered.any():
                yield probe_ids[is_ordered], index_ids[is_ordered]

    def _verified(
        self, rows: pa.RecordBatch, probe_ids: np.ndarray, index_ids: np.ndarray
    ) -> _PairBatches:
        """Yield the candidate pairs whose edit distance is within budget.

        Pairs with a similar length difference are batched together, as they need the same band.
        """
        unique_ids, inverse = np.unique(index_ids, return_inverse=True)
        longer = _to_texts(rows).take(probe_ids)
        shorter = _to_texts(self.rows.take(unique_ids)).take(inverse)
        edits = np.empty_like(probe_ids)
        limits = self.allowed[index_ids]
        is_dense = (np.bincount(probe_ids)[probe_ids] >= _DENSE_PAIRS_THRESHOLD) & (
            limits < _BAND_BITS
        )
        is_dense &= is_dense.sum() >= _DENSE_PAIRS_THRESHOLD**2
        if len(pair_ids := np.flatnonzero(is_dense)):
            edits[pair_ids] = bit_parallel_edit_distances(
                shorter.take(pair_ids), longer.take(pair_ids), limits[pair_ids]
            )
        order = np.argsort(longer.lengths - shorter.lengths, kind="stable")
        order = order[~is_dense[order]]
        for pair_ids in filter(
            len, np.array_split(order, 4 * limits[order].sum() // _CHUNK_SIZE + 1)
        ):
            edits[pair_ids] = edit_distances(
                shorter.take(pair_ids), longer.take(pair_ids), limits[pair_ids]
            )
        if len(matched := np.flatnonzero(edits <= limits)):
            probe_keys = _line_keys(rows)[:, probe_ids[matched]]
            index_keys = self.places[:, index_ids[matched]]
            later, earlier = np.where(
                _is_later(probe_keys, index_keys),
                [probe_keys, index_keys],
                [index_keys, probe_keys],
            )
            yield np.vstack([later, earlier, edits[matched]])

    def _candidates(
        self, texts: Texts, is_selective: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, indexed) row pairs where the probe may contain a segment."""
        n_zones = (texts.lengths >> self.zone_bits) + 1
        zone_starts = concat_ranges(0, n_zones) << self.zone_bits
        zone_widths = np.minimum(
            np.repeat(texts.lengths, n_zones) - zone_starts, 1 << self.zone_bits
        )
        keys = _hash_char_ngrams(texts.codes, self.gram)
        keys += np.repeat(self._salt(zone_starts), zone_widths)
        positions = np.flatnonzero(
            self.marks.take(keys >> self.slot_shift) & _key_bitmask(keys) != 0
        )
        keys = keys[positions]
        rows = np.searchsorted(texts.starts, positions, "right") - 1
        slot_starts = self.slots.take(keys >> self.slot_shift)
        n_hits = self.slots.take((keys >> self.slot_shift) + 1) - slot_starts
        max_segments = int(self.allowed.max() + 1)
        batch_size = _CHUNK_SIZE // max_segments + 1

        # Comparing two sketches costs about as much as processing hits on 1/16 of a line's segments.
        compatible_starts = np.searchsorted(self.fit_to, texts.lengths)
        n_compatible = (
            np.searchsorted(self.fit_from, texts.lengths, "right") - compatible_starts
        )
        is_dense = np.bincount(rows, n_hits, len(compatible_starts)) > max_segments * (
            n_compatible // 16 + _DENSE_PAIRS_THRESHOLD
        )
        is_dense &= is_selective
        for probe_id in np.flatnonzero(is_dense):
            compatible_ids = self.by_length[compatible_starts[probe_id] :][
                : n_compatible[probe_id]
            ]
            for index_ids in np.split(
                compatible_ids, range(batch_size, len(compatible_ids), batch_size)
            ):
                yield np.full_like(index_ids, probe_id), index_ids
        n_hits[is_dense[rows]] = 0

        hit_offsets = offsets(n_hits)
        seen = np.zeros(0, np.int64)
        chunk_starts = np.searchsorted(
            hit_offsets, np.arange(0, hit_offsets[-1], _CHUNK_SIZE)
        )
        for low, high in pairwise(np.unique([*chunk_starts, len(positions)])):
            hits = low + run_indices(n_hits[low:high])
            postings = self.postings[
                concat_ranges(slot_starts[low:high], n_hits[low:high])
            ]
            is_key_match = postings >> 32 == keys[hits]
            hits = hits[is_key_match]
            postings = postings[is_key_match].astype(np.uint32).astype(np.int64)
            probe_ids = rows[hits]
            index_ids = postings // max_segments
            segment = postings - index_ids * max_segments
            length = self.lengths[index_ids]
            max_edits = self.allowed[index_ids]
            length_diff = texts.lengths[probe_ids] - length
            shift = (
                positions[hits]
                - texts.starts[probe_ids]
                - length * segment // (max_edits + 1)
            )
            is_valid_shift = (abs(shift) <= segment) & (
                abs(length_diff - shift) <= max_edits - segment
            )
            pairs = np.sort(
                (probe_ids << 32 | index_ids)[is_valid_shift & (length_diff >= 0)]
            )
            pairs = np.setdiff1d(
                pairs[np.diff(pairs, prepend=-1) > 0], seen, assume_unique=True
            )
            seen = np.append(seen, pairs)
            seen = seen[seen >> 32 == rows[high - 1]]
            for start in range(0, len(pairs), batch_size):
                yield np.divmod(pairs[start : start + batch_size], 1 << 32)

    def _postings(self, texts: Texts, first: int) -> np.ndarray:
        """Build postings with the key in the high 32 bits and the line and segment in the low 32.

        A segment's shifted position falls in at most two zones, and it is indexed under each.
        """
        n_segments = self.allowed[first : first + len(texts.lengths)] + 1
        row = run_indices(n_segments)
        segment = concat_ranges(0, n_segments)
        start = texts.lengths[row] * segment // n_segments[row]
        prefix_hashes = _hash_char_ngrams(texts.codes, self.gram)[
            texts.starts[row] + start
        ]
        left_keys = prefix_hashes + self._salt(
            start - np.minimum(segment, n_segments[row] - 1 - segment)
        )
        right_keys = prefix_hashes + self._salt(start + segment)
        segment_ids = ((first + row) * (self.allowed.max() + 1) + segment).astype(
            np.uint64
        )
        postings = [
            keys.astype(np.uint64) << 32 | segment_ids
            for keys in (left_keys, right_keys)
        ]
        return np.append(postings[0], postings[1][left_keys != right_keys])

    def _salt(self, positions: np.ndarray) -> np.ndarray:
        return (positions.astype(np.uint32) >> self.zone_bits) * np.uint32(0x85EBCA6B)

    def _sketches(self, texts: Texts, stride: int) -> np.ndarray:
        """Return a bitset of each text's hashed n-grams, sampled every ``stride`` characters."""
        ends = texts.starts + texts.lengths
        partial_starts = np.maximum(ends - self.sketch_gram + 1, texts.starts)
        start, cutoff, stop = (
            -(-position // stride) for position in (texts.starts, partial_starts, ends)
        )
        bit_indices = np.repeat(np.arange(len(ends)) << self.sketch_bits, stop - start)
        bit_indices += (
            _hash_char_ngrams(texts.codes, self.sketch_gram)[::stride]
            >> 32 - self.sketch_bits
        )
        bit_indices[concat_ranges(cutoff, stop - cutoff)] = -1
        bits = np.zeros((len(ends) << self.sketch_bits) + 1, bool)
        bits[bit_indices] = True
        return np.packbits(bits[:-1]).view(np.uint64).reshape(len(ends), -1)


def edit_distances(a: Texts, b: Texts, limits: np.ndarray) -> np.ndarray:
    """Return the edit distance of each pair, capped at its limit plus one.

    No limit may exceed a text's length. For 0, 1, 2, ... edits, this tracks the furthest-reaching
    point on each diagonal (Ukkonen, 1985), pruning diagonals from which no pair can finish within
    its limit.
    """
    dtype = np.min_scalar_type(max(a.codes.max(), b.codes.max()))
    codes = [
        np.pad(texts.codes.astype(dtype), (0, MAX_COMPARE_WIDTH)) for texts in (a, b)
    ]
    distances = limits + 1
    active = np.flatnonzero(abs(b.lengths - a.lengths) <= limits)
    pair_params = np.stack([a.starts, a.lengths, b.starts, b.lengths, limits]).astype(
        np.int32
    )[:, active]
    frontier = np.zeros((1, len(active)), np.int32)
    min_diag = 0
    for edits in count():
        a_start, a_length, b_start, b_length, limit = pair_params
        diagonals = np.arange(min_diag, min_diag + len(frontier), dtype=np.int32)[
            :, None
        ]
        stop = np.minimum(a_length, b_length - diagonals)
        frontier = np.minimum(frontier, stop)
        suffixes = a_start + frontier, b_start + diagonals + frontier, stop - frontier
        frontier += common_prefix_lengths(*codes, *map(np.ravel, suffixes)).reshape(
            frontier.shape
        )
        target_diag = b_length - a_length
        is_done = ((frontier == a_length) & (diagonals == target_diag)).any(axis=0)
        distances[active[is_done]] = edits
        is_active = ~is_done & (edits < limit)
        if not is_active.any():
            return distances
        active = active[is_active]
        pair_params = pair_params.compress(is_active, axis=1)
        padded = np.full((len(frontier) + 4, len(active)), -2, np.int32)
        padded[2:-2] = frontier.compress(is_active, axis=1)
        frontier = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
        target_diag = target_diag[is_active]
        remaining_edits = limit[is_active] - edits - 1
        next_min_diag = max(min_diag - 1, int((target_diag - remaining_edits).min()))
        frontier = frontier[
            next_min_diag
            - min_diag
            + 1 : (target_diag + remaining_edits).max()
            - min_diag
            + 2
        ]
        min_diag = next_min_diag


def bit_parallel_edit_distances(a: Texts, b: Texts, limits: np.ndarray) -> np.ndarray:
    """Like :func:`edit_distances`, for limits under 64 and many pairs per text of ``b``.

    The text of ``b`` must be the longer one, by no more than the limit. Each column of the diagonal
    band is stored as bit vectors of its positive and negative vertical deltas (Hyyrö, 2003), so
    the cost does not depend on the number of edits.
    """
    one = np.uint64(1)
    length_diff = b.lengths - a.lengths
    n_columns = int(a.lengths.max())
    # The number of diagonals a band starts early, rounded up so that pairs can share windows.
    slack = _BAND_BITS - limits.max()
    band_offset = -(-((limits - length_diff) // 2) // slack) * slack
    _, first_pairs, window_ids, _ = np.unique_all(b.starts * _BAND_BITS + band_offset)
    lengths = b.lengths[first_pairs]
    alphabet, symbols = np.unique(
        b.codes[concat_ranges(b.starts[first_pairs], lengths)], return_inverse=True
    )

    # One mask of band positions per window and symbol. Symbol 0 is out-of-alphabet, 1 is padding.
    n_symbols = len(alphabet) + 2
    masks = np.zeros(len(first_pairs) * n_symbols, np.uint64)
    incoming = np.ones((lengths.max() + _BAND_BITS, len(first_pairs)), np.int64)
    incoming[concat_ranges(band_offset[first_pairs], lengths), run_indices(lengths)] = (
        symbols + 2
    )
    incoming += np.arange(len(first_pairs)) * n_symbols
    code_to_symbol = np.zeros(
        max(a.codes.max(), alphabet[-1]) + 1, np.min_scalar_type(n_symbols)
    )
    code_to_symbol[alphabet] = np.arange(2, n_symbols)
    a_symbols = code_to_symbol[a.codes]
    mask_offsets = window_ids * n_symbols
    min_length = a.lengths.min()

    v_neg = (one << band_offset.astype(np.uint64)) - one
    target_bit = one << (band_offset + length_diff).astype(np.uint64)
    v_pos = ~v_neg
    n_zero_deltas = np.zeros(len(limits), np.min_scalar_type(n_columns))
    for column, mask_indices in zip(range(1 - _BAND_BITS, n_columns), incoming):
        masks >>= one
        masks[mask_indices] |= one << _BAND_BITS - 1
        if column < 0:
            continue
        if column >= min_length:
            target_bit[a.lengths == column] = 0
        match_mask = masks.take(
            mask_offsets + a_symbols[column:].take(a.starts, mode="clip")
        )
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        n_zero_deltas += diag_zero & target_bit != 0
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        diag_zero >>= one
        v_pos = h_neg | ~(diag_zero | h_pos)
        v_neg = diag_zero & h_pos
    return np.minimum(b.lengths - n_zero_deltas, limits + 1)


def _to_texts(part: pa.RecordBatch) -> Texts:
    codes, lengths = to_code_points(part["text"])
    return Texts(codes, offsets(lengths)[:-1], lengths)


def _line_keys(part: pa.RecordBatch) -> np.ndarray:
    return np.stack([part["doc_id"].to_numpy(), part["line_no"].to_numpy()])


def _is_later(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left[0] == right[0], left[1] > right[1], left[0] > right[0])


def _hash_char_ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash the ``n``-gram starting at each position by repeatedly doubling the window width."""
    hashes = np.append(codes, np.zeros(n - 1, np.uint32))
    width = 1
    hashes *= np.uint32(0x9E3779B1)
    shifted = np.empty_like(hashes)
    while width < n:
        step = min(width, n - width)
        factor = np.uint32(pow(0xC2B2AE35, width, 1 << 32))
        shifted = np.multiply(hashes[step:], factor, out=shifted[:-step])
        hashes = np.add(hashes[:-step], shifted, out=hashes[:-step])
        width += step
    return hashes


def _key_bitmask(keys: np.ndarray) -> np.ndarray:
    return (np.uint32(1) << (keys >> 4 & 15)).astype(np.uint16)
