"""Detection of benchmark passages in documents, including reformatted or lightly edited copies.

Items are searched for in full and by sliding window. A window of m characters that occurs with at
most k edits leaves m + 1 - q(k + 1) of its q-grams intact, on k + 1 adjacent diagonals
(Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, *Efficient q-gram filters for finding all
epsilon-matches over a given length*, 2006). Only bands with that many hits are aligned, and the
filter has no false negatives. Documents are scanned within their partitions and never shuffled.

Adjacent windows share most of their q-grams, so they are indexed together as one segment, called
a piece.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import to_code_points, offsets, run_indices, concat_ranges
from groupmix.llm.corpus import (
    SLICE_BYTES,
    map_slices,
    iter_task_slices,
    clean_text_column,
    select_texts,
)
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.sources.staging import stage

# Approximate limit on pieces per broadcast. Each extra block requires another pass over the documents.
BLOCK_WINDOWS = 50_000

_QGRAM_LENGTH = 8
_HITS_AT_ONCE = 1 << 19
_BANDS_PER_CHUNK = 1 << 12
_CHARS_PER_CHUNK = 1 << 20

# A hit is packed into one integer: the piece index, then the diagonal, biased to be non-negative.
_DIAGONAL_BITS = 33
_DIAGONAL_BIAS = 1 << 31


@dataclass(frozen=True)
class MatchRule:
    """Leak criteria: an item or one of its windows matches within ``error_rate`` edits per character.

    Texts are compared in lower case, with each run of non-alphanumeric characters collapsed to one
    space. Any ``window`` consecutive characters of an item form a window.
    A shorter item is a single window. Items under ``min_chars`` could match by chance and are skipped.
    """

    window: int = 64
    error_rate: float = 0.1
    min_chars: int = 32

    def __post_init__(self):
        if not _QGRAM_LENGTH <= self.min_chars <= self.window:
            raise ValueError(
                f"min_chars must lie between {_QGRAM_LENGTH} and the window"
            )
        if not 0 <= self.error_rate < 1 / _QGRAM_LENGTH:
            raise ValueError(f"The error rate must lie between 0 and 1/{_QGRAM_LENGTH}")
        # Longer items always retain an intact q-gram, so only these lengths need checking.
        lengths = np.arange(
            self.min_chars,
            int(_QGRAM_LENGTH / (1 - _QGRAM_LENGTH * self.error_rate)) + 2,
        )
        if (self.hits_needed(lengths) < 1).any():
            raise ValueError(
                f"At this error rate a match need not share {_QGRAM_LENGTH} characters in a row"
            )

    def edits_allowed(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def hits_needed(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - _QGRAM_LENGTH * (self.edits_allowed(lengths) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it has a match for.

    Columns: ``doc_id``; ``item_id``; ``coverage``, the fraction of the item's windows matched, or 1
    if the whole item matches; ``edits`` in the closest match; and ``start`` and ``end``, the
    half-open character range spanning all matches.

    Null and empty texts match nothing, and an empty table on either side gives no rows. Rows that
    share an id, including null, are aggregated together. Other columns are ignored.
    """
    pieces = stage(_split_benchmark_items(benchmark, rule))
    n_blocks = pieces.count() // block_windows + 1
    match_dfs = []
    for block_index in range(n_blocks):
        block = pieces.filter(f"pmod(xxhash64(piece), {n_blocks}) = {block_index}")
        block = block.select("piece", "width").distinct().toArrow()
        match_dfs.append(stage(_scan(select_texts(docs), block, rule)))
    span_aggs = ["min(edits) AS edits", "min(start) AS start", "max(end) AS end"]
    window_matches = aggregate(
        reduce(DataFrame.union, match_dfs), ["doc_id", "window"], *span_aggs
    )
    item_matches = skew_join(window_matches, _build_windows(pieces), ["window"])
    coverage_agg = (
        "IF(bool_or(is_whole), 1D, try_divide(count(*), max(n_windows))) AS coverage"
    )
    return aggregate(item_matches, ["doc_id", "item_id"], coverage_agg, *span_aggs)


def _split_benchmark_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Split items into ``(item_id, piece, width, is_whole)`` rows, where ``width`` is the window size."""
    column_types = {
        "item_id": "int64",
        "piece": "string",
        "width": "int32",
        "is_whole": "bool",
    }

    def split_items(batch: pa.RecordBatch) -> dict:
        codes, _, _ = _normalise(batch["text"], fence=1)
        texts = [
            text.rstrip() for text in codes.tobytes().decode("utf-32-le").split("\0")
        ]
        rows, step = [], rule.window // 2
        for item_id, text in zip(batch["item_id"].to_pylist(), texts):
            if len(text) >= rule.min_chars:
                rows.append((item_id, text, len(text), True))
            if len(text) > rule.window:
                for start in range(0, len(text) - rule.window + 1, step):
                    piece = text[start : start + rule.window + step - 1]
                    rows.append((item_id, piece, rule.window, False))
        return dict(
            zip(column_types, pa.array(rows, pa.struct(column_types)).flatten())
        )

    items = benchmark.select(
        benchmark["item_id"].cast("bigint"), clean_text_column().alias("text")
    )
    return map_slices(
        items, split_items, "item_id bigint, piece string, width int, is_whole boolean"
    )


def _build_windows(pieces: DataFrame) -> DataFrame:
    """Return distinct ``(item_id, window)`` rows, including whole items, with ``n_windows`` per item."""
    exploded = pieces.selectExpr(
        "*", "explode(sequence(1, length(piece) - width + 1)) AS start"
    )
    all_windows = exploded.withColumn(
        "window", F.expr("substring(piece, start, width)")
    )
    windows = aggregate(
        all_windows, ["item_id", "window"], "bool_or(is_whole) AS is_whole"
    )
    return windows.selectExpr(
        "*", "count_if(!is_whole) OVER (PARTITION BY item_id) AS n_windows"
    )


def _scan(texts: DataFrame, pieces: pa.Table, rule: MatchRule) -> DataFrame:
    """Find every occurrence in ``texts`` of any window of ``pieces``."""
    broadcast_pieces = texts.sparkSession.sparkContext.broadcast(
        pieces.combine_chunks()
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _WindowIndex(broadcast_pieces.value, rule)
        # Padding longer than the edit budget prevents alignments from spanning two documents.
        padding = index.band + _QGRAM_LENGTH
        for batch in iter_task_slices(batches, max_rows=SLICE_BYTES // padding + 1):
            codes, original_positions, text_offsets = _normalise(batch["text"], padding)
            for piece, diagonal in index.promising_bands(codes):
                window, edits, start, end = index.matches(codes, piece, diagonal)
                row = (
                    np.searchsorted(
                        text_offsets, original_positions[(start + end) // 2], "right"
                    )
                    - 1
                )
                span = original_positions.take([start, end - 1], mode="clip") + [
                    [0],
                    [1],
                ]
                span = (
                    np.clip(span, text_offsets[row], text_offsets[row + 1] - padding)
                    - text_offsets[row]
                )
                columns = [batch["doc_id"].take(row), window, edits, *span]
                yield pa.record_batch(
                    columns, names=["doc_id", "window", "edits", "start", "end"]
                )

    schema = "doc_id bigint, window string, edits int, start bigint, end bigint"
    return texts.mapInArrow(scan_partition, schema)


def _normalise(
    texts: pa.Array, fence: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points of the texts, each text padded with ``fence`` zeros.

    Also returns each character's position in the padded input, and each padded text's start offset.
    """
    codes, counts = to_code_points(pc.utf8_lower(texts), " " * fence)
    text_offsets = offsets(counts)
    alphabet = np.arange(codes.max() + 1, dtype=np.uint32)
    codes = np.where(np.strings.isalnum(alphabet.view("U1")), alphabet, np.uint32(32))[
        codes
    ]
    codes[(text_offsets[1:, None] - 1 - np.arange(fence)).ravel()] = 0
    keep_mask = codes != 32
    keep_mask[1:] |= codes[:-1] > 32
    original_positions = np.flatnonzero(keep_mask)
    return codes[original_positions], original_positions, text_offsets


class _WindowIndex:
    """Inverted index of q-gram positions in a block of pieces. Hash collisions only add extra hits."""

    def __init__(self, pieces: pa.Table, rule: MatchRule):
        self.letters, self.lengths = to_code_points(pieces["piece"])
        self.text, self.firsts = (
            "".join(pieces["piece"].to_pylist()),
            offsets(self.lengths)[:-1],
        )
        self.widths = pieces["width"].to_numpy().astype(np.int64)
        self.allowed, self.needed = rule.edits_allowed(self.widths), rule.hits_needed(
            self.widths
        )
        self.band = int(self.allowed.max(initial=0))

        n_grams = self.lengths - _QGRAM_LENGTH + 1
        self.slot_bits = min(int(n_grams.sum()).bit_length() + 4, 23)
        slots = self._slots(self.letters)[concat_ranges(self.firsts, n_grams)]
        postings = (
            (run_indices(n_grams) << _DIAGONAL_BITS)
            + _DIAGONAL_BIAS
            - concat_ranges(0, n_grams)
        )
        self.postings = postings[np.argsort(slots)]
        self.starts = offsets(np.bincount(slots, minlength=1 << self.slot_bits)).astype(
            np.int32
        )
        self.is_used = np.diff(self.starts) > 0

    def promising_bands(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece indices and lowest diagonals of the bands with enough hits, in chunks."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.is_used[slots])
        posting_starts = self.starts[slots[positions]]
        n_hits = self.starts[slots[positions] + 1] - posting_starts
        hit_offsets = offsets(n_hits)
        chunk_starts = np.searchsorted(
            hit_offsets, np.arange(0, hit_offsets[-1], _HITS_AT_ONCE)
        )
        for low, high in pairwise(np.unique([*chunk_starts, len(positions)])):
            # Overlap the next chunk, so that a match crossing the boundary is complete in this one.
            high = np.searchsorted(
                positions, positions[high - 1] + self.widths.max() + self.band
            )
            counts = n_hits[low:high]
            hits = self.postings[
                concat_ranges(posting_starts[low:high], counts)
            ] + np.repeat(positions[low:high], counts)
            pieces, biased_diagonals = np.divmod(
                self._dense(np.sort(hits)), 1 << _DIAGONAL_BITS
            )
            for start in range(0, len(pieces), _BANDS_PER_CHUNK):
                chunk = slice(start, start + _BANDS_PER_CHUNK)
                yield pieces[chunk], biased_diagonals[chunk] - _DIAGONAL_BIAS

    def matches(
        self, codes: np.ndarray, piece: np.ndarray, min_diagonal: np.ndarray
    ) -> tuple:
        """Return the text, edits, start and end of each matching window's best alignment in a band."""
        # All windows of a piece contain its middle, so skip the piece if the middle does not match.
        max_shift = self.lengths[piece] - self.widths[piece]
        max_edits = self.allowed[piece]
        middles = (
            self.firsts[piece] + max_shift,
            self.widths[piece] - max_shift,
            min_diagonal + max_shift,
            max_edits,
        )
        n_windows = max_shift + 1
        is_multi_window = max_shift > 0
        edits, _, _ = self._aligned(codes, np.stack(middles)[:, is_multi_window])
        n_windows[is_multi_window] *= edits <= max_edits[is_multi_window]

        band = run_indices(n_windows)
        shift = concat_ranges(0, n_windows)
        window_start = self.firsts[piece[band]] + shift
        width = self.widths[piece[band]]
        alignments = self._aligned(
            codes,
            np.stack(
                [window_start, width, min_diagonal[band] + shift, max_edits[band]]
            ),
        )
        is_match = alignments[0] <= max_edits[band]
        edits, start, end = alignments[:, is_match]
        windows = [
            self.text[pos : pos + n]
            for pos, n in zip(window_start[is_match], width[is_match])
        ]
        return pa.array(windows, pa.string()), edits.astype(np.int32), start, end

    def _aligned(self, codes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return edits, start and end for each (pattern start, length, diagonal, edit budget) column."""
        alignments = np.zeros((3, candidates.shape[1]), np.int64)
        for band in np.unique(candidates[3]).tolist():
            indices = np.flatnonzero(candidates[3] == band)
            chunk_size = _CHARS_PER_CHUNK // candidates[1, indices].max() + 1
            for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
                alignments[:, chunk] = self._align(codes, *candidates[:3, chunk], band)
        return alignments

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_diagonal: np.ndarray,
        band: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Each DP cell packs its edit count times the band width, plus its path's starting diagonal.
        width = 2 * band + 1
        dtype = np.int32 if width * (lengths.max() + width) < 1 << 31 else np.int64
        diagonals = np.arange(width, dtype=dtype)
        band_start = min_diagonal - band
        patterns = self.letters.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        text_positions = band_start + np.arange(len(patterns) + width)[:, None]
        text = np.where(text_positions < 0, 0, codes.take(text_positions, mode="clip"))
        cells = np.repeat(diagonals[:, None], len(starts), axis=1)
        gap_costs = width * diagonals[:, None]
        for row, chars in enumerate(patterns):
            next_cells = cells + dtype(width) * (text[row : row + width] != chars)
            next_cells[:-1] = np.minimum(next_cells[:-1], cells[1:] + width)
            cells = np.where(
                row < lengths,
                np.minimum.accumulate(next_cells - gap_costs) + gap_costs,
                cells,
            )
        edits, start_diagonal = np.divmod(cells.min(axis=0), width)
        return (
            edits,
            band_start + start_diagonal,
            band_start + lengths + cells.argmin(axis=0),
        )

    def _dense(self, hits: np.ndarray) -> np.ndarray:
        """Filter sorted hits to those that start a band meeting its piece's q-gram threshold."""
        min_hits = int(self.needed.min())
        shifted_hits = hits[min_hits - 1 :]
        first = np.flatnonzero(shifted_hits - hits[: len(shifted_hits)] <= self.band)
        piece = hits[first] >> _DIAGONAL_BITS
        last = first + self.needed[piece] - 1
        spread = hits.take(last, mode="clip") - hits[first]
        return np.unique(
            hits[first[(last < len(hits)) & (spread <= self.allowed[piece])]]
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - _QGRAM_LENGTH + 1, 0), np.uint32)
        for shift in range(_QGRAM_LENGTH):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self.slot_bits)
