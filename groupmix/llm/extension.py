"""Batched extension of word-level alignments at both ends.

A text that repeats one word has an alignment at nearly every position, so every step is vectorised
across alignments.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from groupmix.llm.arrays import (
    MAX_COMPARE_WIDTH,
    common_prefix_lengths,
    offsets,
    run_indices,
    concat_ranges,
)

# Extension stops after this many edits without a score improvement.
MAX_EXTENSION_EDITS = 6

_CELLS_AT_ONCE = 1 << 19
_N_WORD_BUCKETS = 128

# Concatenated values, and the number of values that belong to each text.
RaggedArray = tuple[np.ndarray, np.ndarray]


class _Beyond(NamedTuple):
    """The words flanking a set of alignment ends, ordered outwards from each end."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "_Beyond":
        return _Beyond(self.words, self.starts[indices], self.lengths[indices])


def extend_alignments(
    alignments: np.ndarray,
    text_indices: np.ndarray,
    words: RaggedArray,
    sources: RaggedArray,
    edit_rate: float,
    min_words: int,
) -> np.ndarray:
    """Extend each ``(start, end, source_start, source_end, edits)`` column of ``alignments``.

    ``text_indices`` identifies each alignment's text and source. Each end is extended to maximise
    ``edit_rate * length - edits``. An alignment shorter than ``min_words`` may use its remaining
    edit budget to extend further.
    """

    def select_flanks(indices: np.ndarray) -> list[_Beyond]:
        return [
            flank.take(np.append(indices, indices + len(text_indices)))
            for flank in flanks
        ]

    def apply_extensions(indices: np.ndarray, extensions: np.ndarray) -> np.ndarray:
        left, right = np.split(extensions, 2, axis=1)
        return alignments[:, indices] + [
            -left[0],
            right[0],
            -left[1],
            right[1],
            left[2] + right[2],
        ]

    flanks = _get_flanks(words, text_indices, *alignments[:2]), _get_flanks(
        sources, text_indices, *alignments[2:4]
    )
    lengths = alignments[1] - alignments[0]
    max_words = 2 * min_words
    extended = np.empty_like(alignments)
    max_edits = int(edit_rate * max_words)
    chunk_size = (
        _CELLS_AT_ONCE // max((max_edits + 1) ** 2, 2 * max_words, 2 * _N_WORD_BUCKETS)
        + 1
    )
    for start in range(0, len(text_indices), chunk_size):
        indices = np.arange(start, min(start + chunk_size, len(text_indices)))
        extended[:, indices] = apply_extensions(
            indices, _find_best_extensions(*select_flanks(indices), edit_rate)
        )
        indices = indices[extended[1, indices] - extended[0, indices] < min_words]
        # Prefilter: most short alignments have too few common words in their flanks to reach min_words.
        n_common = (
            _common_words_upper_bound(*select_flanks(indices), max_words)
            .reshape(2, -1)
            .sum(axis=0)
        )
        if len(
            indices := indices[
                lengths[indices] + n_common + 1 > min_words - edit_rate * min_words
            ]
        ):
            endpoints = _find_endpoints(*select_flanks(indices), max_edits)
            extensions, is_valid = _select_best_endpoints(
                endpoints,
                lengths[indices],
                alignments[4, indices],
                edit_rate,
                min_words,
            )
            extended[:, indices[is_valid]] = apply_extensions(indices, extensions)[
                :, is_valid
            ]
    return extended


def _get_flanks(
    texts: RaggedArray, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _Beyond:
    """Return the left flanks of all alignments, followed by their right flanks."""
    words, counts = texts
    text_starts = offsets(counts)[text_indices]
    mirrored_words = np.concatenate(
        [words, words[::-1], np.zeros(MAX_COMPARE_WIDTH, words.dtype)]
    )
    flank_starts = np.append(2 * len(words) - text_starts - starts, text_starts + ends)
    return _Beyond(
        mirrored_words,
        flank_starts,
        np.append(starts, counts[text_indices] - ends).astype(np.int32),
    )


def _find_best_extensions(a: _Beyond, b: _Beyond, edit_rate: float) -> np.ndarray:
    """Return the lengths in ``a`` and ``b`` and the edit count of each best-scoring prefix alignment."""
    active, wavefront = np.arange(len(a.starts)), None
    best = np.zeros((3, len(active)), np.int64)
    best_score = np.zeros(len(active))
    for edits in count():
        wavefront = _advance_wavefront(a, b, wavefront)
        furthest = wavefront.max(axis=0)
        scores = edit_rate * furthest - edits
        improved = np.flatnonzero(scores >= best_score[active])
        best_score[active[improved]], best[2, active[improved]] = (
            scores[improved],
            edits,
        )
        best[:2, active[improved]] = (
            furthest[improved],
            furthest[improved] + wavefront[:, improved].argmax(axis=0) - edits,
        )
        is_active = edits < best[2, active] + MAX_EXTENSION_EDITS
        if not is_active.any():
            return best
        if not is_active.all():
            active = active[is_active]
            wavefront = wavefront.compress(is_active, axis=1)
            a, b = a.take(is_active), b.take(is_active)


def _common_words_upper_bound(a: _Beyond, b: _Beyond, max_words: int) -> np.ndarray:
    """Return an upper bound on the words each flank pair shares among its first ``max_words``."""

    def count_by_bucket(flank: _Beyond) -> np.ndarray:
        lengths = np.minimum(flank.lengths, max_words)
        buckets = run_indices(lengths) * _N_WORD_BUCKETS
        buckets += (
            flank.words.take(concat_ranges(flank.starts, lengths)) & _N_WORD_BUCKETS - 1
        )
        return np.bincount(buckets, minlength=len(lengths) * _N_WORD_BUCKETS)

    return (
        np.minimum(count_by_bucket(a), count_by_bucket(b))
        .reshape(-1, _N_WORD_BUCKETS)
        .sum(axis=1)
    )


def _find_endpoints(a: _Beyond, b: _Beyond, max_edits: int) -> np.ndarray:
    """For 0 to ``max_edits`` edits, find the longest prefixes ending in two matching words, or -1."""
    endpoints, wavefront = [], None
    for edits in range(max_edits + 1):
        wavefront = candidates = _advance_wavefront(a, b, wavefront)
        if edits:
            b_positions = wavefront + _diagonal_offsets(wavefront)
            is_valid = (wavefront > 1) & (b_positions > 1)
            for lookback in (1, 2):
                a_words = a.words.take(a.starts - lookback + wavefront, mode="clip")
                is_valid &= a_words == b.words.take(
                    b.starts - lookback + b_positions, mode="clip"
                )
            candidates = np.where(is_valid, wavefront, -1)
        longest = candidates.max(axis=0)
        endpoints.append([longest, longest + edits - candidates[::-1].argmax(axis=0)])
    return np.stack(endpoints, axis=2)


def _select_best_endpoints(
    endpoints: np.ndarray,
    lengths: np.ndarray,
    edits: np.ndarray,
    edit_rate: float,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each alignment's endpoint pair that reaches ``min_words`` with the most edit budget left.

    Also returns a mask of the alignments for which such a pair exists.
    """
    left, right = np.split(endpoints[0], 2)
    extra_edits = np.arange(left.shape[1])
    total_lengths = (lengths[:, None] + left)[:, :, None] + right[:, None]
    slack = edit_rate * total_lengths - (
        edits[:, None, None] + (extra_edits[:, None] + extra_edits)
    )
    slack[
        (total_lengths < min_words) | (left < 0)[:, :, None] | (right < 0)[:, None]
    ] = -1
    slack = slack.reshape(len(lengths), -1)
    best_edits = np.concatenate(np.divmod(slack.argmax(axis=1), len(extra_edits)))
    return (
        np.vstack([endpoints[:, np.arange(len(best_edits)), best_edits], best_edits]),
        slack.max(axis=1) >= 0,
    )


def _advance_wavefront(
    a: _Beyond, b: _Beyond, wavefront: np.ndarray | None
) -> np.ndarray:
    """Return each diagonal's furthest position in ``a`` after one more edit (zero edits if None).

    Rows are diagonals (Ukkonen, 1985). Diagonals that are out of bounds for a text pair hold -2.
    """
    if wavefront is None:
        wavefront = np.zeros((1, len(a.starts)), np.int32)
    else:
        padded = np.full((len(wavefront) + 4, len(a.starts)), -2, np.int32)
        padded[2:-2] = wavefront
        wavefront = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
    diagonals = _diagonal_offsets(wavefront)
    stop = np.minimum(a.lengths, b.lengths - diagonals)
    stop[(diagonals < -a.lengths) | (diagonals > b.lengths)] = -2
    wavefront = np.minimum(wavefront, stop)
    suffixes = (
        a.starts + wavefront,
        b.starts + (diagonals + wavefront),
        stop - wavefront,
    )
    return wavefront + common_prefix_lengths(
        a.words, b.words, *map(np.ravel, suffixes)
    ).reshape(wavefront.shape)


def _diagonal_offsets(wavefront: np.ndarray) -> np.ndarray:
    return np.arange(len(wavefront), dtype=np.int32)[:, None] - len(wavefront) // 2
