"""Chaining of exact matches between two texts, and word-level alignment along each chain."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, starmap
from typing import NamedTuple

import numpy as np

from groupmix.llm.arrays import offsets, run_indices, concat_ranges
from groupmix.llm.extension import MAX_EXTENSION_EDITS, RaggedArray, extend_alignments

# Gap penalty for each word that a chain skips in either text. A matched word scores 1.
_GAP_COST = 0.1

# Integer-encoded words. Slicing a memoryview is zero-copy, regardless of text length.
Words = Sequence[int]


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in a text and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Two half-open word ranges and the edit count of an alignment between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def build_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches, sorted by start, into colinear chains, highest score first.

    The gap cost is linear, so a match's best predecessor is a prefix maximum over the source ends
    of the matches that have ended, maintained in a Fenwick tree (Abouelhoda and Ohlebusch, 2005).
    A chain is split where it skips more than ``max_gap`` words.
    """
    ends = [
        (start + length, source_start + length)
        for start, source_start, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    sentinel = (float("-inf"), -1)
    tree = [sentinel] * (len(source_ends) + 1)
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while ends[pending[-1]][0] <= start:
            ended = pending.pop()
            candidate = (scores[ended] + _GAP_COST * sum(ends[ended]), ended)
            node = bisect_right(source_ends, ends[ended][1])
            while node < len(tree):
                tree[node] = max(tree[node], candidate)
                node += node & -node
        best = sentinel
        node = bisect_right(source_ends, source_start)
        while node:
            best = max(best, tree[node])
            node &= node - 1
        gain = best[0] - _GAP_COST * (start + source_start)
        prev = best[1]
        can_link = (
            gain > 0
            and max(start - ends[prev][0], source_start - ends[prev][1]) <= max_gap
        )
        scores.append(length + max(gain, 0))
        predecessors.append(prev if can_link else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def minimal_span_cover(spans: Iterable[tuple]) -> list[tuple]:
    """Return the fewest ``(start, end, ...)`` spans with the same coverage. Ties keep the first."""
    cover: list[tuple] = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1])):
        if cover and span[1] <= cover[-1][1]:
            continue
        if len(cover) > 1 and span[0] <= cover[-2][1]:
            cover.pop()
        cover.append(span)
    return cover


def align_chain(
    chain: Sequence[Match],
    words: Words,
    source: Words,
    edit_rate: float,
    min_words: int = 0,
) -> Iterator[Passage]:
    """Return a chain's passages with at most ``edit_rate`` edits per word, extended at both ends.

    A passage shorter than ``min_words`` may use its remaining edit budget to reach that length.
    """
    codes = np.split(np.unique_inverse([*words, *source]).inverse_indices, [len(words)])
    ragged_arrays = (
        (items, np.array([len(items)])) for items in (np.array(chain), *codes)
    )
    _, passages = align_chains(*ragged_arrays, edit_rate, min_words)
    return starmap(Passage, passages.T.tolist())


def align_chains(
    chains: RaggedArray,
    words: RaggedArray,
    sources: RaggedArray,
    edit_rate: float,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Batched :func:`align_chain`, with the matches of all chains as the rows of one matrix.

    Returns each passage's chain index, in order, and a matrix with one row per ``Passage`` field.
    """
    matches, n_matches = chains
    match_offsets, *text_offsets = (
        offsets(counts) for _, counts in (chains, words, sources)
    )
    start, source_start, length = matches.T.astype(np.int64)
    passages = np.stack(
        [start, start + length, source_start, source_start + length, 0 * length]
    )
    # A single match is already a passage. Longer chains overwrite their matches with merged passages.
    n_passages = n_matches.copy()
    for i in np.flatnonzero(n_matches > 1):
        texts = (
            ragged[0][bounds[i] : bounds[i + 1]].data
            for ragged, bounds in zip((words, sources), text_offsets)
        )
        merged = list(
            _merge_matches(
                matches[match_offsets[i] : match_offsets[i + 1]].tolist(),
                *texts,
                edit_rate
            )
        )
        passages.T[match_offsets[i] : match_offsets[i] + len(merged)], n_passages[i] = (
            merged,
            len(merged),
        )
    chain_indices = run_indices(n_passages)
    passages = passages[:, concat_ranges(match_offsets[:-1], n_passages)]
    return chain_indices, extend_alignments(
        passages, chain_indices, words, sources, edit_rate, min_words
    )


def _merge_matches(
    chain: Sequence[Match], words: Words, source: Words, edit_rate: float
) -> Iterator[Passage]:
    """Merge a chain's consecutive matches across each gap that fits within the edit budget."""
    current = None
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        if current:
            gaps = words[current.end : start], source[current.source_end : source_start]
            edit_budget = int(edit_rate * (end - current.start)) - current.edits
            edits = _bounded_edit_distance(
                *gaps, min(edit_budget, 2 * MAX_EXTENSION_EDITS)
            )
            if edits is not None:
                edits += current.edits
                current = Passage(
                    current.start, end, current.source_start, source_end, edits
                )
                continue
            yield current
        current = Passage(start, end, source_start, source_end, 0)
    yield current


def _bounded_edit_distance(a: Words, b: Words, max_edits: int) -> int | None:
    if a == b:
        return 0
    for edits, wavefront in enumerate(islice(_fronts(a, b), max_edits + 1)):
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
    return None


def _fronts(a: Words, b: Words) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest position in ``a`` for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    while True:
        for diagonal, pos in wavefront.items():
            stop = min(len(a), len(b) - diagonal)
            while pos < stop and a[pos] == b[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = min(pos, stop)
        yield wavefront
        get_pos = wavefront.get
        wavefront = {
            d: max(get_pos(d - 1, -1), get_pos(d, -2) + 1, get_pos(d + 1, -2) + 1)
            for d in range(
                max(min(wavefront) - 1, -len(a)), min(max(wavefront) + 1, len(b)) + 1
            )
        }
