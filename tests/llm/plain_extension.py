"""Unoptimized reference implementation that extends one aligned passage at a time, word by word."""

from collections.abc import Iterator
from itertools import islice, product, starmap

from groupmix.llm.chaining import Passage, Words, _fronts
from groupmix.llm.extension import MAX_EXTENSION_EDITS


def extend_passage_reference(
    passage: Passage, words: Words, source: Words, edit_rate: float, min_words: int
) -> Passage:
    start, end, source_start, source_end, edits = passage
    flanks = (words[:start][::-1], source[:source_start][::-1]), (
        words[end:],
        source[source_end:],
    )

    def extend(left: tuple[int, int, int], right: tuple[int, int, int]) -> Passage:
        span = (
            start - left[0],
            end + right[0],
            source_start - left[1],
            source_end + right[1],
        )
        return Passage(*span, edits + left[2] + right[2])

    def remaining_edit_budget(candidate: Passage) -> float:
        return edit_rate * (candidate.end - candidate.start) - candidate.edits

    best = extend(*(_find_best_extension(*flank, edit_rate) for flank in flanks))
    if best.end - best.start >= min_words:
        return best
    endpoints = (
        _iter_match_endpoints(*flank, int(edit_rate * (2 * min_words)))
        for flank in flanks
    )
    candidates = [
        p for p in starmap(extend, product(*endpoints)) if p.end - p.start >= min_words
    ]
    return max(
        (p for p in candidates if remaining_edit_budget(p) >= 0),
        key=remaining_edit_budget,
        default=best,
    )


def _iter_match_endpoints(
    a: Words, b: Words, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the longest prefix alignment for each edit count up to ``max_edits``.

    Alignments that contain edits must end in two matching words.
    """
    for edits, wavefront in enumerate(islice(_fronts(a, b), max_edits + 1)):
        endpoints = [
            (offset, offset + diagonal) for diagonal, offset in wavefront.items()
        ]
        if edits:
            endpoints = [
                (i, j) for i, j in endpoints if i > 1 and j > 1 and a[i - 1] == b[j - 1]
            ]
            endpoints = [(i, j) for i, j in endpoints if a[i - 2] == b[j - 2]]
        if endpoints:
            yield *max(endpoints), edits


def _find_best_extension(a: Words, b: Words, edit_rate: float) -> tuple[int, int, int]:
    """Return ``(a_length, b_length, edits)`` for the prefix alignment with the most unused edit budget."""
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(_fronts(a, b)):
        if edits > best[2] + MAX_EXTENSION_EDITS:
            break
        diagonal = max(wavefront, key=wavefront.__getitem__)
        score = edit_rate * wavefront[diagonal] - edits
        if score >= best_score:
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
            best_score = score
    return best
