"""NumPy helpers for text batches stored as ragged arrays: flat values plus a count per text.

A *run* is the contiguous slice of values that belongs to one text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# Maximum number of consecutive elements compared per iteration.
MAX_COMPARE_WIDTH = 1 << 12

_CHUNK_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each run."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def common_prefix_lengths(
    a: np.ndarray,
    b: np.ndarray,
    a_starts: np.ndarray,
    b_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of start offsets, capped at ``limits``.

    Both arrays must end with ``MAX_COMPARE_WIDTH`` elements of padding.
    """
    is_equal = (a.take(a_starts, mode="clip") == b.take(b_starts, mode="clip")) & (
        limits > 0
    )
    lengths = is_equal.astype(np.int32)
    active = np.flatnonzero(is_equal)
    width = 1
    while len(active):
        a_pos = a_starts[active] + lengths[active]
        b_pos = b_starts[active] + lengths[active]
        if width == 1:
            n_equal = a.take(a_pos) == b.take(b_pos)
        else:
            mismatch = (
                sliding_window_view(a, width)[a_pos]
                != sliding_window_view(b, width)[b_pos]
            )
            n_equal = np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), width)
        lengths[active] += n_equal
        active = active[n_equal == width]
        active = active[lengths[active] < limits[active]]
        width = min(
            32 * width, _CHUNK_SIZE // (len(active) + 1) + 32, MAX_COMPARE_WIDTH
        )
    return np.minimum(lengths, limits)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the bytes of each run as one value."""
    byte_offsets = (offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def to_code_points(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the flat code points and per-text lengths."""
    strings = [text + suffix for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, np.fromiter(map(len, strings), np.int64, len(strings))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the vocabulary, word indices and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    counts = np.diff(offsets(is_word)[word_lists.offsets.to_numpy()])
    return encoded.dictionary, indices[is_word], counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text word counts."""
    vocab, indices, counts = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return hashes[indices], counts


def hash_ngrams(
    values: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each run. A non-empty run shorter than ``n`` yields a single hash."""
    padded = np.insert(values, np.repeat(offsets(counts)[1:], n), 0)
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    ngram_counts = np.maximum(counts - n + 1, counts > 0)
    return (
        mix64(hashes[concat_ranges(offsets(counts + n)[:-1], ngram_counts)]),
        ngram_counts,
    )
