"""Tokenize texts with the ``tokenizers`` library, caching each distinct word's ids per task.

Most words in a corpus repeat. Texts are therefore split into fragments at boundaries where the
tokenizer would split them anyway, only uncached fragments are tokenized, and the ids are
reassembled with Arrow. The result is identical to encoding each full text.
"""

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from groupmix.llm.arrays import offsets
from groupmix.llm.corpus import iter_task_slices

# Larger tasks have a higher fragment cache hit rate.
TASK_BYTES = 128 << 20

_REMEMBERED_FRAGMENTS = 500_000
_SLICE_BYTES = 4 << 20
_FRAGMENTS_PER_CALL = 512

# Latin, Greek and Cyrillic letters lie below this code point.
_PLAIN_CODE_POINT_LIMIT = 0x530

# Splitting is only enabled if the tokenizer encodes this text identically whole and in fragments.
_PROBE_TEXT = (
    "It's one of the  best, i.e. U.S.A...\nNew York,\n\n  in the\tyear 2020.\r\nété\nx "
)


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer that is shipped to executors, and the end-of-document token id.

    Special token strings inside a text are encoded as ordinary text, so input cannot inject an
    end-of-document token.
    """

    definition: str
    end_id: int

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> "Encoder":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def greatest_id(self) -> int:
        return max(self.end_id, *self._tokenizer().get_vocab().values())

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield doc ids, concatenated token ids and token counts per ``(doc_id, text)`` slice."""
        tokenizer = self._tokenizer()
        char_map = _build_char_map(tokenizer)
        split_encoding = _encode_fragments(
            tokenizer, char_map, _split_fragments(pa.array([_PROBE_TEXT]), True)[0]
        )
        full_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        can_split = split_encoding.flatten().to_pylist() == full_encoding.ids

        cached_fragments = pa.array([], pa.string())
        cached_ids = pa.array([], pa.list_(pa.uint32()))
        for batch in iter_task_slices(
            batches, max_bytes=_SLICE_BYTES, max_rows=_SLICE_BYTES
        ):
            fragments, fragment_offsets = _split_fragments(batch["text"], can_split)
            dict_array = fragments.dictionary_encode()
            # Build the hash table on the slice's fragments rather than the cache to keep it small.
            matches = pc.index_in(cached_fragments, dict_array.dictionary)
            cache_idx = np.full(len(dict_array.dictionary), -1)
            cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
                matches.is_valid()
            )
            new_fragments = dict_array.dictionary.filter(cache_idx < 0)
            cache_idx[cache_idx < 0] = len(cached_fragments) + np.arange(
                len(new_fragments)
            )
            new_ids = _encode_fragments(
                tokenizer, char_map if can_split else {}, new_fragments
            )
            cached_fragments = pa.concat_arrays([cached_fragments, new_fragments])
            cached_ids = pa.concat_arrays([cached_ids, new_ids])

            id_lists = cached_ids.take(cache_idx).take(dict_array.indices)
            bounds = id_lists.offsets.to_numpy()[fragment_offsets].astype(np.int64)
            ids = np.insert(id_lists.flatten().to_numpy(), bounds[1:], self.end_id)
            yield batch["doc_id"].to_numpy(), ids, np.diff(bounds) + 1
            cached_fragments = cached_fragments[:_REMEMBERED_FRAGMENTS]
            cached_ids = cached_ids[:_REMEMBERED_FRAGMENTS]

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _split_fragments(texts: pa.Array, can_split: bool) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all fragments and the offset of each text's first fragment."""
    bounds = offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = (
        _find_word_boundaries(data) if can_split else np.zeros(len(data) + 1, bool)
    )
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(split_points, bounds)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets that end a word regardless of the wider context."""
    padded = np.pad(data, 2)
    second_previous, previous, current, following = (
        padded[shift : shift + len(data) + 1] for shift in range(4)
    )

    def ends_visible_char(byte: np.ndarray) -> np.ndarray:
        return (byte > 0x20) & (byte < 0x7F)

    def starts_visible_char(byte: np.ndarray) -> np.ndarray:
        # Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
        return (byte > 0x20) & (byte != 0xC2) & ((byte < 0xE1) | (byte > 0xE3))

    # ASCII letters, and characters with lead byte C3 except the multiplication and division signs.
    lower = previous | 0x20
    ends_letter = (lower >= 0x61) & (lower <= 0x7A) | (second_previous == 0xC3) & (
        lower != 0xB7
    )
    return (
        (current == ord(" ")) & starts_visible_char(following)
        | (current == ord("\n")) & ends_visible_char(previous)
        | (previous == ord("\n"))
        & ends_visible_char(second_previous)
        & starts_visible_char(current)
        | ((current == ord(".")) | (current == ord(",")) | (current == ord("!")))
        & ends_letter
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map common letters and a leading space to their normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not tokenizer.pre_tokenizer
        or pre_tokenize("a") != ["a"]
        or not all(t.special for t in added_tokens)
    ):
        return {}
    letters = filter(str.isalpha, map(chr, range(_PLAIN_CODE_POINT_LIMIT)))
    words_by_code = {ord(letter): pre_tokenize(f"a{letter}a") for letter in letters}
    char_map = {
        code: words[0][1:-1] for code, words in words_by_code.items() if len(words) == 1
    }
    return char_map | {ord(" "): pre_tokenize(" a")[0][:-1]}


def _encode_fragments(
    tokenizer: Tokenizer, char_map: dict[int, str], fragments: pa.Array
) -> pa.Array:
    """Return each fragment's token ids. Plain words go directly to the model, which is 4x faster."""
    letters = "".join(map(chr, char_map)).replace(" ", "")
    is_plain = np.zeros(len(fragments), bool)
    if letters:
        is_plain = np.array(pc.match_substring_regex(fragments, rf"\A ?[{letters}]+\z"))
    texts = fragments.to_numpy(zero_copy_only=False)
    ids = array("I")
    counts = []
    words = "\n".join(texts[is_plain]).translate(char_map).splitlines()
    for tokens in map(tokenizer.model.tokenize, words):
        ids.extend([token.id for token in tokens])
        counts.append(len(tokens))

    remaining = texts[~is_plain].tolist()
    for start in range(0, len(remaining), _FRAGMENTS_PER_CALL):
        chunk = remaining[start : start + _FRAGMENTS_PER_CALL]
        encoded = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoded.ids)
        counts.extend(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
        )
    id_lists = pa.ListArray.from_arrays(
        offsets(counts).astype(np.int32), np.array(ids, np.uint32)
    )
    return id_lists.take(np.argsort(np.argsort(~is_plain, kind="stable")))
