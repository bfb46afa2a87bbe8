"""Streaming GeoJSON reader that yields one feature at a time to support files of any size."""

import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

_READ_CHARS = 1 << 20

# A value that ends or fails to parse this close to the end of the buffer may just be truncated.
_LOOKAHEAD_CHARS = 16

_WHITESPACE = re.compile(r"[ \t\n\r]*")


def iter_feature_json(file: BinaryIO) -> Iterator[str]:
    """Yield each feature's JSON. Raise unless the file is one object with a ``features`` array."""
    reader, has_features = _JsonReader(file), False
    for _ in reader.items("{", "}"):
        key = json.loads(reader.value())
        if not isinstance(key, str) or not reader.take(":"):
            raise ValueError("An object must hold names with values")
        if key == "features" and not has_features:
            has_features = True
            yield from (reader.value() for _ in reader.items("[", "]"))
        else:
            reader.value()
    if not has_features or not reader.take(""):
        raise ValueError("Not a collection of features")


class _JsonReader:
    """Incremental parser for a JSON document's outer levels that delegates values to ``json``."""

    def __init__(self, file: BinaryIO):
        self._file = io.TextIOWrapper(file, "utf-8-sig", newline="")
        self._text, self._at = "", 0
        # Numbers are skipped, not parsed. NaN and Infinity are invalid JSON and make ``int`` raise.
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=int
        )

    def items(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each item of an object or array, for the caller to consume it."""
        if not self.take(opening):
            raise ValueError(f"Expected {opening}")
        is_first = True
        while not self.take(closing):
            if not is_first and not self.take(","):
                raise ValueError(f"Expected a comma or {closing}")
            is_first = False
            yield

    def take(self, token: str) -> bool:
        """Consume the next character if it equals ``token``. An empty token matches end of file."""
        self._skip_space()
        matched = self._text[self._at : self._at + 1] == token
        self._at += matched
        return matched

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self._skip_space()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
                if end < len(self._text) - _LOOKAHEAD_CHARS or not self._read_on():
                    text, self._at = self._text[self._at : end], end
                    return text
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.pos >= len(self._text) - _LOOKAHEAD_CHARS
                    or "Unterminated" in error.msg
                )
                if not (maybe_truncated and self._read_on()):
                    raise

    def _skip_space(self) -> None:
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return

    def _read_on(self) -> bool:
        chunk = self._file.read(max(_READ_CHARS, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
