"""A minimal raster canvas using the map palette, with pixel runs, captions and PNG encoding."""

import struct
import zlib

import numpy as np

from groupmix.functions.colors import N_COLORS, build_palette_bytes

# Pixels are palette indices: either a step of the colour scale or one of these two values.
WHITE, BLACK = N_COLORS, N_COLORS + 1

# Character cell size in unscaled pixels, including trailing spacing.
CHARACTER_WIDTH, CHARACTER_HEIGHT = 6, 9

_RGB_PALETTE = np.frombuffer(
    b"".join([*build_palette_bytes(), b"\xff\xff\xff", bytes(3)]), "V3"
)

# Bitmap font for captions, five pixels wide. Each byte encodes one row, from top to bottom.
_GLYPHS = {
    "0": "0e11131519110e",
    "1": "040c040404040e",
    "2": "0e11010204081f",
    "3": "1f02040201110e",
    "4": "02060a121f0202",
    "5": "1f101e0101110e",
    "6": "0608101e11110e",
    "7": "1f010204080808",
    "8": "0e11110e11110e",
    "9": "0e11110f01020c",
    "E": "1f10101e10101f",
    "I": "0e04040404040e",
    "M": "111b1515111111",
    "P": "1e11111e101010",
    "S": "0f10100e01011e",
    "T": "1f040404040404",
    "a": "00000e010f110f",
    "b": "1010161911111e",
    "c": "00000e1010110e",
    "d": "01010d1311110f",
    "e": "00000e111f100e",
    "f": "0609081c080808",
    "i": "04000c0404040e",
    "l": "0c04040404040e",
    "n": "00001619111111",
    "o": "00000e1111110e",
    "p": "00001e1111111e1010",
    "r": "00001619101010",
    "s": "00000f100e011e",
    "t": "08081c08080906",
    "u": "0000111111130d",
    "(": "02040808080402",
    ")": "08040202020408",
    ".": "00000000000c0c",
    ":": "000c0c000c0c",
    " ": "",
}


class Canvas:
    """A square image, initially white, with ``pixels`` indexed by row and column from top left."""

    def __init__(self, side: int):
        self.side = side
        self.pixels = np.full((side, side), WHITE, np.int16)

    def paint(
        self, y: np.ndarray, left: np.ndarray, right: np.ndarray, color: np.ndarray
    ) -> None:
        """Fill in-bounds horizontal runs, endpoints included. Later runs overwrite earlier ones."""
        if not len(y):
            return
        # Run endpoints split the flattened image into segments, each coloured by its topmost run.
        endpoints = np.stack([left, right + 1]) + y.astype(np.int64) * self.side
        boundaries, boundary_indices = np.unique(endpoints, return_inverse=True)
        start, stop = boundary_indices.reshape(2, -1)
        run_ids = np.repeat(np.arange(len(y)), stop - start)
        top_run_ids = np.full(len(boundaries) - 1, -1)
        np.maximum.at(
            top_run_ids,
            np.arange(len(run_ids)) + (stop - np.cumsum(stop - start))[run_ids],
            run_ids,
        )
        overlay = np.repeat(
            np.append(color, -1).astype(np.int16)[top_run_ids], np.diff(boundaries)
        )
        np.copyto(
            self.pixels.ravel()[boundaries[0] : boundaries[-1]],
            overlay,
            where=overlay >= 0,
        )

    def text(self, x: int, y: int, text: str, scale: int) -> None:
        """Draw black text, enlarged by a factor of ``scale`` and clipped to the canvas."""
        glyphs = [
            bytes.fromhex(_GLYPHS[char]).ljust(CHARACTER_HEIGHT, b"\0") for char in text
        ]
        bits = np.unpackbits(
            np.array(list(zip(*glyphs)), np.uint8)[..., None] << 3, axis=2
        )
        bitmap = bits[..., :CHARACTER_WIDTH].reshape(CHARACTER_HEIGHT, -1) == 1
        mask = bitmap.repeat(scale, axis=0).repeat(scale, axis=1)
        region = self.pixels[y : y + mask.shape[0], x : x + mask.shape[1]]
        region[mask[: region.shape[0], : region.shape[1]]] = BLACK

    def to_png(self) -> bytes:
        # Each scanline is a filter type byte (0 for no filter) followed by its RGB pixels.
        scanlines = np.zeros((self.side, 1 + 3 * self.side), np.uint8)
        flat_pixels = self.pixels.ravel()
        run_starts = np.append(
            0, np.flatnonzero(flat_pixels[1:] != flat_pixels[:-1]) + 1
        )
        colors = np.repeat(
            _RGB_PALETTE[flat_pixels[run_starts]],
            np.diff(run_starts, append=len(flat_pixels)),
        )
        scanlines[:, 1:] = colors.view(np.uint8).reshape(self.side, -1)
        return (
            png_header(self.side)
            + _encode_png_chunk(b"IDAT", zlib.compress(scanlines, 3))
            + _encode_png_chunk(b"IEND")
        )


def png_header(side: int) -> bytes:
    """Return the PNG signature and IHDR chunk for a square 8-bit RGB image ``side`` pixels wide."""
    ihdr_data = struct.pack(">IIBBBBB", side, side, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _encode_png_chunk(b"IHDR", ihdr_data)


def _encode_png_chunk(chunk_type: bytes, data: bytes = b"") -> bytes:
    return struct.pack(
        f">I4s{len(data)}sI", len(data), chunk_type, data, zlib.crc32(chunk_type + data)
    )
