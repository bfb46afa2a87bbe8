"""Compute shares and map them to a fixed colour scale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

N_COLORS = 256

# Evenly spaced stops of the cool-to-warm scale of Moreland, "Diverging Color Maps for Scientific
# Visualization" (2009).
BLUE_TO_RED = (
    "#3B4CC0",
    "#6282EA",
    "#8DB0FE",
    "#B8D0F9",
    "#DDDDDD",
    "#F5C4AD",
    "#F49A7B",
    "#DE604D",
    "#B40426",
)


def share_of_total(first: str, second: str) -> Column:
    """Return ``first / (first + second)``, or null if both are zero."""
    return F.expr(f"try_divide({first}, {first} + {second})")


def color_index(share: str) -> Column:
    """Map a share in [0, 1] to a palette index from 0 to 255, preserving nulls."""
    index_sql = f"least(int(floor({N_COLORS} * {share})), {N_COLORS - 1})"
    return F.expr(f"IF({share} IS NULL, NULL, {index_sql})")


def color_ramp(index: str, stops: Sequence[str] = BLUE_TO_RED) -> Column:
    """Map an index to ``struct<red, green, blue, alpha>`` in [0, 1]; null is transparent black."""
    palette_sql = f"from_json('{build_palette(stops)}', 'array<array<double>>')"
    channels = (
        f"coalesce({palette_sql}[{index}][{i}], 0) AS {name}"
        for i, name in enumerate(("red", "green", "blue"))
    )
    return F.expr(
        f"struct({', '.join(channels)}, double({index} IS NOT NULL) AS alpha)"
    )


def build_palette(stops: Sequence[str] = BLUE_TO_RED) -> list[list[float]]:
    """Return RGB values in [0, 1] for each index, linearly interpolated between the stops."""
    colors = [bytes.fromhex(stop.lstrip("#")) for stop in stops]
    palette = []
    for index in range(N_COLORS):
        position = index / (N_COLORS - 1) * (len(colors) - 1)
        lower = min(int(position), len(colors) - 2)
        pairs = zip(colors[lower], colors[lower + 1])
        palette.append(
            [(low + (high - low) * (position - lower)) / 255 for low, high in pairs]
        )
    return palette


def build_palette_bytes(stops: Sequence[str] = BLUE_TO_RED) -> list[bytes]:
    """Return the palette as 8-bit RGB values for image encoding."""
    return [
        bytes(round(255 * channel) for channel in color)
        for color in build_palette(stops)
    ]
