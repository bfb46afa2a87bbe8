"""Raster tile pyramid for coverage maps that are too large to render as a single image."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import repartition_by_keys
from groupmix.plans.maps.coverage import coverage_raster
from groupmix.sources.canvas import Canvas
from groupmix.sources.files import publish_files
from groupmix.sources.staging import stage
from groupmix.sources.store import Store

TILE_PIXELS = 256

# With 100-metre cells, a tile at the coarsest level is about 800 km wide.
N_LEVELS = 6


def coverage_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render the coverage map of the loaded tables as PNG tiles at several zoom levels.

    Writes ``tiles/<level>_<tile_x>_<tile_y>.png`` and returns the ``tiles_index`` table.
    """
    with Store(spark, output_dir).new_version() as version:
        return publish_files(
            render_tiles(coverage_raster(spark, data_dir)), version, "tiles"
        )


def render_tiles(cells: DataFrame, n_levels: int = N_LEVELS) -> DataFrame:
    """Return one row per non-empty tile, with its PNG in ``file_name`` and ``content``.

    At ``level`` a pixel is ``2 ** level`` cells wide and has the mean colour of its covered cells.
    Tile indices increase east and north from the grid origin.
    """
    levels = [
        stage(
            cells.selectExpr(
                "cell_x AS x", "cell_y AS y", "color_index AS total", "1L AS n"
            )
        )
    ]
    for _ in range(1, n_levels):
        downsampled = levels[-1].selectExpr("x >> 1 AS x", "y >> 1 AS y", "total", "n")
        levels.append(
            aggregate(downsampled, ["x", "y"], "sum(total) AS total", "sum(n) AS n")
        )
    indexed_levels = (
        df.withColumn("level", F.lit(level)) for level, df in enumerate(levels)
    )
    pixels = reduce(DataFrame.union, indexed_levels).withColumn(
        "color", F.expr("int(round(total / n))")
    )
    tile_pixels = pixels.selectExpr(
        "level",
        f"int(floor(x / {TILE_PIXELS})) AS tile_x",
        f"int(floor(y / {TILE_PIXELS})) AS tile_y",
        f"struct(pmod(x, {TILE_PIXELS}), pmod(-1 - y, {TILE_PIXELS}), color) AS pixel",
    )
    tile_keys = ["level", "tile_x", "tile_y"]
    tiles = aggregate(
        repartition_by_keys(tile_pixels, tile_keys),
        tile_keys,
        "collect_list(pixel) AS pixels",
    )
    return tiles.withColumn(
        "content", F.arrow_udf(_encode_tiles, "binary")("pixels")
    ).selectExpr(
        *tile_keys,
        "size(pixels) AS n_pixels",
        "concat_ws('_', level, tile_x, tile_y) || '.png' AS file_name",
        "content",
    )


def _encode_tiles(tiles: pa.Array) -> pa.Array:
    images = []
    for pixels in tiles:
        canvas = Canvas(TILE_PIXELS)
        x, y, color = (field.to_numpy() for field in pixels.values.flatten())
        canvas.pixels[y, x] = color
        images.append(canvas.to_png())
    return pa.array(images, pa.binary())
