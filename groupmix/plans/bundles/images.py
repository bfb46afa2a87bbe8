"""Render each bundle's coverage map as a PNG image."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.functions.colors import N_COLORS
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.raster import compute_scanline_spans, estimate_scanline_tasks
from groupmix.operators.shapes import explode_rings, explode_segments
from groupmix.plans.bundles.inputs import read_bundles
from groupmix.plans.bundles.reports import (
    build_bundle_layers,
    get_bundle_practices,
    validate_bundles,
    compute_headline_totals,
    get_rejected_bundles,
)
from groupmix.plans.members import compute_supplier_mix
from groupmix.sources.canvas import CHARACTER_WIDTH, Canvas
from groupmix.sources.files import publish_files
from groupmix.sources.staging import run_concurrently, stage
from groupmix.sources.store import Store

# Default image side length, and the minimum that fits the captions.
MAP_PIXELS = 500
MIN_PIXELS = 250

IS_VISIBLE = "shape IS NOT NULL AND color_index IS NOT NULL"

_COLORBAR_LABEL = "Proportion of EMIS (red) to TPP (blue)"
_POINT_RADIUS = 3

# Top margin for the totals and bottom margin for the colour bar, in unscaled font pixels.
_HEAD, _FOOT = 32, 44

_CAPTION_COLUMNS = ["bundle_id", "emis_total", "tpp_total", "n_drawn"]
_SPAN_COLUMNS = ["cell_y", "first_x", "last_x", "color_index"]


def coverage_map_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pixels: int = MAP_PIXELS,
) -> DataFrame:
    """Render every accepted bundle's map as a PNG file, with a colour bar and EMIS and TPP totals."""
    return publish_map_images(read_bundles(spark, data_dir), output_dir, pixels)


def publish_map_images(
    bundles: DataFrame, output_dir: str | None = None, pixels: int = MAP_PIXELS
) -> DataFrame:
    """Replace ``images/<bundle_id>.png``, ``problems`` and ``images_index``; return the index.

    An accepted bundle without usable shapes is rendered as an empty map with its totals.
    """
    validated = validate_bundles(bundles.select("bundle_id", "content"))
    supplier_mix = stage(
        compute_supplier_mix(get_bundle_practices(validated), ["bundle_id"])
    )
    images = render_maps(
        stage(build_bundle_layers(validated, supplier_mix)),
        compute_headline_totals(validated, supplier_mix),
        pixels,
    )
    with Store(bundles.sparkSession, output_dir).new_version() as version:
        index, _ = run_concurrently(
            version.spark,
            lambda: publish_files(images, version, "images"),
            lambda: version.write("problems", get_rejected_bundles(validated)),
        )
    return index


def render_maps(
    layer: DataFrame, totals: DataFrame, pixels: int = MAP_PIXELS
) -> DataFrame:
    """Render one PNG per bundle in ``totals``, with ``file_name``, ``content`` and ``n_drawn``.

    ``n_drawn`` is the number of shapes drawn. Spark scales each layer to fit a square image with
    side ``pixels``, rasterises its shapes into scanline spans and sorts them. Python only paints
    the streamed spans, with later features on top.
    """
    if pixels < MIN_PIXELS:
        raise ValueError(f"A picture needs a side of at least {MIN_PIXELS} pixels")
    map_size = pixels - (_HEAD + _FOOT) * _dot_size(pixels)
    keys = ["bundle_id"]
    visible = layer.filter(IS_VISIBLE)
    width = "max(max_easting) - min(min_easting)"
    height = "max(max_northing) - min(min_northing)"
    viewports = aggregate(
        visible,
        keys,
        "count(*) AS n_drawn",
        "(min(min_easting) + max(max_easting)) / 2 AS mid_x",
        "(min(min_northing) + max(max_northing)) / 2 AS mid_y",
        f"greatest({width}, {height}, 1) / {map_size} AS metres_per_pixel",
    )
    captions = totals.join(viewports, keys, "left").select(*_CAPTION_COLUMNS).fillna(0)
    spans, n_tasks = _rasterize_shapes(skew_join(visible, viewports, keys), map_size)
    draw_commands = spans.unionByName(captions, allowMissingColumns=True).repartition(
        n_tasks, *keys
    )
    sorted_commands = draw_commands.sortWithinPartitions(
        *keys, F.asc_nulls_last("feature_no")
    )
    schema = captions.selectExpr("*", "binary(NULL) AS content").schema.toNullable()
    images = sorted_commands.mapInArrow(
        lambda batches: _render_batches(batches, pixels), schema
    )
    return images.selectExpr("*", "bundle_id || '.png' AS file_name")


def _rasterize_shapes(shapes: DataFrame, pixels: int) -> tuple[DataFrame, int]:
    """Return the shapes' scanline spans and the number of tasks needed to sort them.

    Pixel coordinates are relative to the map's top left corner. A point is drawn as a diamond. A
    polygon too small to cover any pixel centre is still drawn, as the pixel at its first vertex.
    """
    radius_expr = f"{_POINT_RADIUS} * metres_per_pixel"
    diamond_vertices = ", ".join(
        f"struct(ring[0].x + {dx} * {radius_expr} AS x, ring[0].y + {dy} * {radius_expr} AS y)"
        for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1), (1, 0))
    )
    outline = F.expr(f"IF(size(ring) = 1, array({diamond_vertices}), ring)")
    keys = ["bundle_id", "feature_no", "color_index"]
    x_template = f"{pixels / 2}D + ({{}} - mid_x)"
    y_template = f"{pixels / 2}D - ({{}} - mid_y)"
    pixel_segments = explode_segments(
        explode_rings(shapes).withColumn("ring", outline)
    ).selectExpr(
        "* EXCEPT (x0, y0, x1, y1)",
        *[f"{x_template.format(x)} / metres_per_pixel AS {x}" for x in ("x0", "x1")],
        *[f"{y_template.format(y)} / metres_per_pixel AS {y}" for y in ("y0", "y1")],
    )
    exterior_rings = explode_rings(shapes).filter("ring_no = 1")
    first_vertex_spans = exterior_rings.selectExpr(
        *keys,
        f"int(floor({y_template.format('ring[0].y')} / metres_per_pixel)) AS cell_y",
        f"int(floor({x_template.format('ring[0].x')} / metres_per_pixel)) AS first_x",
        "first_x AS last_x",
    )
    n_tasks = estimate_scanline_tasks(pixel_segments)
    return (
        compute_scanline_spans(pixel_segments, keys, n_tasks).unionByName(
            first_vertex_spans
        ),
        n_tasks,
    )


def _dot_size(pixels: int) -> int:
    return max(pixels // 375, 1)


def _create_base_canvas(pixels: int) -> Canvas:
    """Create a canvas containing only the colour bar, from 0 on the left to 1 on the right."""
    canvas, scale = Canvas(pixels), _dot_size(pixels)
    width = len(_COLORBAR_LABEL) * CHARACTER_WIDTH * scale
    left = (pixels - width) // 2
    top = pixels - (_FOOT - 6) * scale
    gradient = np.linspace(0, N_COLORS - 1, width).round()
    canvas.pixels[top : top + 8 * scale, left : left + width] = gradient
    for tick in ("0", "0.5", "1"):
        x = left + int(float(tick) * width) - len(tick) * CHARACTER_WIDTH * scale // 2
        canvas.text(x, top + 11 * scale, tick, scale)
    canvas.text(left, top + 23 * scale, _COLORBAR_LABEL, scale)
    return canvas


def _render_batches(
    batches: Iterator[pa.RecordBatch], pixels: int
) -> Iterator[pa.RecordBatch]:
    """Paint spans and yield a finished image at each caption row (null ``color_index``)."""
    canvas = _create_base_canvas(pixels)
    scale = _dot_size(pixels)
    background = canvas.pixels.copy()
    left_margin = (_HEAD + _FOOT) * scale // 2
    for batch in batches:
        spans = np.column_stack([batch[name].fill_null(0) for name in _SPAN_COLUMNS])
        spans += (_HEAD * scale, left_margin, left_margin, 0)
        start = 0
        for caption_index in np.flatnonzero(batch["color_index"].is_null()):
            canvas.paint(*spans[start:caption_index].T)
            caption = batch.select(_CAPTION_COLUMNS).slice(caption_index, 1)
            start = caption_index + 1
            for y, supplier in ((5, "TPP"), (17, "EMIS")):
                total = caption[f"{supplier.lower()}_total"][0]
                canvas.text(
                    6 * scale, y * scale, f"Total {supplier} Practices: {total}", scale
                )
            yield caption.append_column("content", pa.array([canvas.to_png()]))
            canvas.pixels[:] = background
        canvas.paint(*spans[start:].T)
