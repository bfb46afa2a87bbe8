"""Scanline rasterisation of polygons, using window functions over edge crossings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groupmix.operators.partitions import repartition_by_keys

# Approximate maximum number of edge-scanline crossings to sort in one task.
TASK_CROSSINGS = 1 << 19

_BAND_HEIGHT = 64


def estimate_scanline_tasks(segments: DataFrame) -> int:
    """Estimate the tasks to rasterise ``segments`` or sort their spans. Byte size is a poor proxy."""
    (n_crossings,) = segments.selectExpr("sum(nanvl(abs(y1 - y0), 0) + 1)").first()
    cores = segments.sparkSession.sparkContext.defaultParallelism
    return max(int(n_crossings or 0) // TASK_CROSSINGS + 1, cores)


def compute_scanline_spans(
    segments: DataFrame, ids: Sequence[str], n_tasks: int = 0
) -> DataFrame:
    """Return the spans of cells whose centres lie in each shape: ``ids, cell_y, first_x, last_x``.

    ``segments`` has columns ``polygon_no, ring_no, x0, y0, x1, y1`` in cell units, so that cell
    ``(i, j)`` has its centre at ``(i + 0.5, j + 0.5)``. A centre is in a polygon if it is inside
    the exterior (first) ring and outside every hole. Cost scales with perimeter, not area.
    Uses ``n_tasks`` partitions if given, and otherwise a number based on the input size.
    """
    crossing_edges = segments.selectExpr(
        "*",
        "int(ceil(least(y0, y1) - 0.5D)) AS first_y",
        "int(ceil(greatest(y0, y1) - 0.5D)) - 1 AS last_y",
    ).filter("first_y <= last_y")

    # Partition each polygon into bands of scanlines, so that a very large one spans several tasks.
    band_keys = [*ids, "polygon_no", "band"]
    bands = f"explode(sequence(first_y - pmod(first_y, {_BAND_HEIGHT}), last_y, {_BAND_HEIGHT})) AS band"
    scanlines = (
        f"sequence(greatest(first_y, band), least(last_y, band + {_BAND_HEIGHT - 1}))"
    )
    next_cell = (
        "int(ceil(x0 + (cell_y + 0.5D - y0) / (y1 - y0) * (x1 - x0) - 0.5D)) AS first_x"
    )
    banded = crossing_edges.selectExpr("*", bands)
    banded = (
        banded.repartition(n_tasks, *band_keys)
        if n_tasks
        else repartition_by_keys(banded, band_keys)
    )
    crossings = banded.selectExpr("*", f"explode({scanlines}) AS cell_y").selectExpr(
        "*", next_cell
    )

    # Crossings of a ring alternately enter and leave it. Entering adds 1 for the exterior ring and 2
    # for a hole, so the running depth is 1 exactly where the scanline is inside the polygon.
    scanline_keys = ", ".join([*band_keys, "cell_y"])
    crossing_no = (
        f"row_number() OVER (PARTITION BY {scanline_keys}, ring_no ORDER BY first_x)"
    )
    depth_deltas = crossings.selectExpr(
        "*", f"IF(({crossing_no}) & 1 = 1, 1, -1) * least(ring_no, 2) AS step"
    )
    window_spec = f"PARTITION BY {scanline_keys} ORDER BY first_x"
    spans = depth_deltas.selectExpr(
        "*",
        f"sum(step) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS depth",
        f"lead(first_x) OVER ({window_spec}) - 1 AS last_x",
    )
    return spans.filter("depth = 1 AND first_x <= last_x").select(
        *ids, "cell_y", "first_x", "last_x"
    )
