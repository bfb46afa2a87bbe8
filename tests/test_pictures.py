"""Test rendered maps and tiles by decoding the PNGs and checking pixel values."""

import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from groupmix.cli import main
from groupmix.functions.colors import build_palette_bytes
from groupmix.plain_sql import load_sql
from groupmix.plans.bundles.images import coverage_map_images, render_maps
from groupmix.plans.bundles.reports import publish_bundle_layers
from groupmix.plans.maps.tiles import N_LEVELS, coverage_tiles
from groupmix.sources.canvas import Canvas
from groupmix.sources.store import Store
from tests.support.builders import (
    box,
    build_bundle,
    build_feature_collection,
    build_csv,
    polygon,
    build_workbook,
)
from tests.support.plans import work_done
from tests.support.tables import assert_same_rows, to_tuples, write_tables

RED, BLUE, WHITE = "b40426", "3b4cc0", "ffffff"

WORKBOOK = build_workbook([("A", "red", "0902"), ("B", "blue"), ("C", "clear")])
MAPPING_CSV = build_csv([("A", "EMIS"), ("B", "TPP"), ("C", "Unknown")])
SHAPES_GEOJSON = build_feature_collection(
    ("red", polygon(box(0, 0, 16, 10), box(2, 1, 6, 4))),
    ("blue", polygon(box(8, 5, 16, 10))),
    ("clear", polygon(box(0, 0, 16, 10))),
)


def read_png(path) -> np.ndarray:
    png = Path(path).read_bytes()
    width, height = struct.unpack(">II", png[16:24])
    scanlines = np.frombuffer(zlib.decompress(png[41:-16]), np.uint8).reshape(
        height, -1
    )
    return scanlines[:, 1:].reshape(height, width, 3)


def test_images_render_each_network_in_its_color(spark, tmp_path):
    contents = [
        build_bundle(WORKBOOK, MAPPING_CSV, SHAPES_GEOJSON),
        build_bundle(WORKBOOK, MAPPING_CSV, b""),
        None,
    ]
    tables = write_tables(
        tmp_path, bundles=[{"content": content} for content in contents]
    )
    index_df = coverage_map_images(spark, tables.dir, tmp_path / "maps", pixels=276)
    summary_df = index_df.select("file_name", "emis_total", "tpp_total", "n_drawn")
    assert_same_rows(summary_df, [("1.png", 1, 1, 2), ("2.png", 1, 1, 0)])

    pixels = read_png(Store(spark, tmp_path / "maps").current().path("images/1.png"))

    def get_colors(*coords):
        return [pixels[32 + y, 38 + x].tobytes().hex() for x, y in coords]

    assert get_colors((50, 50), (150, 50), (50, 150), (150, 150)) == [
        RED,
        BLUE,
        WHITE,
        RED,
    ]
    assert get_colors((-14, 208), (213, 208)) == [BLUE, RED]
    assert pixels.shape == (276, 276, 3) and (pixels[:32] == 0).any()


def test_subpixel_networks_are_visible_on_national_map(spark, tmp_path):
    corners = [(0, 0), (1500, 900), (-800, 3000)]
    shapes = build_feature_collection(
        *[("red", polygon(box(x, y, x + 4, y + 3))) for x, y in corners]
    )
    tables = write_tables(
        tmp_path, bundles=[{"content": build_bundle(WORKBOOK, MAPPING_CSV, shapes)}]
    )
    assert (
        coverage_map_images(spark, tables.dir, tmp_path / "maps").first().n_drawn == 3
    )
    pixels = read_png(Store(spark, tmp_path / "maps").current().path("images/1.png"))
    red_rows, _ = np.nonzero((pixels[:460] == list(bytes.fromhex(RED))).all(axis=2))
    assert 1 + (np.diff(red_rows) > 5).sum() == 3


def test_render_task_count_scales_with_scanline_crossings(spark, tmp_path, monkeypatch):
    tables = write_tables(
        tmp_path,
        bundles=[{"content": build_bundle(WORKBOOK, MAPPING_CSV, SHAPES_GEOJSON)}] * 3,
    )
    layer = publish_bundle_layers(tables.frame(spark, "bundles"))
    totals = layer.selectExpr(
        "bundle_id", "1L AS emis_total", "1L AS tpp_total"
    ).distinct()
    expected = sorted(render_maps(layer, totals).collect())
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("groupmix.operators.raster.TASK_CROSSINGS", 1000 // cores)
    with work_done(spark) as metrics:
        assert sorted(render_maps(layer, totals).collect()) == expected
    assert metrics.most_reducers > 2 * cores


@given(st.lists(st.tuples(*[st.integers(0, 5)] * 4), min_size=1))
def test_later_pixel_runs_overwrite_earlier_ones(runs):
    runs = [(y, min(a, b), max(a, b), color) for y, a, b, color in runs]
    canvas = Canvas(6)
    expected = canvas.pixels.copy()
    for y, left, right, color in runs:
        expected[y, left : right + 1] = color
    canvas.paint(*np.array(runs).T)
    assert (canvas.pixels == expected).all()


def test_process_archive_folder_writes_reports_and_maps(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "week 1.zip").write_bytes(
        build_bundle(WORKBOOK, MAPPING_CSV, SHAPES_GEOJSON)
    )
    (tmp_path / "in" / "week 2.zip").write_bytes(
        build_bundle(WORKBOOK, b"", SHAPES_GEOJSON)
    )
    main(
        [
            "process_archive_folder",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--pixels",
            "276",
        ]
    )

    output_dir = Path(capsys.readouterr().out.strip())
    expected_csv = (
        "pcn_code,EMIS,TPP,Unknown,sub_ICB\nblue,0,1,0,\nclear,0,0,1,\nred,1,0,0,0902\n"
    )
    assert {f.name: f.read_text() for f in (output_dir / "reports").iterdir()} == {
        "week 1.csv": expected_csv
    }
    assert read_png(output_dir / "images" / "week 1.png")[82, 88].tobytes().hex() == RED
    problems = spark.read.parquet(str(output_dir / "problems"))
    assert_same_rows(problems, [("week 2", "no_csv", "missing_headers")])


def test_tile_pixels_use_mean_color_index_of_their_cells(spark, tables, tmp_path):
    pixels = tables.sql(f"""
        SELECT level, floor(cell_x / 2 ** level)::INT, floor(cell_y / 2 ** level)::INT,
               round(avg(color_index))::INT
        FROM ({load_sql("coverage_raster")}), range({N_LEVELS}) AS levels (level)
        GROUP BY ALL""")
    expected = defaultdict(lambda: np.full((256, 256, 3), 255))
    palette = build_palette_bytes()
    for level, x, y, color in to_tuples(pixels):
        expected[f"{level}_{x // 256}_{y // 256}.png"][255 - y % 256, x % 256] = list(
            palette[color]
        )

    index_df = coverage_tiles(spark, tables.dir, tmp_path)
    assert sorted(row.file_name for row in index_df.collect()) == sorted(expected)
    tiles_dir = Store(spark, tmp_path).current().path("tiles")
    assert all(
        (read_png(f"{tiles_dir}/{name}") == tile).all()
        for name, tile in expected.items()
    )
