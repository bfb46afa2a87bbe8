"""Test batch jobs against small tables with hand-calculated expected results.

Expected values are derived from the business rules, independently of any query. An expected row
may omit a job's trailing columns, and ``ANY`` matches values that were not calculated.
"""

import json
from datetime import UTC, date, datetime
from hashlib import sha256
from unittest.mock import ANY

import pytest

from groupmix.catalog import BATCH_JOBS
from tests.support.builders import box, polygon, to_lon_lat
from tests.support.tables import to_tuples, write_tables


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def shape(*rings) -> str:
    return json.dumps(polygon(*rings))


REPORT_TABLES = {
    "memberships": table(
        "practice_code pcn_code sub_icb end_date",
        ("P1", "N1", "A1"),
        ("P2", "N1", "A1"),
        ("P3", "N1", "A2"),
        ("P4", "N2", "A2"),
        ("P5", "N2", "A2"),  # No matching supplier record.
        ("P6", "N3", None),
        ("P7", None, "A1"),
        ("P8", "N1", "A1", "20990101"),  # Ended membership.
        ("P9", "N1", "A1"),  # Two current memberships for the same practice.
        ("P9", "N2", "A2"),
    ),
    "supplier_records": table(
        "practice_code supplier_name list_size pcn_code sub_icb",
        ("P1", "TPP", 5),
        ("P1", "EMIS", 100, "N1", "A1"),
        ("P2", "EMIS", 0, "N9"),
        ("P3", "TPP", 300, "N1", "A9"),
        ("P4", "TPP", 50),
        ("P6", "Unknown", 7),
        ("P7", "TPP", 9),
        ("P8", "TPP"),
        ("P9", "EMIS"),
        ("P9", None),
        ("P0", "TPP"),
    ),
    "areas": table("sub_icb icb_code region_code", ("A1", "I1", "R1")),
    "pcn_features": table(
        "code geometry",
        ("N3",),
        *[(code, shape(box(0, 0, 1, 1))) for code in ("N1", "N1", "N8")],
    ),
}
EXPECTED_REPORTS = {
    "area_market_concentration": [
        ("A1", 3, 2, "EMIS", 2 / 3, 5 / 9),
        ("A2", 2, 1, "TPP", 1, 1),
        (None, 1, 1, "Unknown", 1, 1),
    ],
    "area_supplier_rollup": [
        *[
            (*area, *counts)
            for area in [("sub_icb", "A1"), ("icb", "I1"), ("region", "R1")]
            for counts in [("EMIS", 2, 2 / 3), ("TPP", 1, 1 / 3)]
        ],
        ("sub_icb", "A2", "TPP", 2, 1),
        ("sub_icb", None, "Unknown", 1, 1),
        *[(level, None, "TPP", 2, 2 / 3) for level in ("icb", "region")],
        *[(level, None, "Unknown", 1, 1 / 3) for level in ("icb", "region")],
        *[
            ("all", None, name, n, n / 6)
            for name, n in [("EMIS", 2), ("TPP", 3), ("Unknown", 1)]
        ],
    ],
    "map_coverage_gaps": [
        ("N1", "repeated_feature", 3, 2, 2),
        ("N2", "no_feature", 1, 0, 0),
        ("N3", "no_geometry", 1, 1, 0),
        ("N8", "no_counts", 0, 1, 1),
    ],
    "minority_supplier_practices": [("P3", "N1", "TPP", "EMIS", 2, 3)],
    "patient_weighted_share": [
        ("N1", 100, 300, 0, 1, 0.25),
        ("N2", 0, 50, 0, 0, 0),
        ("N3", 0, 0, 7, 0, None),
    ],
    "pcn_mix_classes": [
        ("A1", 1, 0, 0, 1, 0),
        ("A2", 1, 0, 1, 0, 0),
        (None, 1, 0, 0, 0, 1),
    ],
    "pcn_parent_areas": [
        ("N1", "A1", "I1", "R1", 3, 2, 1),
        ("N2", "A2", None, None, 2, 1, 0),
        ("N3", None, None, None, 1, 0, 0),
    ],
    "pcn_share_colors": [
        ("N1", 2 / 3, 170),
        ("N2", 0, 0, 0x3B / 255, 0x4C / 255, 0xC0 / 255, 1),
        ("N3", None, None, 0, 0, 0, 0),
    ],
    "practice_supplier_register": [
        (1, "P1", "N1", "A1", "EMIS", None, "ok"),
        (2, "P2", "N1", "A1", "EMIS", None, "ok"),
        (3, "P3", "N1", "A2", "TPP", None, "ok"),
        (4, "P4", "N2", "A2", "TPP", None, "ok"),
        (5, "P5", "N2", "A2", None, None, "no_record"),
        (6, "P6", "N3", None, "Unknown", None, "ok"),
        (7, "P7", None, "A1", "TPP", None, "ok"),
        (9, "P9", "N1", "A1", None, None, "null_supplier"),
        (10, "P9", "N2", "A2", None, None, "null_supplier"),
    ],
    "source_reconciliation": [
        ("P0", "not_listed", 0, None, None),
        ("P1", "agrees", 1, "N1", "N1"),
        ("P2", "pcn_differs", 1, "N1", "N9"),
        ("P3", "area_differs", 1, "N1", "N1"),
        ("P4", "agrees", 1, "N2", None),
        ("P5", "no_record", 1, "N2", None),
        ("P6", "agrees", 1, "N3", None),
        ("P7", "no_pcn", 1, None, None),
        ("P8", "ended", 0, None, None),
        ("P9", "several_current", 2, None, None),
    ],
    "supplier_totals": [
        ("EMIS", 2, 1, 2, 0.4),
        ("TPP", 2, 2, 1, 0.4),
        ("Unknown", 1, 1, 1, 0.2),
    ],
}

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
APR = date(2024, 4, 1)
MID_JAN = date(2024, 1, 20)
HISTORY_TABLES = {
    "supplier_records": table(
        "src_order practice_code extract_date supplier_name list_size sub_icb",
        (1, "A", JAN, "TPP", 10, "A1"),
        (2, "A", MID_JAN, "EMIS", 10, "A1"),  # Supersedes the month's first record.
        *[(3, "A", FEB, "TPP", 20, "A1")] * 2,
        (4, "A", APR, "EMIS", -1, "A1"),
        (5, "B", FEB, "TPP", 5, "A1"),
        (6, "B", FEB, None, 5, "A1"),
        (7, "B", JAN, "EMIS", 5, "A1"),  # Late-arriving record.
        (8, None, JAN, "TPP", None, "A1"),
        (9, "C", JAN, "EMIS", 1, "A1"),
        (10, "C", FEB, "EMIS", 1, "A1"),
    ),
    "memberships": table(
        "practice_code pcn_code start_date end_date",
        ("A", "N1", "20200101", "20200131"),
        ("A", "N2", "20200201", "20200229"),
        ("A", "N1", "20200302"),  # One-day gap after the previous period.
        ("B", "N2", "20200101", "20200105"),
        ("B", "N3", "20200105"),  # One-day overlap with the previous period.
        ("C", "N4", "TBC", " "),
        ("C", "N4", "20200202", "20200201"),
        (None, "N5", "20200101"),
    ),
}
EXPECTED_HISTORIES = {
    "area_share_trend": [("A1", 3, 1, 7 / 9, 1 / 21)],
    "late_row_supplier_conflicts": [("B", "EMIS", JAN, None, FEB)],
    "membership_period_faults": [
        *[(3, "gap", "A"), (4, "overlap", "B"), (5, "overlap", "B")],
        *[(6, "bad_start", "C"), (6, "bad_end", "C"), (7, "reversed", "C")],
    ],
    "monthly_extract_quality": [
        (JAN, 4, 4, 3, 1, 0, 1, 0, 0),
        (MID_JAN, 1, 1, 1, 0, 0, 0, 0, 0),
        (FEB, 5, 4, 3, 0, 1, 0, 1, 0),
        (APR, 1, 1, 1, 0, 0, 1, 0, 0),
    ],
    "monthly_supplier_share": [
        (JAN, "EMIS", 3, 1, None),
        (FEB, "EMIS", 1, 1 / 3, -2),
        (FEB, "TPP", 2, 2 / 3, 2),
        (APR, "EMIS", 1, 1, None),
    ],
    "pcn_lineage_groups": [
        *[(code, "N1", 3, 2) for code in ("N1", "N2", "N3")],
        *[("N4", "N4", 1, 1), ("N5", "N5", 1, 0)],
    ],
    "pcn_membership_flows": [
        ("N1", "N2", 1, 1, date(2020, 2, 1), date(2020, 2, 1)),
        ("N2", "N1", 1, 1, date(2020, 3, 2), date(2020, 3, 2)),
        ("N2", "N3", 1, 1, date(2020, 1, 5), date(2020, 1, 5)),
    ],
    "practice_timeline": [
        ("A", date(2020, 1, 1), date(2020, 1, 31), "N1", None),
        ("A", date(2020, 2, 1), date(2020, 2, 29), "N2", None),
        ("A", date(2020, 3, 2), date(2023, 12, 31), "N1", None),
        ("A", JAN, date(2024, 1, 19), "N1", "TPP"),
        ("A", MID_JAN, date(2024, 1, 31), "N1", "EMIS"),
        ("A", FEB, date(2024, 3, 31), "N1", "TPP"),
        ("A", APR, None, "N1", "EMIS"),
        ("B", date(2020, 1, 1), date(2020, 1, 4), "N2", None),
        ("B", date(2020, 1, 5), date(2023, 12, 31), "N3", None),
        ("B", JAN, date(2024, 1, 31), "N3", "EMIS"),
        ("B", FEB, None, "N3", None),
        ("C", JAN, None, None, "EMIS"),
    ],
    "supplier_share_forecast": [
        (n, group, share)
        for n in range(37)
        for group, share in [("EMIS", 3**-n), ("TPP", 1 - 3**-n), ("other", 0)]
    ],
    "supplier_spells": [
        *[
            ("A", JAN, FEB, "EMIS", 1),
            ("A", FEB, APR, "TPP", 1),
            ("A", APR, None, "EMIS", 1),
        ],
        *[
            ("B", JAN, FEB, "EMIS", 1),
            ("B", FEB, None, "TPP", 1),
            ("C", JAN, None, "EMIS", 2),
        ],
    ],
    "supplier_transitions": [
        (JAN, "EMIS", "TPP", 2, 2, 25),
        (APR, "TPP", "EMIS", 1, 1, 0),
    ],
}

SUNDAY = datetime(2024, 12, 1, 23, tzinfo=UTC)
MONDAY = datetime(2024, 12, 2, tzinfo=UTC)
FILE_URL = "https://Site.example/files/a.zip?v=1"
FETCH_TABLES = {
    "downloads": table(
        "url fetched_at status body content_disposition given_name",
        (FILE_URL, SUNDAY, 200, b"one", "attachment; filename*=x"),
        (FILE_URL, SUNDAY, 403, b"refused"),
        (FILE_URL, MONDAY, 200, b"one", 'attachment; filename="b.zip"; size=3'),
        (FILE_URL, MONDAY, 200, b"other", "filename=c.zip", ""),
        (FILE_URL, MONDAY, 304, b"one"),
    ),
    "crawl_pages": table(
        "url fetched_at status",
        ("https://site.example#top", MONDAY, 500),
        ("nowhere", MONDAY),
    ),
}
ONE = sha256(b"one").hexdigest()
OTHER = sha256(b"other").hexdigest()
EXPECTED_FETCHES = {
    "download_file_names": [
        *[(1, "a.zip?v=1", "url"), (3, 'b.zip"; size=3', "header")],
        *[(4, "", "given"), (5, "a.zip?v=1", "url")],
    ],
    "download_versions": [
        (FILE_URL, 1, 1, ONE, 3, SUNDAY, MONDAY, 2),
        (FILE_URL, 2, 4, OTHER, 5, MONDAY, MONDAY, 1),
        (FILE_URL, 3, 5, ONE, 3, MONDAY, MONDAY, 1),
    ],
    "source_fetch_health": [
        ("site.example", date(2024, 11, 25), 2, 1, 1, 0, 0, 0),
        ("site.example", date(2024, 12, 2), 4, 3, 0, 1, 0, 1),
        (None, date(2024, 12, 2), 1, 0, 0, 0, 1, 1),
    ],
}

# Approximate width and height, in grid metres, of a 0.001-degree cell at 52 N.
WIDTH, HEIGHT = 68.655, 111.23
AREA = WIDTH * HEIGHT
AROUND = 2 * (WIDTH + HEIGHT)
NETWORK_TABLES = {
    "memberships": table("practice_code pcn_code", ("w", "W"), ("m", "M"), ("e", "E")),
    "supplier_records": table(
        "practice_code supplier_name", ("w", "EMIS"), ("m", "EMIS"), ("e", "TPP")
    ),
}
PRACTICE_LOCATIONS = [
    ("w", 0.5, 0.5),
    ("m", 1, 0.5),
    ("e", 4, 1),
    ("w", 0.5, 1.5),
    ("w", 1.5, 1.5),
    ("m", 1, 3),
]
MAP_TABLES = NETWORK_TABLES | {
    "pcn_features": table(
        "code geometry",
        *[(code, shape(box(x, 0, x + 1, 1))) for x, code in enumerate("WME")],
        ("X", shape(box(2.5, 0, 4.5, 2), box(3.25, 0.5, 4.25, 1.5))),
    ),
    "premises": table(
        "practice_code lon lat",
        *[(code, *to_lon_lat(x, y)) for code, x, y in PRACTICE_LOCATIONS],
    ),
}
EXPECTED_MAPS = {
    "nearest_rival_practice": [
        ("w", "EMIS", "e", 245.97),
        ("m", "EMIS", "e", 212.77),
        ("e", "TPP", "m", 212.77),
    ],
    "outline_pcns_from_premises": [
        ("W", 3, True, ANY, AREA / 2),
        ("M", 2, True, ANY, 0),
        ("E", 1, True, ANY, 0),
    ],
    "pcn_neighbours": [("E", "M", 1, HEIGHT), ("M", "W", 1, HEIGHT)],
    "pcn_shape_measures": [
        *[(n, code, AREA, AROUND) for n, code in enumerate("WME", 1)],
        (4, "X", 3 * AREA, 3 * AROUND),
    ],
    "pcn_shape_overlaps": [(3, 4, "E", "X", AREA / 2)],
    "premises_in_pcn_shapes": [
        *[(1, "w", 1, 1, "W", True), (2, "m", 2, 1, "W", True)],
        *[(n, code, 0, None, None, False) for n, code in enumerate("ewwm", 3)],
    ],
    "share_hot_spots": [
        ("W", 1, 1, 1, 0.5),
        ("M", 1, 2, 0.5, -0.25),
        ("E", 0, 1, 1, -1.0),
    ],
    "supplier_land_coverage": [
        ("EMIS", 2, 2 * AREA / 1e6, 2 / 3, 2 / 3),
        ("TPP", 1, AREA / 1e6, 1 / 3, 1 / 3),
    ],
    "supplier_territories": [
        ("W", "EMIS", "M", 2),
        ("M", "EMIS", "M", 2),
        ("E", "TPP", "E", 1),
    ],
}

# A triangle extending 140 m west and 110 m south of the reference point (536668.3 E, 191682.6 N).
REFERENCE_LON_LAT = [-0.0278, 51.6074]
TRIANGLE = shape(
    [REFERENCE_LON_LAT, [-0.0298, 51.6074], [-0.0278, 51.6064], REFERENCE_LON_LAT]
)
GRID_TABLES = NETWORK_TABLES | {
    "pcn_features": table("code geometry", ("E", TRIANGLE), ("W", TRIANGLE))
}
EXPECTED_GRID_COORDS = pytest.approx(536668.3, abs=0.06), pytest.approx(
    191682.6, abs=0.06
)
EXPECTED_GRIDS = {
    "coverage_raster": [(5366, 1916, 2, 255)],
    "reproject_shapes": [
        (feature, 1, 1, *vertex)
        for feature in (1, 2)
        for vertex in [
            (1, *EXPECTED_GRID_COORDS),
            (2,),
            (3,),
            (4, *EXPECTED_GRID_COORDS),
        ]
    ],
}

EXAMPLES = [
    pytest.param(input_tables, name, expected, id=name)
    for input_tables, expected_by_job in [
        (REPORT_TABLES, EXPECTED_REPORTS),
        (HISTORY_TABLES, EXPECTED_HISTORIES),
        (FETCH_TABLES, EXPECTED_FETCHES),
        (MAP_TABLES, EXPECTED_MAPS),
        (GRID_TABLES, EXPECTED_GRIDS),
    ]
    for name, expected in expected_by_job.items()
]


@pytest.mark.parametrize("given, name, expected", EXAMPLES)
def test_job_output_matches_expected_rows(
    spark, tmp_path, monkeypatch, given, name, expected
):
    # Force the large-input query plans, since other tests cover the small-input plans.
    monkeypatch.setattr("groupmix.operators.partitions._ROW_GROUP_BYTES", 0)
    rows = to_tuples(BATCH_JOBS[name](spark, write_tables(tmp_path, **given).dir))
    assert len(rows) == len(expected)
    for expected_row in expected:
        approx_row = tuple(
            pytest.approx(v, 2e-4, 1e-9) if type(v) is float else v
            for v in expected_row
        )
        assert approx_row in [row[: len(expected_row)] for row in rows]
