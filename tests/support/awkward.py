"""Generators for small synthetic tables that cover the edge cases the schemas allow.

The tables contain nulls, ties, duplicates and confusable strings. Each is skewed so that one hot
key holds about a third of the rows, and many files, pages and geometries are deliberately corrupt.
"""

import json
import math
import random
from datetime import date, timedelta

from tests.support.builders import (
    SHEET_HEADER,
    box,
    build_bundle,
    build_feature_collection,
    build_csv,
    polygon,
    to_lon_lat,
    closed_ring,
    build_workbook,
    build_zip,
)
from tests.support.tables import DEFAULT_TIMESTAMP

SUPPLIERS = (
    ["EMIS"] * 18
    + ["TPP"] * 16
    + [None, None, "Unknown", "emis", " TPP", "", "NA", "?"]
)
SUPPLIERS += [
    'Vé "X", Co',
    "Vé X Co",
    "two\nlines",
    "cr\rlf\r\n",
    "ＴＰＰ",
    "\U0001d413PP",
]
AREAS = [None, "", "0902", "425E1", "A,1", "A2", "A2", "A2", "a2", "unlisted"]
VALID_DATES = [
    "20230101",
    "20230331",
    "20230401",
    "20230402",
    "20230815",
    "20240229",
    "99991231",
]
INVALID_DATES = [
    " ",
    "",
    "TBC",
    "20230229",
    "2023-04-01",
    "20230401\n",
    "２０２３０４０１",
    "00000101",
]
PUBLICATION_SLUG = "patients-registered-at-a-gp-practice"

INVALID_GEOMETRIES = {
    None: "missing",
    "": "not_json",
    "null": "not_json",
    '[{"type":"Point","coordinates":[0,50]}]': "not_json",
    '{"type":"Point","coordinates":[0,50]': "not_json",
    '{"type":"Point","coordinates":[0,50]} and more': "not_json",
    "{'type':'Point','coordinates':[0,50]}": "not_json",
    "{}": "other_type",
    '{"type":"point","coordinates":[0,50]}': "other_type",
    '{"type":["Point"],"coordinates":[0,50]}': "other_type",
    '{"type":"Point"}': "bad_coordinates",
    '{"type":"Point","coordinates":[0]}': "bad_coordinates",
    '{"type":"Point","coordinates":"[0,50]"}': "bad_coordinates",
    '{"type":"Point","coordinates":["0",50]}': "bad_coordinates",
    '{"type":"Point","coordinates":[0,50,null]}': "bad_coordinates",
    '{"type":"Point","coordinates":[true,50]}': "bad_coordinates",
    '{"type":"Point","coordinates":[[0,50]]}': "bad_coordinates",
    '{"type":"Polygon","coordinates":[]}': "bad_coordinates",
    '{"type":"Polygon","coordinates":[[0,50],[1,50],[1,51],[0,50]]}': "bad_coordinates",
    '{"type":"Polygon","coordinates":[[[0,50],[1,50],[1,51],[0,50]],[]]}': "bad_coordinates",
    '{"type":"Polygon","coordinates":[[[0,50],null,[1,51],[0,50]]]}': "bad_coordinates",
    '{"type":"MultiPolygon","coordinates":[]}': "bad_coordinates",
    '{"type":"MultiPolygon","coordinates":[[[[0,50],[1,50],[1,51],[0,50]]],[]]}': "bad_coordinates",
    '{"type":"Polygon","coordinates":[[[0,50],[1,50],[0,50]]]}': "bad_ring",
    '{"type":"Polygon","coordinates":[[[50,0],[50,1],[51,1],[51,0]]]}': "bad_ring",
    '{"type":"Polygon","coordinates":[[[0,50],[3.0001,50],[1,51],[0,50]]]}': "out_of_range",
    '{"type":"Point","coordinates":[50,0]}': "out_of_range",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    practices = [f"P{i}" for i in range(160)] + ["p1", "P1 ", "", "null"]
    networks = [f"N{i}" for i in range(30)] + ["", 'N"\n1', None]
    geometries = _generate_geometries(rng)
    return {
        "memberships": _generate_memberships(rng, practices, networks),
        "supplier_records": _generate_supplier_records(rng, practices, networks),
        "pcn_features": _generate_features(rng, networks, geometries),
        "premises": _generate_premises(rng, practices),
        "areas": [
            {
                "sub_icb": area,
                "icb_code": rng.choice(["I1", "I2", None]),
                "region_code": region,
            }
            for area, region in [
                ("", "R1"),
                ("0902", None),
                ("425E1", "R1"),
                ("A2", "R2"),
            ]
        ],
        "bundles": _generate_bundles(rng, geometries),
        **_generate_crawl_tables(rng, geometries),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_name(rng):
    letters = "".join(
        rng.choices("abÉé \U0001f3e5", k=rng.choice([0, 1, 3, 4, 5, 5, 6]))
    )
    return rng.choice([None, *[letters] * 9, *[letters + " Surgery"] * 9])


def _generate_memberships(rng, practices, networks):
    def make_row(practice, end_date):
        return {
            "practice_code": practice,
            "practice_name": _random_name(rng),
            "pcn_code": _skewed_choice(rng, networks),
            "sub_icb": rng.choice(AREAS),
            "start_date": rng.choice(VALID_DATES * 6 + INVALID_DATES + [None]),
            "end_date": end_date,
        }

    rows = [
        make_row(practice, None)
        for practice in [*practices[6:], None, None, "P7", "P8"]
    ]
    end_dates = VALID_DATES * 3 + INVALID_DATES
    rows += [
        make_row(_skewed_choice(rng, [*practices[:40], None]), rng.choice(end_dates))
        for _ in range(400)
    ]
    for i in range(40):
        rows += [
            make_row(f"C{i}", "TBC") | {"pcn_code": f"L{i + offset}"}
            for offset in (0, 1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_supplier_records(rng, practices, networks):
    months = [(2023, month) for month in (1, 3, 4, 5, 8, 11, 12)]
    months += [(2024, 1), (2024, 2), (2025, 1)]
    extract_dates = [
        date(year, month, day) for year, month in months for day in (1, 1, 15)
    ] + [None]
    rows = [
        {
            "src_order": src_order,
            "loaded_at": DEFAULT_TIMESTAMP
            - timedelta(rng.choice([0, 335]), hours=rng.randrange(50)),
            "extract_date": rng.choice(extract_dates),
            "practice_code": _skewed_choice(
                rng, [*practices[9:-8], *practices[-4:], "P1", *[None] * 30]
            ),
            "practice_name": _random_name(rng),
            "pcn_code": _skewed_choice(rng, networks),
            "sub_icb": rng.choice(AREAS),
            "supplier_name": rng.choice(SUPPLIERS),
            "list_size": rng.choice(
                [None, 0, -5, 2**31 - 1, *rng.sample(range(1, 9000), 8)]
            ),
        }
        for src_order in rng.sample(range(-2500, 0), 1200) + [2**62]
    ]
    return rows + rng.choices(rows, k=80) + rows[:1] * 60


def _generate_geometries(rng):
    ellipse = [
        (3 + 1.4 * math.cos(step / 50), 8 + math.sin(step / 50)) for step in range(314)
    ]
    grid_cells = [
        polygon(box(x, y, x + 1, y + 1)[:: rng.choice([1, -1])])
        for x in range(6)
        for y in range(5)
    ]
    return grid_cells + [
        polygon(box(7, 0, 13, 6), box(9, 2, 11, 4)),
        polygon(box(9, 2, 11, 4)),
        polygon(box(14, 0, 22, 8), box(15, 1, 19, 5), box(17, 3, 21, 7)),
        polygon(closed_ring((0.5, 0.5), (4.2, 1.3), (2.1, 4.4))),
        polygon(closed_ring((7, 7), (12, 11), (12, 8), (7, 9))),
        polygon(closed_ring((0, 6), (0, 6), (1, 6), (1, 7), (1, 7))),
        polygon(closed_ring((9, 9), (9, 9), (9, 9))),
        polygon(closed_ring(*ellipse)),
        polygon([[*vertex, 12.5] for vertex in box(0, 5, 1, 6)]),
        {
            "coordinates": [[box(6, 0, 7, 1)], [box(30, 9, 33, 12)]],
            "type": "MultiPolygon",
        },
        {
            "type": "MultiPolygon",
            "coordinates": [[box(0, 12, 3, 15)], [box(1, 13, 5, 16)]],
        },
        {"type": "Point", "coordinates": to_lon_lat(2, 2)},
        {"type": "Point", "coordinates": [-9, 61], "bbox": []},
    ]


def _generate_features(rng, networks, geometries):
    geojsons = [json.dumps(geometry) for geometry in geometries]
    rows = list(zip(networks, geojsons[:30]))
    extra_geojsons = geojsons[30:] * 2 + geojsons[3:4] * 12 + list(INVALID_GEOMETRIES)
    rows += [
        (rng.choice([*networks[12:], "nobody"]), geojson) for geojson in extra_geojsons
    ]
    rows = [row for row in rows if row[0] not in ("N4", "N5", "N6")]
    rows += [
        ("N5", geojsons[8]),
        ("N6", geojsons[8]),
        ("dot 1", geojsons[36]),
        ("dot 2", geojsons[36]),
    ]
    rng.shuffle(rows)
    return [
        {"code": code, "name": _random_name(rng), "geometry": geojson}
        for code, geojson in rows
    ]


def _generate_premises(rng, practices):
    def random_location():
        grid_point = to_lon_lat(rng.randrange(44) / 2, rng.randrange(16) / 2)
        uniform_point = to_lon_lat(rng.uniform(-1, 22), rng.uniform(-1, 16))
        edge_cases = [
            [None, 52.0],
            [math.nan, 52.001],
            [-0.999, math.inf],
            [0.0, 0.0],
            [3.0, 49.0],
        ]
        return rng.choice(
            [to_lon_lat(3.5, 0.5), grid_point, uniform_point] * 3
            + [rng.choice(edge_cases)]
        )

    practice_codes = [*practices[9:], None]
    return [
        {
            "practice_code": _skewed_choice(rng, practice_codes),
            **dict(zip(["lon", "lat"], random_location())),
        }
        for _ in range(500)
    ]


def _generate_source_files(rng, geometries):
    practice_codes = rng.sample([*"ABCDEFGH", "a", "0902", "NA"], rng.randrange(8))
    networks = ["N1", "N1", "N2", ["N", "3"], "N,4", None, "n/a"]
    sheet_rows = [
        (
            code,
            rng.choice(networks),
            rng.choice(AREAS),
            rng.choice([None] * 6 + ["", "#N/A"]),
        )
        for code in practice_codes
    ]
    sheet_rows += [
        ("A", "N9", "A9", rng.choice([20990101, " ", "TBC"])),
        (None, ""),
        (),
    ]
    mapping_rows = [
        (rng.choice([*practice_codes, "Z", ""]), rng.choice(SUPPLIERS))
        for _ in range(14)
    ]
    features = [
        (
            rng.choice(["N1", "N2", "N3", "N9", None]),
            rng.choice([*geometries, None, {}]),
        )
    ]
    features += [(code, rng.choice(geometries[:-1])) for code in ("N1", "N2")]
    return (
        build_workbook(
            rng.sample(sheet_rows, len(sheet_rows)), shared=rng.random() < 0.5
        ),
        build_csv(
            [*mapping_rows, (), ("B",)], encoding=rng.choice(["utf-8", "utf-8-sig"])
        ),
        build_feature_collection(*features),
    )


def _generate_bundles(rng, geometries):
    workbook, mapping, features = _generate_source_files(rng, geometries)
    sheet_rows = [("A", "N1", "A1"), ("B", "N1", "A2")]
    alt_header = ("SUPPLIER_NAME", "", "PRACTICE_CODE", "SUB_ICB_CODE")
    alt_mapping = build_csv([("TPP", "x", "A", "0902")], alt_header)
    reordered_workbook = build_workbook(
        [("x", None, "A1", "N2", "A")], ("Note", *SHEET_HEADER[::-1])
    )
    base_bundle = build_bundle(workbook, mapping, features)
    contents = [
        None,
        b"",
        base_bundle[:-30],
        base_bundle[:80] + bytes(20) + base_bundle[100:],
        build_zip(),
        build_zip(
            ("ePCN.xlsx", build_workbook(sheet_rows)),
            ("gp-reg-pat-prac-map-b.csv", alt_mapping),
        ),
        build_zip(
            ("in/ePCN.xlsx", workbook),
            ("epcn.xlsx", workbook),
            ("pcnXmap.json", "{}"),
            ("in/", ""),
        ),
        build_zip(
            ("a.ZIP", base_bundle),
            ("b.zip", build_zip(("c.zip", base_bundle), ("d", ""))),
        ),
        build_bundle(
            workbook, mapping, features, ("broken.zip", b"<html>Forbidden</html>")
        ),
        build_bundle(
            build_workbook(sheet_rows),
            mapping,
            features,
            ("gp-reg-pat-prac-map.csv", alt_mapping),
        ),
        build_bundle(
            build_workbook(sheet_rows),
            mapping,
            features,
            ("gp-reg-pat-prac-map-1.csv", alt_mapping),
        ),
        build_bundle(
            workbook,
            mapping,
            features,
            ("z.zip", build_zip(("gp-reg-pat-prac-map.csv", alt_mapping))),
        ),
        build_bundle(
            workbook,
            mapping,
            features,
            ("old/z.zip", build_zip(("ePCN.xlsx", b"stale"))),
        ),
        build_bundle(workbook, mapping, b"stale", ("pcn_map.json", features)),
        build_bundle(b"not a workbook", mapping, features),
        build_bundle(build_workbook(sheet_rows, sheet="Renamed"), mapping, features),
        build_bundle(
            build_workbook(sheet_rows, (*SHEET_HEADER[:3], "End Date")),
            mapping,
            features,
        ),
        build_bundle(reordered_workbook, alt_mapping, b"{}"),
        build_bundle(build_workbook(sheet_rows * 2), mapping, features),
        build_bundle(build_workbook([(None, "N1"), ("NULL", "N2")]), mapping, features),
        build_bundle(build_workbook([]), build_csv([]), b'{"features": []}'),
        build_bundle(workbook, b"", b'{"features": {"a": 1}}'),
        build_bundle(workbook, mapping + b"\xff\xfe", features[:-1]),
        build_bundle(workbook, mapping + b'A,"never closed', b"\xff" + features),
        build_bundle(
            workbook, build_csv([], ("PRACTICE_CODE", "SYSTEM")), b"[" + features + b"]"
        ),
        build_bundle(
            build_workbook(sheet_rows), alt_mapping, b"<html>Try again later</html>"
        ),
        build_bundle(
            workbook,
            alt_mapping,
            b'{"features": [null, 7, {"properties": [], "geometry": 1}, {}]}',
        ),
        *[build_bundle(*_generate_source_files(rng, geometries)) for _ in range(70)],
    ]
    rng.shuffle(contents)
    return [
        {
            "publisher_id": _skewed_choice(rng, [1, 1, 2, 3, 4, 5, 6]),
            "created_at": DEFAULT_TIMESTAMP + timedelta(weeks=rng.randrange(9)),
            "content": content,
        }
        for content in contents
    ]


def _generate_crawl_tables(rng, geometries):
    publishers, pages, downloads = [], [], []

    def add_fetch_attempts(rows, url, **content):
        for _ in range(rng.choice([0, *[1] * 20, 2, 3])):
            status = rng.choice([200] * 40 + [304, 400, 403, None])
            fetched_at = DEFAULT_TIMESTAMP + timedelta(
                hours=23, minutes=10 * rng.randrange(12)
            )
            null_overrides = dict.fromkeys(content) if rng.random() < 0.02 else {}
            rows.append(
                {
                    "url": url,
                    "fetched_at": fetched_at,
                    "status": status,
                    **content,
                    **null_overrides,
                }
            )

    non_matching_html = (
        f"<!-- <a href='{PUBLICATION_SLUG}'> --><SCRIPT>'<a href=\"{PUBLICATION_SLUG}\">'</script >"
        f"<img alt='<a href={PUBLICATION_SLUG}>'>"
        f"<a data-href={PUBLICATION_SLUG} class=nhsd-a-box-link>mapping</a><abbr>1 < 2</abbr>"
        '<a class="nhsd-a-box-links" href="">Mapping &amp;lt; &eacute;&#x41;</a>'
        "<p><a href=#top>up</a>"
    )
    for site in range(40):
        base_url = f"https://{_skewed_choice(rng, ['Big.example', f's{site}.example:8080'])}/{site}"
        index_url = f"{base_url}/{PUBLICATION_SLUG}"
        publishers.append(
            {
                "index_url": rng.choice([index_url] * 12 + [f"{index_url}#list", None]),
                "workbook_url": rng.choice([f"{base_url}/book.zip#a"] * 15 + [None]),
                "shapes_url": _skewed_choice(
                    rng, ["https://shared.example?shapes", f"{base_url}/shapes/"]
                ),
            }
        )
        href_variants = [
            f"{PUBLICATION_SLUG}/9",
            f"/{site}/x/../{PUBLICATION_SLUG}/9#files",
            f"{index_url}/9",
        ]
        latest_href = rng.choice(href_variants * 4 + ["no"])
        add_fetch_attempts(
            pages,
            index_url,
            html=f'{non_matching_html}<A\nHREF = "{latest_href}">New</A><a href="{PUBLICATION_SLUG}/1">Old</a>',
        )
        file_name = rng.choice(
            ["map.zip"] * 12 + ["map.zip?v=1&dl=1", "ePCN.zip", "", "map.zip#part"]
        )
        href_attr = rng.choice(
            [f"href='../f/{file_name.replace('&', '&amp;')}'"] * 12 + ["", "href=''"]
        )
        link = f'<a title="a>b" {href_attr} class=" wide\tnhsd-a-box-link"><b>Map</b>ping file</a>'
        for edition in range(9, rng.randrange(7), -1):
            add_fetch_attempts(
                pages,
                f"{index_url}/{edition}",
                html=f"{non_matching_html}{link}{link}<a href={edition - 1}></a>",
            )
        add_fetch_attempts(pages, f"{index_url}/empty", html="")

        workbook, mapping, features = _generate_source_files(rng, geometries)
        mapping_zip = build_zip(("gp-reg-pat-prac-map.csv", mapping))
        add_fetch_attempts(
            downloads, f"{base_url}/f/{file_name}".partition("#")[0], body=mapping_zip
        )
        workbook_zip = build_zip(("ePCN.xlsx", workbook))
        add_fetch_attempts(
            downloads,
            f"{base_url}/book.zip",
            body=rng.choice([workbook_zip] * 9 + [b""]),
        )
        add_fetch_attempts(
            downloads,
            f"{base_url}/shapes/",
            body=rng.choice([features] * 9 + [b"Unavailable"]),
        )
        for _ in range(3):
            add_fetch_attempts(
                downloads, "https://shared.example?shapes", body=features
            )
            add_fetch_attempts(
                downloads, "no-scheme", body=rng.choice([b"one", b"two"])
            )

    headers = [
        None,
        "",
        'attachment; filename="a b.zip"; size=1',
        'filename=a; filename=""b"',
    ]
    headers += ["filename*=UTF-8''c.zip", "FILENAME=d", "filename="]
    for row in downloads:
        row["given_name"] = rng.choice([None, None, None, "", "given.zip"])
        row["content_disposition"] = rng.choice(headers)
    for micros in (
        0,
        600_000_000,
        1_200_000_001,
        1_200_000_001,
        1_700_000_000,
        2_250_000_000,
    ):
        fetched_at = DEFAULT_TIMESTAMP + timedelta(microseconds=micros)
        rng.choice([pages, downloads]).append(
            {"url": "down", "fetched_at": fetched_at, "status": 403}
        )
    return {
        "publishers": publishers + publishers[:4],
        "crawl_pages": pages,
        "downloads": downloads,
    }
