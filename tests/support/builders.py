"""Builders for test source files. All data here is synthetic."""

import csv
import io
import json
import warnings
import zipfile
from xml.sax.saxutils import escape

SHEET_NAME = "PCN Core Partner Details"
SHEET_HEADER = (
    "Partner\nOrganisation\nCode",
    "PCN Code",
    "Practice\nParent\nSub ICB Loc Code",
    "Practice to PCN\nRelationship\nEnd Date",
)
CSV_HEADER = ("PRACTICE_CODE", "SUPPLIER_NAME")

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(*entries: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_csv(
    rows, header=CSV_HEADER, line_terminator="\r\n", encoding="utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue().encode(encoding)


def build_workbook(rows, header=SHEET_HEADER, sheet=SHEET_NAME, shared=True) -> bytes:
    """Build an XLSX workbook with the rows on its second sheet.

    A ``None`` value omits the cell, and a list is written as rich text runs.
    """
    shared_strings = []

    def build_cell(address, value):
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        if isinstance(value, list):
            runs = "".join(
                f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>" for run in value
            )
            text = runs + "<rPh><t>sound</t></rPh>"
        else:
            text = f"<t>{escape(value, {chr(13): '&#13;'})}</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_number, row in enumerate([header, *rows], 1):
        column_values = zip(["A", "C", "Z", "AA", "AB", "BA"], row)
        cells = (
            build_cell(f"{column}{row_number}", value)
            for column, value in column_values
            if value is not None
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    relationships = [
        ("worksheet", "worksheets/sheet2.xml"),
        ("worksheet", "/xl/worksheets/sheet1.xml"),
    ]
    relationships += [("sharedStrings", "sharedStrings.xml")] * shared
    relationships_xml = "".join(
        f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships)
    )
    sheets_xml = f'<sheets><sheet name="Notes" r:id="r0"/><sheet name="{sheet}" r:id="r1"/></sheets>'
    sheet_data_xml = f"<sheetData>{rows_xml}</sheetData>"
    return build_zip(
        (
            "xl/workbook.xml",
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>',
        ),
        (
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        ),
        (
            "xl/worksheets/sheet1.xml",
            f"<worksheet {_SPREADSHEET_XMLNS}>{sheet_data_xml}</worksheet>",
        ),
        (
            "xl/worksheets/sheet2.xml",
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        ),
        *[
            (
                "xl/sharedStrings.xml",
                f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
            )
        ]
        * shared,
    )


def box(west, south, east, north) -> list[list[float]]:
    """Return a rectangular ring from bounds given in thousandths of a degree from 1 W, 52 N."""
    return closed_ring((west, south), (east, south), (east, north), (west, north))


def closed_ring(*vertices) -> list[list[float]]:
    return [to_lon_lat(*vertex) for vertex in (*vertices, vertices[0])]


def to_lon_lat(x, y) -> list[float]:
    return [round(-1 + x / 1000, 9), round(52 + y / 1000, 9)]


def polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def build_feature_collection(*geometries: tuple[str | None, dict | None]) -> bytes:
    features = [
        {
            "type": "Feature",
            "properties": {"code": code, "name": f"Côte {code}"},
            "geometry": geometry,
        }
        for code, geometry in geometries
    ]
    return json.dumps({"type": "FeatureCollection", "features": features}).encode()


def build_bundle(
    workbook: bytes, mapping: bytes, geojson: bytes, *extra_entries: tuple[str, bytes]
) -> bytes:
    return build_zip(
        ("gp-reg-pat-prac-map.zip", build_zip(("gp-reg-pat-prac-map.csv", mapping))),
        ("ePCN.zip", build_zip(("ePCN.xlsx", workbook))),
        ("pcn_map.json", geojson),
        *extra_entries,
    )


def build_simple_bundle(*practices: tuple[str, str, str]) -> bytes:
    """Build a valid bundle from ``(practice, network, supplier)`` rows, one square per network."""
    networks = sorted({network for _, network, _ in practices if network})
    return build_bundle(
        build_workbook(
            [(practice, network, "A1") for practice, network, _ in practices]
        ),
        build_csv([(practice, supplier) for practice, _, supplier in practices]),
        build_feature_collection(
            *[(code, polygon(box(i, 0, i + 1, 1))) for i, code in enumerate(networks)]
        ),
    )
