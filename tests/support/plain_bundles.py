"""Pure-Python reference implementation of bundle processing, used to verify the Spark jobs."""

import csv
import io
import json
import posixpath
import re
import zipfile
import zlib
from collections import Counter
from dataclasses import dataclass
from xml.etree import ElementTree

from pandas._libs.parsers import STR_NA_VALUES

from tests.support.builders import CSV_HEADER, SHEET_NAME, SHEET_HEADER


def read_zip_entries(data: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(data or b""))
        return {
            name: archive.read(name) for name in archive.namelist() if name[-1:] != "/"
        }
    except (zipfile.BadZipFile, zlib.error):
        return None


def unpack_bundle(data: bytes | None) -> dict[str, bytes] | None:
    files = read_zip_entries(data)
    for name, content in list((files or {}).items()):
        if name.endswith(".zip"):
            if (inner := read_zip_entries(content)) is None:
                return None
            files |= {
                posixpath.join(posixpath.dirname(name), key): inner[key]
                for key in inner
            }
    return files


def parse_polygons(geometry) -> list | None:
    """Parse a GeoJSON geometry into nested polygons, rings and positions, or None if invalid."""

    def has_valid_coords(item, depth):
        if not isinstance(item, list) or not item:
            return False
        if depth:
            return all(has_valid_coords(child, depth - 1) for child in item)
        is_position = len(item) > 1 and all(
            type(value) in (int, float) for value in item
        )
        return is_position and -9 <= item[0] <= 3 and 49 <= item[1] <= 61

    if not isinstance(geometry, dict):
        return None
    geom_type = str(geometry.get("type"))
    coords = geometry.get("coordinates")
    polygons = {"Point": [[[coords]]], "Polygon": [coords], "MultiPolygon": coords}.get(
        geom_type
    )
    if not has_valid_coords(polygons, 3):
        return None
    polygons = [
        [[tuple(point[:2]) for point in ring] for ring in rings] for rings in polygons
    ]
    is_closed = all(
        len(ring) > 3 and ring[0] == ring[-1] for rings in polygons for ring in rings
    )
    return polygons if is_closed or geom_type == "Point" else None


@dataclass
class ParsedTable:
    """Rows of a parsed file as column-to-text mappings. The first row is the header."""

    lines: list[dict] | None

    @property
    def headers(self) -> set[str] | None:
        return (
            None if self.lines is None else set((self.lines or [{}])[0].values()) - {""}
        )

    def rows(self, required, optional=()) -> list[tuple] | None:
        if not set(required) <= (self.headers or set()):
            return None
        header, *lines = self.lines
        columns = {name: column for column, name in header.items()}
        selected = (
            [line.get(columns.get(name)) for name in (*required, *optional)]
            for line in lines
        )
        return [
            tuple(None if text in STR_NA_VALUES else text for text in row)
            for row in selected
        ]


class ReferenceBundle:
    def __init__(self, content, bundle_id=None, publisher_id=None, created_at=None):
        self.id = bundle_id
        self.publisher = publisher_id
        self.order = (created_at, bundle_id)
        files = unpack_bundle(content)
        self.damaged = files is None
        self.files = files or {}
        pattern = r"gp-reg-pat-prac-map[^/]*\.csv"
        self.csv_names = sorted(
            name for name in self.files if re.fullmatch(pattern, name)
        )
        self.grids = {
            "sheet": ParsedTable(_parse_sheet_rows(self.files.get("ePCN.xlsx"))),
            "csv": ParsedTable(
                _parse_csv_rows(self.files[self.csv_names[0]])
                if self.csv_names
                else None
            ),
        }
        self.sheet = self.grids["sheet"].rows(SHEET_HEADER)
        self.csv = self.grids["csv"].rows(CSV_HEADER, ["PRACTICE_NAME", "SUB_ICB_CODE"])
        self.shapes = _parse_features(self.files.get("pcn_map.json"))

        self.current = [row[:3] for row in self.sheet or [] if row[3] is None]
        self.unique = len({row[0] for row in self.current}) == len(self.current)
        self.accepted = self.sheet is not None and self.csv is not None and self.unique
        supplier_by_practice = {
            row[0]: row[1] for row in self.csv or [] if row[0] is not None
        }
        pairs = [
            (network, supplier_by_practice.get(code))
            for code, network, _ in self.current
        ]
        self.counts = Counter(
            pair for pair in pairs if None not in pair and self.accepted
        )
        self.networks = sorted({network for network, _ in self.counts})
        self.suppliers = sorted({supplier for _, supplier in self.counts})
        self.parents = {
            network: sub_icb for _, network, sub_icb in reversed(self.current)
        }

    @property
    def status(self) -> str:
        failures = {
            "damaged": self.damaged,
            "no_sheet": self.sheet is None,
            "no_csv": self.csv is None,
            "duplicate_practice": not self.unique,
            "no_shapes": self.shapes is None,
        }
        return next((name for name, failed in failures.items() if failed), "ok")

    @property
    def totals(self) -> tuple[int, int, int]:
        emis, tpp = (
            sum(self.counts[n, name] for n in self.networks) for name in ("EMIS", "TPP")
        )
        return len(self.networks), emis, tpp

    @property
    def report(self) -> list[list[str]]:
        rows = [
            [
                n,
                *[str(self.counts[n, name]) for name in self.suppliers],
                self.parents[n] or "",
            ]
            for n in self.networks
        ]
        return [["pcn_code", *self.suppliers, "sub_ICB"], *rows]


def group_by_publisher(bundles) -> list[list[ReferenceBundle]]:
    groups = {}
    for bundle in sorted(bundles, key=lambda bundle: bundle.order):
        groups.setdefault(bundle.publisher, []).append(bundle)
    return list(groups.values())


def build_membership_register(bundles) -> list[tuple]:
    """Build the membership register by upserting every valid snapshot in order."""
    rows = []
    for history in group_by_publisher(
        b for b in bundles if b.sheet is not None and b.unique
    ):
        register = {}
        for bundle in history:
            for code, network, sub_icb in bundle.current:
                prev_network, _, first_seen, _, moves = register.get(
                    code, (network, None, bundle.id, None, 0)
                )
                register[code] = (
                    network,
                    sub_icb,
                    first_seen,
                    bundle.id,
                    moves + (network != prev_network),
                )
        register.pop(None, None)
        for code, (*entry, last_seen, moves) in register.items():
            rows.append(
                (
                    history[0].publisher,
                    code,
                    *entry,
                    last_seen,
                    last_seen == history[-1].id,
                    moves,
                )
            )
    return rows


def build_load_summary(bundles) -> list[tuple]:
    rows = []
    for bundle in bundles:
        inputs = (bundle.sheet, bundle.csv, bundle.shapes)
        status = {0: "complete", 3: "failed"}.get(inputs.count(None), "partial")
        rows.append(
            (
                bundle.id,
                bundle.publisher,
                status,
                *[len(records or []) for records in inputs],
            )
        )
    return rows


def get_latest_reports(bundles) -> list[tuple]:
    rows = []
    for *_, latest in group_by_publisher(
        bundle for bundle in bundles if bundle.accepted
    ):
        for network in latest.networks:
            emis = latest.counts[network, "EMIS"]
            tpp = latest.counts[network, "TPP"]
            other = (
                sum(latest.counts[network, name] for name in latest.suppliers)
                - emis
                - tpp
            )
            rows.append(
                (
                    latest.publisher,
                    network,
                    latest.id,
                    emis,
                    tpp,
                    other,
                    latest.parents[network],
                )
            )
    return rows


def _parse_csv_rows(data: bytes) -> list[dict] | None:
    try:
        reader = csv.reader(
            io.StringIO(data.decode("utf-8-sig"), newline=""), strict=True
        )
        return [dict(enumerate(row)) for row in reader if row]
    except (UnicodeDecodeError, csv.Error):
        return None


def _parse_sheet_rows(data: bytes | None) -> list[dict] | None:
    parts = {
        name: ElementTree.fromstring(xml)
        for name, xml in (read_zip_entries(data) or {}).items()
    }
    sheets = parts and parts["xl/workbook.xml"].findall(
        f".//{{*}}sheet[@name='{SHEET_NAME}']"
    )
    if not sheets:
        return None
    rel_id = next(value for key, value in sheets[0].items() if key.endswith("id"))
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = list(parts.get("xl/sharedStrings.xml", []))

    def get_cell_text(cell):
        raw_value = cell.findtext("{*}v", "")
        item = (
            shared_strings[int(raw_value)]
            if cell.get("t") == "s"
            else cell.find("{*}is")
        )
        runs = [] if item is None else item.findall("{*}t") + item.findall("{*}r/{*}t")
        return raw_value if item is None else "".join(run.text or "" for run in runs)

    rows = parts["xl/" + target.removeprefix("/xl/")].iterfind(".//{*}row")
    lines = [
        {re.sub(r"\d", "", cell.get("r")): get_cell_text(cell) for cell in row}
        for row in rows
    ]
    return [line for line in lines if any(line.values())]


def _parse_features(data: bytes | None) -> list[tuple] | None:
    """Return ``(code, name, geometry)`` for each GeoJSON feature, or None if the file is invalid."""

    def get_field(item, key):
        return item.get(key) if isinstance(item, dict) else None

    try:
        features = get_field(json.loads(data or b""), "features")
    except ValueError:
        return None
    if not isinstance(features, list):
        return None
    parsed = [
        (get_field(item, "properties"), get_field(item, "geometry"))
        for item in features
    ]
    return [
        (get_field(props, "code"), get_field(props, "name"), geometry)
        for props, geometry in parsed
    ]
