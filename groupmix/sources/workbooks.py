"""Streaming reader for the cell values of an XLSX worksheet."""

import posixpath
import zipfile
from collections.abc import Iterator
from string import digits
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

_CHUNK_BYTES = 1 << 16


class MissingSheetError(Exception):
    """Raised when the workbook has no sheet with the requested name."""


def iter_sheet_rows(workbook: BinaryIO, sheet_name: str) -> Iterator[dict[str, str]]:
    """Yield each non-empty row as a dict of its non-empty values, keyed by column letters.

    Rich text runs are concatenated, and numbers and dates are returned as stored. Columns are
    resolved from cell references, because writers omit empty cells.
    """
    with zipfile.ZipFile(workbook) as package:
        sheet_part, strings_part = _locate_parts(package, sheet_name)
        shared_strings = (
            list(map(_extract_text, _iter_children(package, strings_part, "*")))
            if strings_part
            else []
        )
        for row in _iter_children(package, sheet_part, "*/{*}sheetData"):
            namespace = row.tag.removesuffix("row")
            values, column = {}, ""
            for cell in row:
                column = cell.get("r", "").rstrip(digits) or _next_column(column)
                cell_type, text = cell.get("t"), cell.findtext(namespace + "v")
                if cell_type == "inlineStr":
                    text = _extract_text(cell)
                elif cell_type == "s" and text:
                    text = shared_strings[int(text)]
                if text:
                    values[column] = text
            if values:
                yield values


def _locate_parts(package: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Resolve the paths of the sheet and the shared strings from the workbook's relationships."""
    targets, strings_part = {}, None
    for rel in _iter_children(package, "xl/_rels/workbook.xml.rels", "*"):
        path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        targets[rel.get("Id")] = path
        if (
            rel.get("Type", "").endswith("/sharedStrings")
            and path in package.namelist()
        ):
            strings_part = path
    for sheet in _iter_children(package, "xl/workbook.xml", "*/{*}sheets"):
        if sheet.get("name") == sheet_name:
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            return targets[rel_id], strings_part
    raise MissingSheetError(sheet_name)


def _iter_children(
    package: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one element in an XML part, keeping about one chunk in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with package.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _extract_text(item: Element) -> str:
    """Return the text of a cell, string or run, ignoring formatting and phonetic hints."""
    text = ""
    for child in item:
        local_name = child.tag.rpartition("}")[2]
        if local_name == "t":
            text += child.text or ""
        elif local_name in ("is", "r"):
            text += _extract_text(child)
    return text


def _next_column(letters: str) -> str:
    """Return the next column, for cells without a reference: "" -> A, A -> B, Z -> AA."""
    if letters.endswith("Z"):
        return _next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"
