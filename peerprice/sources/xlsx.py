"""Streaming reader for the raw cells of one worksheet. Values are interpreted later by Spark expressions."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"

Cell = tuple[str, str]
Row = tuple[int, dict[int, Cell]]

_CELL_KINDS = {"n": NUMBER, "b": BOOLEAN}
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating any rich text runs."""
    runs = (
        child.text or "" if _strip_namespace(child.tag) == "t" else _extract_text(child)
        for child in item
        if _strip_namespace(child.tag) != "rPh"
    )
    return "".join(runs)


def _cell(cell: ElementTree.Element, shared_strings: list[str]) -> Cell | None:
    cell_type = cell.get("t", "n")
    value = (
        _extract_text(cell)
        if cell_type == "inlineStr"
        else cell.findtext(cell.tag.removesuffix("c") + "v")
    )
    if value and cell_type == "s":
        value = shared_strings[int(value)]
    if not value or cell_type == "e":
        return None
    if "_x" in value:
        value = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), value)
    return _CELL_KINDS.get(cell_type, TEXT), value


def _parse_column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, Cell]:
    cells, column = {}, 0
    for cell in row:
        column = _parse_column_index(cell.get("r", "")) or column + 1
        if content := _cell(cell, shared_strings):
            cells[column] = content
    return cells


def _rows(
    archive: zipfile.ZipFile, member: str, shared_strings: list[str]
) -> Iterator[Row]:
    row_no = 0
    for row in _iter_elements(archive, member, "row"):
        previous = row_no
        row_no = int(row.get("r", row_no + 1))
        if not previous < row_no < 2**31:
            raise ValueError(f"row {row_no} follows row {previous}")
        yield row_no, _parse_cells(row, shared_strings)


def open_sheet(content: bytes, preferred_sheet: str) -> tuple[str, Iterator[Row]]:
    """Return the name and a row iterator for `preferred_sheet`, falling back to the first sheet.

    Each row is a row number and a dict of column index to (kind, value). Empty and error cells are omitted.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    members_by_rel_id, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member = members_by_rel_id[relationship.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        )[1:]
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, member, "si")
            ]
    sheet_rel_ids = {
        sheet.get("name"): next(
            value for key, value in sheet.items() if key.endswith("}id")
        )
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
    }
    sheet_name = (
        preferred_sheet if preferred_sheet in sheet_rel_ids else list(sheet_rel_ids)[0]
    )
    return sheet_name, _rows(
        archive, members_by_rel_id[sheet_rel_ids[sheet_name]], shared_strings
    )
