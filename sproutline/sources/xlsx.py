"""Extract cell text from a workbook's first sheet. Runs on executors; type casting is left to Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np

# Sentinel for non-empty cells that hold neither a number nor text: errors, booleans and dates.
NULL_ERROR_VALUE = "#NULL!"


def read_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the row number and non-empty cells, keyed by column number, for each row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        part_paths = _read_relationships(archive, workbook_path)
        first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (relationship_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = []
        if "sharedStrings" in part_paths:
            string_table = ElementTree.fromstring(
                archive.read(part_paths["sharedStrings"])
            )
            shared_strings = [
                _extract_rich_text(item) for item in string_table.iterfind("{*}si")
            ]

        row_no = 0
        for _, element in ElementTree.iterparse(
            archive.open(part_paths[relationship_id])
        ):
            if element.tag.rpartition("}")[2] == "row":
                row_no = int(element.get("r", row_no + 1))
                yield row_no, _parse_row_cells(element, shared_strings)
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by both relationship ID and type."""
    directory, filename = posixpath.split(part_path)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _parse_row_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        if text := _parse_cell_text(cell, shared_strings):
            cells[column] = text
    return cells


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(_extract_rich_text(item) for item in cell.iterfind("{*}is"))
    if cell_type == "str" or not raw_value:
        return raw_value
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return _format_decimal(raw_value) if cell_type == "n" else NULL_ERROR_VALUE


def _format_decimal(number: str) -> str:
    try:
        return (
            number
            if number.isdigit()
            else np.format_float_positional(float(number), trim="-")
        )
    except ValueError:
        return NULL_ERROR_VALUE


def _extract_rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
