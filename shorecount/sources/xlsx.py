"""Read cell values from a workbook's first sheet. Spark has no built-in XLSX reader."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cell = str | float | None


def read_first_sheet(content: bytes) -> Iterator[dict[int, Cell]]:
    """Yield each row as ``{column number: value}``. Error cells and blank cells are ``None``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_path)
        # The workbook lists sheets in tab order, regardless of their file names.
        sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
            "{*}sheets/{*}sheet"
        )
        (rel_id,) = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ]
        shared_strings = []
        if "sharedStrings" in parts and parts["sharedStrings"] in archive.namelist():
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]
        for row in _iter_elements(archive, parts[rel_id], "row"):
            cells, column = {}, 0
            for cell in row.iterfind("{*}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                cells[column] = _parse_cell_value(cell, shared_strings)
            yield cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both id and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = target
    return parts


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the XML elements matching ``tag`` to avoid loading a large sheet into memory."""
    with archive.open(part) as file:
        for _, element in ElementTree.iterparse(file):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return float(raw_value) if cell_type == "n" else raw_value
