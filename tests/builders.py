"""Builders for small test input rows and files. All data is synthetic."""

import io
import json
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from tests.support import timestamp_at

# Survey variables for the year-built vintages behind the 1940 to 2010 counts.
VINTAGE_VARIABLES = [f"B25034_{number:03d}" for number in range(10, 2, -1)]
YEARS = list(range(1940, 2011, 10))

CENSUS_HEADER = [
    "H00010001",
    "P0010001",
    "P0430001",
    "state",
    "county",
    "tract",
    "block group",
]
SURVEY_HEADER = [
    f"B25034_{n:03d}{suffix}" for n in range(1, 11) for suffix in "EM"
] + CENSUS_HEADER[3:]


def make_survey_rows(
    geoid: str, estimates: Sequence[float | None], moe: float | None = 0
) -> list[tuple]:
    """Build a block group's survey rows from housing unit estimates, oldest vintage first."""
    return [
        (geoid, variable, estimate, moe)
        for variable, estimate in zip(VINTAGE_VARIABLES, estimates)
    ]


def make_census_rows(geoid: str, *counts: float | None) -> list[tuple]:
    """Build a block group's census rows from housing, population and group quarters population counts."""
    return [
        (geoid, None, variable, count) for variable, count in zip(CENSUS_HEADER, counts)
    ]


def make_response(
    response_id: int,
    body: list | str | None,
    product: str = "decennial",
    fips: str = "01001",
    minute: float = 0,
    status: int | None = 200,
    page: int = 1,
) -> tuple:
    """Build a fetch log row."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return (
        response_id,
        product,
        fips[:2],
        fips[2:],
        page,
        timestamp_at(minute),
        status,
        body_text,
    )


def make_workbook(*sheets: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build an .xlsx file whose sheet files are numbered in reverse tab order.

    Each cell is a number, a string, ``None`` for an empty cell, or ``(type, XML)`` for other types.
    """
    shared_strings = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, tuple):
            return f'<c r="{address}" t="{value[0]}">{value[1]}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return render_cell(
                ("inlineStr", f"<is><t>{escape(value)}</t></is>"), address
            )
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return render_cell(("s", f"<v>{len(shared_strings) - 1}</v>"), address)

    def render_row(values: Sequence, number: int) -> str:
        cells = (
            render_cell(value, f"{chr(65 + column)}{number}")
            for column, value in enumerate(values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{number}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for number, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheet_paths = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    tabs_xml = "".join(
        f'<sheet name="tab{n}" r:id="r{n}"/>' for n in range(len(sheets))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, sheet in zip(sheet_paths, sheets):
            rows_xml = "".join(
                render_row(values, number)
                for number, values in enumerate(sheet, start=1)
            )
            sheet_xml = (
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
            )
            archive.writestr(f"xl/{path}", sheet_xml)
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets>{tabs_xml}</sheets></workbook>'
        parts = [
            *(("worksheet", path) for path in sheet_paths),
            ("sharedStrings", "/xl/strings.xml"),
        ]
        archive.writestr(
            "_rels/.rels", render_relationships(("officeDocument", "xl/workbook.xml"))
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr("xl/_rels/workbook.xml.rels", render_relationships(*parts))
        archive.writestr(
            "xl/strings.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()
