"""Tests for reading county totals. All workbooks, including the corrupt ones, are synthetic."""

import io
import re
import zipfile

import pytest

from shorecount.domain import TOTAL_COLUMNS
from shorecount.sources.workbooks import (
    parse_workbooks,
    skipped_workbooks,
    get_latest_totals,
)
from tests.builders import make_workbook
from tests.support import assert_same_rows, timestamp_at, read_rows, table


def open_control_workbooks(spark, *files):
    return parse_workbooks(table(spark, "control_workbooks", files))


@pytest.mark.parametrize("shared", [True, False])
def test_stored_totals_round_trip_through_workbooks(spark, sample_dir, shared):
    counties = read_rows(sample_dir, "county_history")
    header = ("FIPS", *TOTAL_COLUMNS)
    draft_sheet = [["FIPS", "h1940"], ["99999", 1]]
    files = [
        (
            "plain.xlsx",
            timestamp_at(0),
            make_workbook([header, *counties[::2]], shared=shared),
        ),
        (
            "moved.xlsx",
            timestamp_at(0),
            make_workbook(
                [row[::-1] for row in [header, *counties[1::2]]], draft_sheet
            ),
        ),
    ]
    expected = [(fips, *(total or 0 for total in totals)) for fips, *totals in counties]
    assert_same_rows(
        get_latest_totals(open_control_workbooks(spark, *files)).drop("file_name"),
        expected,
    )


def test_parses_mixed_cell_types_and_malformed_values(spark):
    rich_text = ("inlineStr", "<is><r><t>05</t></r><r><t>005</t></r></is>")
    sheet = [
        ["note", "FIPS", "h1940", "P1940"],
        [None, 1001, 12.5, 9],
        [None, ("n", "<v>2.002E3</v>"), "n/a"],
        [None, " 3A03 ", ("e", "<v>#N/A</v>")],
        [None, 4000004, ("b", "<v>1</v>")],
        [None, rich_text, ("n", "<f>1+2</f><v>3</v>")],
        ["checked by hand", "  ", 7],
        [],
    ]
    totals_df = get_latest_totals(
        open_control_workbooks(
            spark, ("odd.xlsx", timestamp_at(0), make_workbook(sheet))
        )
    )
    expected_housing = {"01001": 12.5, "02002": 0, "03A03": 0, "4000004": 0, "05005": 3}
    assert_same_rows(
        totals_df.select("fips", "h1940", "p1940"),
        [(*row, 0) for row in expected_housing.items()],
    )


def test_deduplication_keeps_entire_last_row_of_latest_file(spark):
    header = ["FIPS", "h1940", "p1940"]
    files = [
        (
            "z.xlsx",
            timestamp_at(0),
            make_workbook([header, [1, 1, 1], [2, 1, 1], [3, 1, 1], [3, 2, None]]),
        ),
        ("B.xlsx", timestamp_at(1), make_workbook([header, [1, 3, None], [2, 3, 3]])),
        ("a.xlsx", timestamp_at(1), make_workbook([header, ["00002", 4, 4]])),
    ]
    totals_df = get_latest_totals(open_control_workbooks(spark, *files)).select(
        "fips", "h1940", "p1940", "file_name"
    )
    expected = [
        ("00001", 3, 0, "B.xlsx"),
        ("00002", 4, 4, "a.xlsx"),
        ("00003", 2, 0, "z.xlsx"),
    ]
    assert_same_rows(totals_df, expected)


def test_invalid_files_are_skipped_entirely_with_reason(spark):
    reason_by_content = {
        None: "empty_file",
        b"lock": "unreadable",
        make_workbook([["FIPS"], [1]])[:300]: "unreadable",
        make_workbook([["FIPS"], [1], [("s", "<v>99</v>")]]): "unreadable",
        make_workbook([["fips"], [1]], [["FIPS"], [1]]): "no_fips_column",
        make_workbook([]): "no_fips_column",
    }
    workbooks = open_control_workbooks(
        spark,
        *(
            (str(n), timestamp_at(0), content)
            for n, content in enumerate(reason_by_content)
        ),
    )
    reasons_df = skipped_workbooks(workbooks).selectExpr(
        "int(file_name)", "split(problem, ':')[0] AS why"
    )
    assert_same_rows(reasons_df, list(enumerate(reason_by_content.values())))
    assert_same_rows(get_latest_totals(workbooks), [])


def test_sample_workbooks_match_regex_reference_parser(spark, sample_dir):
    def parse_first_sheet(archive):
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
        rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
        sheet_path = re.search(
            f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        shared_strings = re.findall(
            "<t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
        )
        for row in re.findall("<row.*?</row>", parts[f"xl/{sheet_path}"]):
            cells = re.findall(
                r'<c r="([A-Z]+)([^>/]*)>(?:<is>)?<[vt][^>]*>([^<]*)', row
            )
            yield {
                col: shared_strings[int(text)] if 't="s"' in attrs else text
                for col, attrs, text in cells
            }

    files = read_rows(sample_dir, "control_workbooks")
    totals_by_fips = {}
    for name, _, content in sorted(files, key=lambda file: (file[1], file[0])):
        if zipfile.is_zipfile(io.BytesIO(content)):
            header, *rows = parse_first_sheet(zipfile.ZipFile(io.BytesIO(content)))
            for row in (
                {header.get(col): text for col, text in row.items()} for row in rows
            ):
                if fips := row.get("FIPS", "").strip():
                    totals = (
                        row.get(column, "0").replace("n/a", "0")
                        for column in TOTAL_COLUMNS
                    )
                    totals_by_fips[fips.zfill(5)] = (*map(float, totals), name)
    expected = [(fips, *row) for fips, row in totals_by_fips.items()]
    assert_same_rows(get_latest_totals(open_control_workbooks(spark, *files)), expected)
