"""Tests for parsing the county code file. All lines, including malformed ones, are synthetic."""

from shorecount.sources.county_list import (
    extract_county_codes,
    parse_county_lines,
    get_rejected_lines,
)
from tests.support import assert_same_rows, table


def parse(spark, lines):
    return parse_county_lines(table(spark, "county_list", enumerate(lines)))


def test_parses_fields_as_strings(spark):
    long_name = "x, " * 20_000
    lines = {
        "AA,01,001,Plain County,H1": ("01001", "AA", "01", "001", "Plain County", "H1"),
        ' AA\t, 1 ,7," A, ""B"" ",': ("01007", "AA", "1", "7", ' A, "B" ', None),
        ',"056",A0001,Río  Alto ,""': (
            "056A0001",
            None,
            "056",
            "A0001",
            "Río  Alto ",
            None,
        ),
        f'AA,02,003,"{long_name}",H1': ("02003", "AA", "02", "003", long_name, "H1"),
    }
    expected = [
        (line_number, *fields) for line_number, fields in enumerate(lines.values())
    ]
    assert_same_rows(extract_county_codes(parse(spark, lines)), expected)


def test_territories_and_lines_without_codes_are_dropped_but_not_reported(spark):
    parsed = parse(
        spark, ["ZZ,57,001,N,H1", "AA,x1,001,N,H1", "AA,,001,N,H1", "AA,01, ,N,H1"]
    )
    assert_same_rows(extract_county_codes(parsed), [])
    assert_same_rows(get_rejected_lines(parsed), [])


def test_malformed_lines_are_reported(spark):
    lines = {
        None: "blank",
        " \t": "blank",
        'AA,01,001,"Open,H1': "unclosed_quote",
        'AA,01,001,N,"H1': "unclosed_quote",
        "AA,01,001": "not_five_fields",
        "AA,01,001,N,H1,": "not_five_fields",
        'AA,01,001,"N,H1"': "not_five_fields",
    }
    parsed = parse(spark, lines)
    assert_same_rows(extract_county_codes(parsed), [])
    assert_same_rows(
        get_rejected_lines(parsed), [(n, *line) for n, line in enumerate(lines.items())]
    )
