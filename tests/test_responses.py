"""Tests for response validation and parsing. All bodies, valid or malformed, are synthetic."""

import json

from shorecount.domain import CENSUS_VARIABLES
from shorecount.sources import responses
from tests.builders import CENSUS_HEADER, SURVEY_HEADER, make_response
from tests.support import assert_same_rows, timestamp_at, table

ROW = ["10", "25", "0", "01", "001", "000100", "1"]
VALID_BODY = json.dumps([CENSUS_HEADER, ROW])


def classify_rows(spark, rows):
    return responses.classify_responses(table(spark, "responses", rows))


def census(spark, rows):
    records = responses.get_latest_records(classify_rows(spark, rows))
    response_ids = records.select("geoid", "decennial.response_id")
    counts = responses.to_block_groups(records).select(
        "geoid", *CENSUS_VARIABLES.values()
    )
    return counts.join(response_ids, "geoid")


def test_classifies_responses_and_quarantines_unusable_ones(spark):
    malformed = [
        *(None, "", "[]", "{}", "null", '"text"', "[null]", '["a"]', "<html></html>"),
        *(
            VALID_BODY[:-1],
            VALID_BODY + "]",
            VALID_BODY + VALID_BODY,
            VALID_BODY[:-1] + ",]",
            VALID_BODY.replace('"', "'"),
        ),
        *(
            VALID_BODY.replace('"10"', entry)
            for entry in ("[1]", "{}", "NaN", "01", "ten", "", r'"\x"')
        ),
        json.dumps([CENSUS_HEADER, ROW[1:]]),
        json.dumps([CENSUS_HEADER, None]),
    ]
    incomplete = [
        "[[]]",
        VALID_BODY.replace("tract", "Tract"),
        json.dumps([[*CENSUS_HEADER, "state"]]),
    ]
    usable = {
        f" \n{VALID_BODY}\n": 1,
        json.dumps([CENSUS_HEADER[::-1]]): 0,
        json.dumps([[None, 5, *CENSUS_HEADER], ['a "]}[{\\', True, *ROW]], indent=2): 1,
        json.dumps([CENSUS_HEADER] + [ROW] * 20_000): 20_000,
    }
    cases = [
        *(({"body": body}, "malformed", None) for body in malformed),
        *(({"body": body}, "incomplete", None) for body in incomplete),
        *(({"body": body}, "usable", count) for body, count in usable.items()),
        *(
            ({"body": VALID_BODY, "status": status}, "failed", None)
            for status in (None, 204, 503)
        ),
        *(
            ({"body": VALID_BODY, "product": name}, "incomplete", None)
            for name in ("survey", "other")
        ),
    ]
    rows = [make_response(i, **case) for i, (case, _, _) in enumerate(cases)]
    classified = classify_rows(spark, rows * 2)
    expected = [(i, verdict, count) for i, (_, verdict, count) in enumerate(cases)]
    assert_same_rows(
        responses.summarize_verdicts(classified).drop("product", "fips"), expected
    )
    quarantined = [
        (*row, case[1]) for row, case in zip(rows, cases) if case[1] != "usable"
    ]
    assert_same_rows(responses.get_unusable_responses(classified), quarantined)


def test_codes_are_zero_padded_and_sentinel_values_become_null(spark):
    body = [
        CENSUS_HEADER,
        [10, 2.5e1, "-666666666", 1, 1, 100, 1],
        [None, "many", "1e999", "01", "A001", "000100", "12"],
        ["1", "1", "1", "01", None, "000100", "1"],
    ]
    expected = [
        ("010010001001", 10, 25, None, 1),
        ("01A00100010012", None, None, None, 1),
    ]
    assert_same_rows(census(spark, [make_response(1, body)]), expected)


def test_deduplication_keeps_latest_usable_row_without_merging_fields(spark):
    def make_body(*rows):
        return [
            CENSUS_HEADER,
            *([housing, housing, 0, 1, 1, 1, group] for group, housing in rows),
        ]

    log = [
        make_response(9, make_body((1, 1), (2, 1), (3, 1), (3, 2)), minute=0),
        make_response(2, make_body((1, None), (2, 3)), minute=1),
        make_response(3, make_body((2, 4)), minute=1),
        make_response(4, make_body((1, 5), (2, 5), (3, 5)), minute=2, status=500),
    ]
    expected = [("1", None, 2), ("2", 4, 3), ("3", 2, 9)]
    actual = census(spark, log).selectExpr(
        "right(geoid, 1) AS unit", "housing", "response_id"
    )
    assert_same_rows(actual, expected)


def test_estimates_are_paired_with_moe_regardless_of_column_order(spark):
    body = [SURVEY_HEADER[::-1], [*range(20), "01", "001", "000100", "1"][::-1]]
    records = responses.get_latest_records(
        classify_rows(spark, [make_response(1, body, "survey")])
    )
    expected = [(f"B25034_{n + 1:03d}", 2 * n, 2 * n + 1) for n in range(10)]
    assert_same_rows(
        responses.to_survey_rows(records).select("variable", "estimate", "moe"),
        expected,
    )


def test_finds_pending_requests(spark):
    log = [
        make_response(1, VALID_BODY),
        make_response(2, None, minute=5, status=503),
        make_response(4, None, page=2, minute=1, status=None),
        make_response(3, None, page=2, minute=1, status=429),
        make_response(5, None, fips="72001", status=500),
        make_response(6, VALID_BODY, product="other"),
    ]
    counties = table(spark, "fips string", [("01001",), ("01001",)])
    expected = [
        ("decennial", "01001", 2, 2, timestamp_at(1), None),
        ("survey", "01001", 1, 0, None, None),
    ]
    assert_same_rows(
        responses.find_pending_requests(classify_rows(spark, log * 2), counties),
        expected,
    )
