"""Edge case tests for column expressions."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from shorecount.functions import aggregates, codes, numeric, templates, text
from tests.support import assert_same_rows, table

NAN = float("nan")


def evaluate(spark, data_type, values, expression):
    df = table(spark, f"v {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, data_type, expression, expected):
    assert evaluate(spark, data_type, expected, expression) == list(expected.values())


def test_zero_pad_does_not_truncate_long_codes(spark):
    expected = {"7": "007", "": "000", "A01": "A01", "12345": "12345", None: None}
    assert_maps(spark, "string", codes.zero_pad("v", 3), expected)


def test_concat_codes_pads_numbers_and_propagates_null(spark):
    assert_maps(
        spark, "int", codes.concat_codes(("v", 2), ("v", 3)), {7: "07007", None: None}
    )


def test_is_state_accepts_only_ascii_digits_up_to_max_state_code(spark):
    expected = {
        "01": True,
        "056": True,
        "57": False,
        "-1": False,
        "1.0": False,
        "9" * 30: False,
    }
    assert_maps(
        spark, "string", codes.is_state(col("v")), expected | {"1\n": False, "١": False}
    )


def test_unknown_variables_default_to_latest_vintage(spark):
    known = {"B25034_001": "totala", "B25034_003": "a2009", "B25034_010": "a1939"}
    defaulted = dict.fromkeys(["B25034_002", "b25034_010", "B25035_001", ""], "a2019")
    assert_maps(spark, "string", codes.vintage_label(col("v")), known | defaulted)


def test_collapse_spaces_replaces_only_repeated_ascii_whitespace(spark):
    unchanged = [" a\tb ", "Mississippi", "a \N{NO-BREAK SPACE}b", "\N{EM SPACE}" * 2]
    expected = {"a \t\n\v\f\rb": "a b", "  a  ": " a "} | {
        name: name for name in unchanged
    }
    assert_maps(spark, "string", text.collapse_spaces("v"), expected)


def test_parse_numbers_accepts_only_finite_decimals(spark):
    valid = {"12": 12, " -1.5e2 ": -150, ".5": 0.5, "+3.": 3}
    invalid = dict.fromkeys(
        ["", "n/a", "NaN", "inf", "1e999", "1d", "0x1p3", "1,000", None]
    )
    assert_maps(spark, "string", text.parse_numbers(array("v"))[0], valid | invalid)


def test_safe_ratio_is_null_where_undefined(spark):
    ratio = numeric.safe_ratio(lit(1.0), "v")
    assert evaluate(spark, "double", [4, 0, -0.0, NAN, None], ratio) == [
        0.25,
        *[None] * 4,
    ]


def test_interpolation_matches_numpy(spark):
    points = [(2, -1), (-1, 5), (0.5, 8)]
    xs = np.linspace(-2, 3, 21)
    actual = evaluate(
        spark, "double", [*xs, NAN, None], numeric.interpolate("v", points)
    )
    assert actual == pytest.approx([*np.interp(xs, *zip(*sorted(points))), None, None])


def test_slope_ignores_nulls(spark):
    rows = [(1, 2, 9), (None, 2, 6), (None, 5, None), (None, None, None)]
    slopes_df = table(spark, "a double, b double, c double", rows).select(
        numeric.least_squares_slope({1940: "a", 1950: "b", 1970: "c"})
    )
    expected = [np.polyfit([1940, 1950, 1970], rows[0], 1)[0], 0.2, 0, 0]
    assert [row[0] for row in slopes_df.collect()] == pytest.approx(expected)


def test_sum_strict_and_sum_skip_missing_differ_on_missing_values(spark):
    rows = [
        ("whole", 1),
        ("whole", 2),
        ("gap", 1),
        ("gap", None),
        ("nan", NAN),
        ("none", None),
    ]
    sums_df = (
        table(spark, "k string, v double", rows)
        .groupBy("k")
        .agg(
            aggregates.sum_strict("v").alias("strict"),
            aggregates.sum_skip_missing("v").alias("known"),
        )
    )
    assert_same_rows(
        sums_df,
        [("whole", 3, 3), ("gap", None, 1), ("nan", None, 0), ("none", None, 0)],
    )


@pytest.mark.parametrize("value", [3, -0.1, 1e-300, np.float64(2.5), "O'Neil \\ {x}"])
def test_literals_round_trip_through_sql(spark, value):
    assert spark.range(1).selectExpr(templates.literal(value)).first()[0] == value
