"""Tests for reshaping, joins and distributed quantiles."""

import numpy as np
import pytest
from pyspark.sql.functions import array, count

from shorecount.operators.tables import joins, quantiles, reshape
from shorecount.operators.tables.summary import summarise_columns
from tests.support import assert_same_rows, table


def pivot_to_wide(spark, rows):
    long_df = table(spark, "geoid string, variable string, v double", rows)
    return reshape.to_wide(
        reshape.LongTable(long_df, "seen", {"A": "a", "B": "b"}, {"v": "{label}"})
    )


def test_pivot_deduplicates_and_keeps_units_with_only_unmapped_variables(spark):
    rows = [
        ("1", "A", 5),
        ("1", "B", None),
        ("2", "X", 1),
        ("2", "Y", 2),
        ("1", "X", 9),
    ]
    expected = [("1", "1", True, 5, None), ("2", "2", True, None, None)]
    assert_same_rows(pivot_to_wide(spark, rows * 2), expected)


@pytest.mark.parametrize(("variable", "other"), [("A", 2), ("B", None), ("X", 2)])
def test_pivot_raises_on_conflict_even_in_unused_column(spark, variable, other):
    wide_df = pivot_to_wide(spark, [("7", variable, 1), ("7", variable, other)])
    with pytest.raises(
        Exception, match="conflicting values for one variable of geoid 7"
    ):
        wide_df.select("geoid").collect()


def test_unpivot_preserves_nulls(spark):
    wide_df = table(spark, "k string, h1 double, h2 double", [("x", 1, None)])
    long_df = reshape.to_long(
        wide_df, ["k"], {"n": [1, 2], "name": ["one", "two"]}, h="h{n} * {n}"
    )
    assert_same_rows(long_df, [("x", 1, "one", 1), ("x", 2, "two", None)])


def test_column_range_requires_ordered_bounds(spark):
    df = table(spark, "a int, b int, c int", [])
    assert reshape.column_range(df, "b", "c") == ["b", "c"]
    with pytest.raises(ValueError, match="comes after"):
        reshape.column_range(df, "c", "a")


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = table(
        spark, "v int, k string, t int", [(1, "x", 1), (None, "x", 2), (3, "y", 0)]
    )
    assert_same_rows(
        reshape.latest_per_key(df, ["k"], ["t"]), [(None, "x", 2), (3, "y", 0)]
    )


def test_natural_join_is_null_safe_and_coalesces_keys(spark):
    left_df = table(spark, "k string, a int", [(None, 1), ("x", 2)])
    right_df = table(spark, "b int, k string", [(3, None), (4, "y")])
    expected = [(None, 1, 3), ("x", 2, None), ("y", None, 4)]
    assert_same_rows(joins.natural_join(left_df, right_df), expected)
    with pytest.raises(ValueError, match="no column in common"):
        joins.natural_join(left_df, right_df.drop("k"))


def test_only_large_counties_are_split(spark):
    units_df = spark.range(1050).selectExpr(
        "string(id) AS geoid", "if(id < 50, 'a', 'b') AS fips"
    )
    batch_sizes = (
        joins.assign_batches(units_df, 100).groupBy("fips", "batch").count().collect()
    )
    assert sorted(row.fips for row in batch_sizes) == ["a"] + ["b"] * 10
    assert max(row["count"] for row in batch_sizes) < 150


def test_quantiles_are_exact_when_group_spans_multiple_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(1)
    groups = {"large": rng.normal(size=3001).round(2), "pair": [1.0, 4.0], "one": [7.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    histogram_df = (
        table(spark, "k string, value double", rows)
        .groupBy("k", "value")
        .agg(count("value").alias("weight"))
    )
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    results = (
        quantiles.with_running_weight(histogram_df, ["k"])
        .groupBy("k")
        .agg(
            array(*map(quantiles.interpolated_quantile, probabilities)),
            array(*map(quantiles.weighted_quantile, probabilities)),
        )
        .collect()
    )
    assert len(results) == len(groups)
    for name, interpolated, weighted in results:
        assert interpolated == pytest.approx(np.quantile(groups[name], probabilities))
        assert weighted == list(
            np.quantile(groups[name], probabilities, method="inverted_cdf")
        )


def test_summary_includes_columns_without_values(spark):
    sparse_df = table(
        spark, "a double, b int", [(None, 1), (float("nan"), 2), (None, 2), (None, 7)]
    )
    summary_df = summarise_columns(
        {"t": sparse_df, "empty": table(spark, "c double", [])}
    )
    null_stats = [None] * 6
    expected = [("t.a", 0, 4, *null_stats), ("t.b", 4, 0, 1, 1.75, 2, 3, 3.25, 7)]
    assert_same_rows(summary_df, [*expected, ("empty.c", 0, 0, *null_stats)])
