"""Tests for exposure against hand-computed values, and for elevation model edge cases."""

from collections import defaultdict

import numpy as np
import pytest

from shorecount.operators.flooding import elevation, exposure, timeline
from shorecount.plans.exposure import exposure_report, grid_dry_land, model_comparison
from shorecount.queries import flooding
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import read_published
from tests.builders import make_census_rows
from tests.support import assert_same_rows, timestamp_at, read_rows, table, write_tables

# Block group geoid -> (population, dry area at each water level from 0 to 5 ft).
UNITS = {
    "01001A": (160, [100, 75, 50, 25, 0, 0]),
    "01001B": (400, [200, 200, 200, 180, 150, 100]),
    "01001C": (250, [50] * 6),
    "01001sunk": (99, [0] * 6),
    "01001uncounted": (None, [10, 0, 0, 0, 0, 0]),
    "01002tideless": (10, [10, 5, 5, 5, 5, 5]),
}


@pytest.fixture(scope="module")
def coast(tmp_path_factory):
    cells, flooded = [], []
    for geoid, (_, dry_areas) in UNITS.items():
        for first_flood_level, area in enumerate(
            -np.diff([dry_areas[0] + 7, *dry_areas, 0])
        ):
            cells.append((len(cells), geoid, len(cells), 0, area, None, None))
            flooded += [
                (cells[-1][0], level, timestamp_at(0))
                for level in range(first_flood_level, 7)
            ]
    return write_tables(
        tmp_path_factory.mktemp("coast"),
        cells=cells,
        flooded=[
            *flooded,
            *flooded[::3],
            (-1, 2, timestamp_at(0)),
            (1, -32, timestamp_at(0)),
            (6, 32, timestamp_at(0)),
        ],
        census_long=[
            row
            for geoid, (population, _) in UNITS.items()
            for row in make_census_rows(geoid, 1, population)
        ],
        tides=[("01001", 2)],
    )


def make_cells(spark, elevations):
    rows = [
        (i, f"01001{i}", i, 0, 1, elevation_m, 1)
        for i, elevation_m in enumerate(elevations)
    ]
    return table(spark, "cells", rows)


def test_timeline_matches_hand_computed_values(spark, coast):
    expected = [
        ("01001", 2010, 0, 0, 80, 160),
        ("01001", 2058, 1, 40, 160, 560),
        ("01001", 2082, 2, 80, 260, 560),
        ("01001", 2100, 3, 160, 360, 560),
        ("01002", 2010, 0, 0, None, None),
        ("01002", 2058, 1, 5, None, None),
        ("01002", 2082, 2, 5, None, None),
        ("01002", 2100, 3, 5, None, None),
    ]
    assert_same_rows(flooding.exposure_timeline(spark, coast), expected)


def test_disjoint_tiers_do_not_double_count_population(spark, coast):
    tiers_df = flooding.exposure_tiers(spark, coast).filter(
        "fips = '01001' AND level_ft = 2"
    )
    totals_df = tiers_df.groupBy("exposure").sum("people")
    assert_same_rows(totals_df, [("Inundated", 80), ("Direct", 180), ("Indirect", 300)])


def test_report_accepts_scenarios_explains_nulls_and_overwrites_output(
    spark, coast, tmp_path
):
    inputs = Inputs(spark, coast)
    output = str(tmp_path)
    exposure_report(inputs, output)
    exposure_report(inputs, output, scenarios={2150: 4})
    published_df = read_published(spark, f"{output}/exposure_report").filter(
        "fips = '01001'"
    )
    expected = [
        (2150, 4, "Inundated", 3, 260, 0, 260),
        (2150, 4, "Direct", 2, None, 260, 260),
        (2150, 4, "Indirect", 1, None, 260, 260),
    ]
    assert_same_rows(published_df.drop("fips"), expected)
    reasons = ["no_flood_layer"] * 3 + ["no_dry_land", "no_population", "no_tide"]
    undefined_df = read_published(spark, f"{output}/reports/undefined_exposure")
    assert_same_rows(undefined_df.select("geoid", "reason"), list(zip(UNITS, reasons)))


def test_report_from_stored_dry_land_does_not_read_grid(spark, coast, tmp_path):
    inputs = Inputs(spark, coast)
    output = str(tmp_path)
    grid_dry_land(inputs, output)
    locations = {
        "dry_land": f"{output}/grid_dry_land",
        "cells": "absent",
        "flooded": "absent",
    }
    actual_df = exposure_report(Inputs(spark, coast, locations), output)
    assert_same_rows(actual_df, exposure_report(inputs, output))


def test_stack_height_equals_sum_of_overlapping_tiers(spark):
    # A coastal county's inundated, directly and indirectly exposed population by scenario year.
    county_rows = [
        (2010, 0, 20543, 43007),
        (2058, 12654, 27459, 54310),
        (2082, 20543, 35016, 62896),
        (2100, 27459, 43588, 68823),
    ]
    wide_df = table(
        spark, "year int, inundated double, direct double, indirect double", county_rows
    )
    stacked_df = exposure.stack_tiers(
        exposure.unpivot_tiers(wide_df, ["year"]), ["year"]
    )
    totals_df = stacked_df.filter("exposure = 'Indirect'").select("year", "stack_high")
    assert_same_rows(
        totals_df, [(2010, 63550), (2058, 94423), (2082, 118455), (2100, 139870)]
    )
    offsets_df = stacked_df.filter("year = 2058").select("exposure", "stack_low")
    assert_same_rows(
        offsets_df, [("Inundated", 0), ("Direct", 12654), ("Indirect", 40113)]
    )


def test_decade_weights_interpolate_between_adjacent_decades():
    assert timeline.decade_weights(2058) == {2050: 0.2, 2060: 0.8}
    assert timeline.decade_weights(2100) == {2100: 1}


def test_classify_elevation_at_tier_boundaries(spark):
    elevations = [-1, 0.5, 0.51, 1.24, 1.25, 10, 10.01, None, float("nan")]
    expected = (
        ["inundated"] * 2
        + ["direct"] * 2
        + ["indirect"] * 2
        + ["none"]
        + ["unknown"] * 2
    )
    actual = (
        elevation.classify_elevation(make_cells(spark, elevations))
        .orderBy("geoid")
        .collect()
    )
    assert [row.tier for row in actual] == expected


def test_flood_probability_curve_shifts_with_sea_level_rise(spark):
    percents_by_elevation = {
        -0.2: (100, 100),
        0.0: (100, 100),
        0.25: (25, 100),
        0.5: (6.25, 100),
        0.625: (3.125, 62.5),
        0.75: (0, 25),
        1.0: (0, 6.25),
        1.25: (0, 0),
        10.0: (0, 0),
        float("nan"): (None, None),
    }
    expected = [
        (cell_id, *percents)
        for cell_id, percents in enumerate(percents_by_elevation.values())
    ]
    assert_same_rows(
        elevation.flood_probability(make_cells(spark, percents_by_elevation)), expected
    )


def test_elevation_band_upper_bound_is_inclusive(spark):
    profile_df = elevation.elevation_profile(
        make_cells(spark, [0.07, 0.14, 0.141, 0.29]), 7, steps=4
    )
    expected = [(0, 0, 0), (7, 1, 1), (14, 1, 2), (21, 1, 3), (28, 0, 3)]
    assert_same_rows(
        profile_df.select("top_cm", "band_people", "cumulative_people"), expected
    )


def test_model_comparison_accepts_custom_thresholds(spark, tmp_path):
    cells = [
        (i, "01001A", i, 0, 1, elevation_m, 10**i)
        for i, elevation_m in enumerate([0.1, 0.2, 0.3, 6])
    ]
    inputs = Inputs(spark, write_tables(tmp_path, cells=cells))
    comparison_df = model_comparison(
        inputs, str(tmp_path), rise_m=0.1, flood_m=0.2, zone_m=5
    )
    assert_same_rows(comparison_df, [("01001", 1111, 0, 111, 1, 1, 1, 10, 100)])


def test_elevation_quantiles_are_population_weighted(spark, damaged_dir):
    cells_by_county = defaultdict(list)
    for _, geoid, _, _, _, elevation_m, population in read_rows(damaged_dir, "cells"):
        if (
            geoid
            and population
            and elevation_m is not None
            and not np.isnan(elevation_m)
        ):
            cells_by_county[geoid[:5]].append((elevation_m, population))
    rows = flooding.elevation_quantiles_approx(spark, damaged_dir).collect()
    assert sorted(row.fips for row in rows) == sorted(cells_by_county)
    for row in rows:
        elevations, population = np.transpose(cells_by_county[row.fips])
        assert row.people == pytest.approx(population.sum())
        for quantile, elevation_m in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert (
                population[elevations < elevation_m].sum()
                <= quantile * row.people + 1e-6
            )
            assert (
                population[elevations <= elevation_m].sum()
                >= quantile * row.people - 1e-6
            )
