"""Tests for the nearest-neighbour join against brute force, and its use in tide imputation."""

import math
import re

import numpy as np
import pytest

from shorecount.operators.spatial import nearest
from shorecount.plans import exposure
from shorecount.queries import flooding
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import read_published
from tests.builders import make_census_rows
from tests.support import assert_same_rows, timestamp_at, table, write_tables

POINTS_SCHEMA = "label string, grid_x int, grid_y int"


def brute_force_nearest(cells, sites):
    nearest_by_label = {}
    for label, x, y in cells:
        for site, site_x, site_y in sites:
            candidate = ((x - site_x) ** 2 + (y - site_y) ** 2, site)
            nearest_by_label[label] = min(
                candidate, nearest_by_label.get(label, candidate)
            )
    return [
        (label, site, math.sqrt(dist_sq))
        for label, (dist_sq, site) in nearest_by_label.items()
    ]


def assert_matches_brute_force(spark, cells, sites):
    actual_df = nearest.nearest_sites(
        table(spark, POINTS_SCHEMA, cells), table(spark, POINTS_SCHEMA, sites)
    )
    assert_same_rows(actual_df, brute_force_nearest(cells, sites))


@pytest.mark.parametrize("reach", [2, 30, 5000])
def test_random_cells_match_brute_force(spark, reach):
    rng = np.random.default_rng(reach)
    cells, sites = (
        [
            (str(rng.integers(90)), *rng.integers(-reach, reach, 2).tolist())
            for _ in range(n)
        ]
        for n in (200, 300)
    )
    assert_matches_brute_force(spark, cells, sites)


def test_distance_comparison_is_exact_at_int32_limits(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    sites = [("a", int_max, 1), ("b", int_max, 0), ("c", int_max, int_max)]
    assert_matches_brute_force(
        spark, [("west", int_min, 0), ("corner", int_min, int_min)], sites
    )


def test_candidate_pairs_are_pruned_to_facing_edges(spark, monkeypatch):
    def make_square_region(label, x_offset):
        return spark.range(40_000).selectExpr(
            f"'{label}' AS label",
            f"int(id % 200 + {x_offset}) AS grid_x",
            "int(id / 200) AS grid_y",
        )

    candidate_dfs = []
    original_descend = nearest._descend
    monkeypatch.setattr(
        nearest,
        "_descend",
        lambda *args: candidate_dfs.append(original_descend(*args))
        or candidate_dfs[-1],
    )
    assert_same_rows(
        nearest.nearest_sites(make_square_region("a", 0), make_square_region("b", 700)),
        [("a", "b", 501)],
    )
    assert max(df.count() for df in candidate_dfs) < 3000


def test_interior_sites_are_neither_broadcast_nor_sorted(
    spark, monkeypatch, final_plan
):
    sites_df = spark.range(250_000).selectExpr(
        "'b' AS label", "int(id % 500 + 10) AS grid_x", "int(id / 500) AS grid_y"
    )
    box_dfs, original_descend = [], nearest._descend
    monkeypatch.setattr(
        nearest,
        "_descend",
        lambda *args: box_dfs.append(args[1]) or original_descend(*args),
    )
    actual_df = nearest.nearest_sites(
        table(spark, POINTS_SCHEMA, [("a", 0, 7)]), sites_df
    )
    assert not re.search(
        "BroadcastHashJoin .* (Inner|LeftOuter)", final_plan(actual_df)
    )
    assert box_dfs[-1].count() < 100
    assert_same_rows(actual_df, [("a", "b", 10)])


def write_coast_tables(tmp_path, tides):
    xs_by_geoid = {
        "010010000011": [0, 1],
        "010020000011": [5],
        "010030000011": [9],
        "010040000011": [6],
    }
    rows = [(geoid, x) for geoid, xs in xs_by_geoid.items() for x in xs]
    return write_tables(
        tmp_path,
        cells=[(x, geoid, x, 0, 1, 0, 0) for geoid, x in rows]
        + [(4, None, 4, 0, 1, 0, 0)],
        flooded=[(5, 3, timestamp_at(0)), (6, 5, timestamp_at(0))],
        census_long=[
            row for geoid in xs_by_geoid for row in make_census_rows(geoid, 1, 10)
        ],
        tides=tides,
    )


def test_tide_imputation_breaks_ties_by_lowest_fips_and_is_not_transitive(
    spark, tmp_path
):
    data_dir = write_coast_tables(
        tmp_path, [("01001", 0), ("01002", None), ("01003", 2), ("01000", 1)]
    )
    expected = [
        ("010010000011", "01001", 0, False, "01001", 0, 0),
        ("010020000011", "01002", 0, True, "01001", 400, 10),
        ("010030000011", "01003", 2, False, "01003", 0, 0),
        ("010040000011", "01004", 2, True, "01003", 300, 10),
    ]
    assert_same_rows(flooding.nearest_tides(spark, data_dir), expected)

    output = f"{tmp_path}/output"
    report_df = exposure.exposure_report(
        Inputs(spark, data_dir), output, {2100: 3}, borrow_tides=True
    )
    direct_df = report_df.filter("exposure = 'Direct'").select("fips", "people")
    assert_same_rows(direct_df, [(row[1], row[-1]) for row in expected])
    assert read_published(spark, f"{output}/reports/borrowed_tides").count() == 2


def test_tide_is_not_imputed_from_county_without_cells(spark, tmp_path):
    actual_df = flooding.nearest_tides(
        spark, write_coast_tables(tmp_path, [("01000", 1)])
    )
    assert_same_rows(
        actual_df.drop("geoid", "fips"), [(None, False, None, None, None)] * 4
    )
