"""Tests that a bucketed grid gives the same results as an unbucketed one without being shuffled."""

import re

import pytest

from shorecount.errors import SetupError
from shorecount.operators.flooding import layers
from shorecount.plans import exposure, grid
from shorecount.queries import flooding_sql
from shorecount.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    stopping_at,
    table,
    write_tables,
)


def dry_land(inputs):
    return layers.dry_land_area(exposure.gridded_land(inputs))


@pytest.fixture
def bucketed(spark, tiny_dir, tmp_path):
    inputs = Inputs(spark, tiny_dir)
    output = f"{tmp_path}/the coast's grid"
    grid.bucket_grid(inputs, output, buckets=5)
    return grid.use_bucketed_grid(inputs, output), output


def test_bucketed_join_avoids_shuffle_when_broadcast_is_disabled(
    spark, tiny_dir, bucketed, settings, final_plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed_plan = final_plan(dry_land(Inputs(spark, tiny_dir)))
    bucketed_plan = final_plan(dry_land(bucketed[0]))
    exchange_pattern = re.compile(r"- Exchange hashpartitioning\((\w+)")
    assert exchange_pattern.findall(unbucketed_plan) == ["geoid", "cell_id", "cell_id"]
    assert exchange_pattern.findall(bucketed_plan) == ["geoid"]
    assert (
        bucketed_plan.count("Bucketed: true") == 2 and "SortMergeJoin" in bucketed_plan
    )
    # Only the masks need sorting, because the grid is stored sorted by the join key.
    assert bucketed_plan.count(" Sort [") == 1


def test_report_avoids_grid_sort_and_bucketed_grid_shuffle(
    spark, tiny_dir, bucketed, tmp_path, settings, final_plan, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_checkpoint = exposure.checkpoint

    def spy_checkpoint(df):
        plans.append(final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(exposure, "checkpoint", spy_checkpoint)
    for inputs in (Inputs(spark, tiny_dir), bucketed[0]):
        exposure.exposure_report(inputs, str(tmp_path))
    unbucketed_plan, bucketed_plan = plans
    assert re.search(r"ShuffledHashJoin \[cell_id.* BuildRight", unbucketed_plan)
    assert "Sort [cell_id" not in unbucketed_plan
    assert (
        "SortMergeJoin [cell_id" in bucketed_plan
        and "hashpartitioning(cell_id" not in bucketed_plan
    )


def test_hash_join_matches_sort_merge_join_on_null_and_duplicate_ids(spark):
    # Synthetic data: duplicate and null ids, a cell with no block group, unknown cells and levels.
    cell_keys = [(1, "a"), (1, "a"), (-2, "a"), (None, "b"), (2**62, "b"), (3, None)]
    cells = table(spark, "cells", [(*key, 0, 0, 2, None, None) for key in cell_keys])
    flood_rows = [
        (1, 0),
        (1, 0),
        (-2, 3),
        (None, 1),
        (2**62, 5),
        (2**62, 9),
        (3, 2),
        (7, None),
    ]
    for rows in (flood_rows, []):
        flooded = table(spark, "flooded", [(*row, None) for row in rows])
        actual = layers.dry_land_area(layers.dry_land(cells, flooded, hashed=True))
        assert_same_rows(actual, layers.dry_land_area(layers.dry_land(cells, flooded)))


def test_new_session_reads_bucketed_grid_without_catalog_tables(
    spark, tiny_dir, bucketed, tmp_path
):
    assert not spark.catalog.listTables()
    inputs = Inputs(spark.newSession(), tiny_dir, bucketed[0].locations)
    report = exposure.exposure_report(inputs, str(tmp_path))
    assert_same_rows(report, run_sql(tiny_dir, flooding_sql.EXPOSURE_REPORT))


def test_layer_update_is_atomic_and_does_not_rewrite_grid(
    spark, tiny_dir, bucketed, tmp_path
):
    inputs, output = bucketed
    cells = read_rows(tiny_dir, "cells")
    flooded = read_rows(tiny_dir, "flooded")[::3]
    revised = Inputs(
        spark, write_tables(tmp_path / "revised", cells=cells, flooded=flooded)
    )
    grid_files = sorted(inputs.read("cells").inputFiles())
    with stopping_at("flooded"):
        grid.bucket_layers(revised, output)
    assert_same_rows(dry_land(inputs), run_sql(tiny_dir, flooding_sql.DRY_LAND_AREA))
    grid.bucket_layers(revised, output)
    assert_same_rows(
        dry_land(inputs), run_sql(revised.folder, flooding_sql.DRY_LAND_AREA)
    )
    assert (
        sorted(inputs.read("cells").inputFiles()) == grid_files and len(grid_files) == 5
    )


def test_missing_grid_raises_and_empty_grid_is_allowed(spark, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, cells=[], flooded=[]))
    output = f"{tmp_path}/out"
    with pytest.raises(SetupError, match="no bucketed grid"):
        grid.bucket_layers(inputs, output)
    grid.bucket_grid(inputs, output)
    assert dry_land(grid.use_bucketed_grid(inputs, output)).isEmpty()


@pytest.mark.parametrize("larger", ["cells", "flooded"])
def test_bucket_count_scales_with_larger_table(spark, monkeypatch, larger):
    num_rows = 5_000_000 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        Inputs, "read", lambda _, name: spark.range(num_rows if name == larger else 9)
    )
    monkeypatch.setattr(grid, "publish_bucketed", lambda df, path, buckets: buckets)
    monkeypatch.setattr(grid, "bucket_layers", lambda inputs, output: None)
    assert num_rows / grid.bucket_grid(Inputs(spark), "nowhere").count <= 2_000_000
