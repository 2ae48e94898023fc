"""Shared fixtures for the Spark session and input table directories."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shorecount.session import CHECKPOINT_SETTING, build_session
from shorecount.sources import store
from shorecount.sources.keyed import BUCKETS_SETTING
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables

# The suite runs hundreds of short queries, so favor fast JVM warm-up over peak throughput.
_FAST_JVM_OPTIONS = [
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
]

# Table name -> (nullable columns, whether duplicate rows are allowed).
_CORRUPTION_SPECS = {
    "county_list": ([], False),
    "control_workbooks": ([], False),
    "responses": (["http_status", "body"], True),
    "county_history": (["h1940", "p1970", "h1990", "h2010", "p2010"], False),
    "census_long": (["name", "value"], True),
    "survey": (["estimate", "moe"], True),
    "future_controls": (["population"], False),
    "observed_counts": (["housing", "population"], False),
    "cells": (["geoid", "elevation_m", "population"], False),
    "flooded": ([], True),
    "tides": (["tide_ft"], False),
    "outlines": (["geoid", "level_ft"], False),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shorecount-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_FAST_JVM_OPTIONS),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            BUCKETS_SETTING: "3",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final physical plan."""

    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each version written during the test, keyed by table name."""
    plans = {}
    original_write_version = store.write_version

    def write_version_spy(spark, writer, path, kind):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        plans.setdefault(os.path.basename(path), []).append(plan)
        return original_write_version(spark, writer, path, kind)

    monkeypatch.setattr(store, "write_version", write_version_spy)
    return plans


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory):
    """Write the sample tables with rows dropped, duplicated and reordered, and extra nulls injected."""
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for name, (nullable_columns, allow_duplicates) in _CORRUPTION_SPECS.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if allow_duplicates:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        # One missing survey value nulls out a whole county, so use a lower corruption rate.
        rate = 0.001 if name == "survey" else 0.06
        for column in nullable_columns:
            with_nulls = pc.if_else(
                rng.random(len(table)) < rate, pa.scalar(None), table[column]
            )
            table = table.set_column(
                table.column_names.index(column), column, with_nulls
            )
        copy_counts = rng.choice(3, len(table), p=[rate, 0.9 - rate, 0.1]).clip(
            0, 1 + allow_duplicates
        )
        row_indices = rng.permutation(np.repeat(np.arange(len(table)), copy_counts))
        pq.write_table(table.take(row_indices), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write small synthetic edge-case tables with zeros, negatives, ties and unmatched keys."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=11)
    )
