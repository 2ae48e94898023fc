"""Tests that the CLI dispatches to each job with the given options."""

import inspect
from contextlib import nullcontext
from unittest.mock import Mock

import pytest

from shorecount import cli
from shorecount.queries.population import household_size
from shorecount.sources.store import read_published
from tests.support import assert_same_rows


def run_cli(spark, *args):
    return cli.run(spark, cli.parse_args(list(map(str, args))))


@pytest.mark.parametrize("name", cli.JOBS)
def test_options_match_job_signature(name):
    job, options = cli.JOBS[name]
    parameters = {flag.lstrip("-").replace("-", "_") for flag in options}
    expected = {"pace"} if "every" in parameters else parameters
    assert set(inspect.signature(job).parameters) == {"inputs", "output"} | expected


def test_applies_scenario_and_input_overrides(spark, tiny_dir, tmp_path):
    (tmp_path / "tides.csv").write_text("fips,tide_ft\n")
    options = ["--input", f"tides={tmp_path}/tides.csv", "--scenarios", "2030=1,2040=2"]
    run_cli(
        spark, "exposure-report", "--data", tiny_dir, "--output", tmp_path, *options
    )
    non_null_df = read_published(spark, f"{tmp_path}/exposure_report").filter(
        "people IS NOT NULL"
    )
    expected = [(2030, 1, "Inundated"), (2040, 2, "Inundated")]
    assert_same_rows(
        non_null_df.select("year", "level_ft", "exposure").distinct(), expected
    )


def test_streaming_job_accepts_files_per_batch(spark, tiny_dir, tmp_path):
    options = ["--data", tiny_dir, "--output", tmp_path, "--files-per-batch", 1]
    assert not run_cli(spark, "stream-fetch-progress", *options).isEmpty()


def test_query_command_publishes_result(spark, tiny_dir, tmp_path):
    run_cli(spark, "query", "household_size", "--data", tiny_dir, "--output", tmp_path)
    published = read_published(spark, f"{tmp_path}/household_size")
    assert_same_rows(published, household_size(spark, tiny_dir))


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        ("refetch-plan --input answers=in", "answers is not one of"),
        ("refetch-plan --input responses", "expected responses=PATH"),
        ("exposure-report --scenarios 2100", "expected YEAR=FEET"),
        ("overlay-dry-land --tile-m 0", "expected a positive number"),
    ],
)
def test_rejects_invalid_options(capsys, words, complaint):
    with pytest.raises(SystemExit):
        cli.parse_args([*words.split(), "--output", "out"])
    assert complaint in capsys.readouterr().err


def test_missing_input_exits_with_error_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: nullcontext(spark))
    monkeypatch.setattr(cli, "logging", Mock())
    with pytest.raises(
        SystemExit, match="no location is given for the input table cells"
    ):
        cli.main(["model-comparison", "--output", str(tmp_path)])
    with pytest.raises(SystemExit, match="cells.parquet does not exist"):
        cli.main(
            ["model-comparison", "--output", str(tmp_path), "--data", str(tmp_path)]
        )
