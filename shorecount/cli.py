"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shorecount.domain import WATER_LEVELS_FT
from shorecount.errors import JobError, SetupError
from shorecount.plans import (
    boundaries,
    exposure,
    grid,
    ingest,
    national,
    population,
    release,
    retreat,
    revision,
    updates,
)
from shorecount.queries import audits, flooding, learning, steps
from shorecount.queries import ingest as ingest_queries
from shorecount.queries import population as population_queries
from shorecount.releases import SUBCOUNTY_GEOGRAPHIES
from shorecount.session import build_session
from shorecount.sources.inputs import SCHEMAS, Inputs
from shorecount.sources.store import publish
from shorecount.streaming.deliveries import stream_backcast, stream_survey
from shorecount.streaming.flooding import stream_flooded_population
from shorecount.streaming.progress import stream_fetch_progress
from shorecount.streaming.runner import Pace

QUERIES = {
    name: query
    for module in (
        ingest_queries,
        population_queries,
        audits,
        flooding,
        learning,
        steps,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def publish_query(inputs: Inputs, output: str, name: str) -> DataFrame:
    """Run one of the ready-made queries on the tables in --data and publish its result."""
    if inputs.folder is None or inputs.locations:
        raise SetupError("a query reads all of its tables from --data")
    return publish(QUERIES[name](inputs.spark, inputs.folder), f"{output}/{name}")


def _scenarios(text: str) -> dict[int, int]:
    if not re.fullmatch(r"\d+=\d+(,\d+=\d+)*", text):
        raise argparse.ArgumentTypeError(
            "expected YEAR=FEET pairs, as in 2010=0,2100=3"
        )
    return {
        int(year): int(feet)
        for year, feet in (pair.split("=") for pair in text.split(","))
    }


def _vintages(text: str) -> dict[str, int]:
    if not re.fullmatch(r"\w+=\d+(,\w+=\d+)*", text):
        raise argparse.ArgumentTypeError(
            "expected VARIABLE=YEAR pairs, as in B25034_002=2020"
        )
    return {
        code: int(year) for code, year in (pair.split("=") for pair in text.split(","))
    }


def _location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{name} is not one of {', '.join(SCHEMAS)}")
    if not path:
        raise argparse.ArgumentTypeError(f"expected {name}=PATH")
    return name, path


def _metres(text: str) -> float:
    if not re.fullmatch(r"\d*\.?\d+", text) or float(text) == 0:
        raise argparse.ArgumentTypeError("expected a positive number of metres")
    return float(text)


_STRICT_ARGS = {
    "--strict": {
        "action": "store_true",
        "help": "stop if a county lacks a usable response",
    }
}
_SCENARIO_ARGS = {
    "--scenarios": {"type": _scenarios, "help": "years and feet, as in 2010=0,2100=3"}
}
_COLUMN_ARGS = {
    "--decennial": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "census columns, as in P0010001",
    },
    "--survey": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "survey columns, as in B25034_002E",
    },
}
_RELEASE_ARGS = {
    "--geography": {
        "choices": SUBCOUNTY_GEOGRAPHIES,
        "help": "the areas that the responses are for",
    },
    "--vintages": {
        "type": _vintages,
        "help": "survey variables and the years they count from",
    },
    "--census-years": {
        "type": int,
        "nargs": "+",
        "metavar": "YEAR",
        "help": "years to publish",
    },
    "--base-year": {"type": int, "help": "the census that the responses hold"},
    "--census-variables": {
        "nargs": 3,
        "metavar": ("HOMES", "PEOPLE", "GROUP_QUARTERS"),
        "help": "the columns of that census",
    },
}
_BORROW_TIDES_ARGS = {
    "--borrow-tides": {"action": "store_true", "help": "use the nearest known tide"}
}
_BUCKETS = {
    "--buckets": {"type": int, "help": "how many tasks can work on the grid at once"}
}
_WATER_LEVEL_ARGS = {
    "--level-ft": {"type": int, "choices": WATER_LEVELS_FT, "help": "feet of rise"}
}
_ROOM_SHARE_ARGS = {
    "--room-share": {"type": float, "help": "newcomers per resident who stays dry"}
}
_COASTAL_ZONE_ARGS = {
    "--zone-m": {"type": float, "help": "top of the low coastal zone"}
}
_HEIGHT_ARGS = {
    "--rise-m": {"type": float, "help": "sea level rise"},
    "--flood-m": {
        "type": float,
        "help": "height of the 100-year flood above high water",
    },
    **_COASTAL_ZONE_ARGS,
}
_TILE_SIZE_ARGS = {
    "--tile-m": {"type": _metres, "help": "side of the tiles that tasks measure"}
}
_CELL_SIZE_ARGS = {"--cell-m": {"type": _metres, "help": "side of a grid square"}}
_STREAMING_ARGS = {
    "--every": {"help": "keep running at this interval, as in '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "most input files to take in at once"},
}
_QUERY_NAME_ARGS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    }
}

# Maps each subcommand to its job and job-specific options, which are passed as keyword arguments.
JOBS = {
    "national-backcast": (national.national_backcast, _STRICT_ARGS),
    "national-backcast-upper": (national.national_backcast_upper, _STRICT_ARGS),
    "release-backcast": (release.release_backcast, _RELEASE_ARGS | _STRICT_ARGS),
    "reconcile-survey": (population.reconcile_survey, {}),
    "move-counts": (boundaries.move_counts, _TILE_SIZE_ARGS),
    "population-series": (population.population_series, {}),
    "population-grid": (population.population_grid, {}),
    "upper-homes": (population.upper_homes, {}),
    "validate-responses": (ingest.validate_responses, {}),
    "refetch-plan": (ingest.refetch_plan, {}),
    "append-deliveries": (ingest.append_deliveries, _STRICT_ARGS),
    "extract-variables": (ingest.extract_variables, _COLUMN_ARGS | _STRICT_ARGS),
    "upsert-survey": (updates.upsert_survey, {}),
    "upsert-census": (updates.upsert_census, {}),
    "upsert-controls": (updates.upsert_controls, {}),
    "refresh-backcast": (updates.refresh_backcast, {}),
    "revise-backcast": (revision.revise_backcast, {}),
    "coast-exposure": (exposure.coast_exposure, _SCENARIO_ARGS),
    "exposure-report": (exposure.exposure_report, _SCENARIO_ARGS | _BORROW_TIDES_ARGS),
    "escape-detours": (exposure.escape_detours, _WATER_LEVEL_ARGS | _COASTAL_ZONE_ARGS),
    "retreat-projection": (
        retreat.retreat_projection,
        _SCENARIO_ARGS | _ROOM_SHARE_ARGS,
    ),
    "bucket-grid": (grid.bucket_grid, _BUCKETS),
    "bucket-layers": (grid.bucket_layers, {}),
    "fill-elevations": (grid.fill_elevations, {}),
    "model-comparison": (exposure.model_comparison, _HEIGHT_ARGS),
    "grid-dry-land": (exposure.grid_dry_land, {}),
    "overlay-dry-land": (exposure.overlay_dry_land, _TILE_SIZE_ARGS),
    "rasterize-outlines": (exposure.rasterize_outlines, _CELL_SIZE_ARGS),
    "stream-survey": (stream_survey, _STREAMING_ARGS),
    "stream-backcast": (stream_backcast, _STREAMING_ARGS),
    "stream-fetch-progress": (stream_fetch_progress, _STREAMING_ARGS),
    "stream-flooded-population": (stream_flooded_population, _STREAMING_ARGS),
    "query": (publish_query, _QUERY_NAME_ARGS),
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(prog="shorecount")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", help="folder that holds each input as <table>.parquet"
        )
        subparser.add_argument(
            "--input",
            type=_location,
            action="append",
            default=[],
            metavar="TABLE=PATH",
            help="another path or glob for one input; may be repeated",
        )
        subparser.add_argument("--output", required=True, help="folder to publish to")
        for flag, settings in options.items():
            subparser.add_argument(flag, default=argparse.SUPPRESS, **settings)
    return parser.parse_args(argv)


def run(spark: SparkSession, command: argparse.Namespace) -> DataFrame:
    """Run the parsed command in the given SparkSession."""
    options = dict(vars(command))
    job = options.pop("job")
    output = options.pop("output")
    inputs = Inputs(spark, options.pop("data"), dict(options.pop("input")))
    trigger_args = {
        name: options.pop(name)
        for name in ("every", "files_per_batch")
        if name in options
    }
    if trigger_args:
        options["pace"] = Pace(**trigger_args)
    return job(inputs, output, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own SparkSession."""
    command = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shorecount").setLevel(logging.INFO)
    with build_session(f"shorecount {command.job.__name__}") as spark:
        try:
            run(spark, command)
        except JobError as error:
            sys.exit(f"shorecount: {error}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            sys.exit(
                f"shorecount: {error.getMessageParameters()['path']} does not exist"
            )
