"""Propagate survey margins of error through the backcast by Monte Carlo simulation.

Each draw replaces every estimate with a normal sample clipped at 0, then reallocates the county's
population in proportion to ``stock * pphu``. Block groups are simulated in batches of bounded
size. For counties that span multiple batches, a first pass sums the weights for each draw, and a
second pass regenerates the same draws to compute the bounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shorecount.domain import (
    BASE_YEAR,
    CENSUS_YEARS,
    COUNTED_VINTAGES,
    PAST_YEARS,
    Z_90,
)
from shorecount.functions.draws import keyed_normals
from shorecount.functions.templates import for_each, expand_template
from shorecount.operators.population.backcast import unpivot_years
from shorecount.operators.tables.arrow import factorize
from shorecount.operators.tables.joins import assign_batches, join_parent
from shorecount.session import checkpoint

_VINTAGES = COUNTED_VINTAGES[: len(PAST_YEARS)]
_PASSTHROUGH_COLUMNS = [
    "geoid",
    "fips",
    *expand_template("population_{year}", year=CENSUS_YEARS),
]
_BOUNDS = [f"{bound}_{year}" for year in PAST_YEARS for bound in ("low", "high")]


def backcast_intervals(
    estimates: DataFrame,
    num_draws: int = 200,
    seed: int = 0,
    units_per_batch: int = 1_000,
) -> DataFrame:
    """Return ``geoid, fips, year, population, low, high`` with 5th and 95th percentile bounds.

    ``estimates`` is a block group backcast with margins of error. Each estimate has its own random
    stream, keyed only by ``seed``, geoid and vintage, so reruns and retries are deterministic.
    """
    units = estimates.select(
        *_PASSTHROUGH_COLUMNS,
        "pphu",
        *expand_template("estimate_{vintage}", vintage=_VINTAGES),
        *expand_template("moe_{vintage}", vintage=_VINTAGES),
        *expand_template("p{year}", year=PAST_YEARS),
    )
    stream_key_template = (
        f"xxhash64({seed}L, geoid, '{{vintage}}') AS stream_{{vintage}}"
    )
    units = assign_batches(checkpoint(units), units_per_batch)
    units = units.select("*", *for_each(stream_key_template, vintage=_VINTAGES))

    schema = ", ".join(
        [
            units.select(_PASSTHROUGH_COLUMNS).schema.toDDL(),
            *expand_template("{end} double", end=_BOUNDS),
        ]
    )
    intervals = (
        units.groupBy("batch")
        .cogroup(
            _county_weights(units.where("parts > 1"), num_draws).groupBy("for_batch")
        )
        .applyInArrow(
            lambda batch, large_counties: _with_bounds(
                batch, large_counties, num_draws
            ),
            schema,
        )
    )
    base_year_bounds = for_each(
        f"population_{BASE_YEAR} AS {{end}}_{BASE_YEAR}", end=["low", "high"]
    )
    return unpivot_years(
        intervals.select("*", *base_year_bounds), "population", "low", "high"
    )


def _county_weights(units: DataFrame, num_draws: int) -> DataFrame:
    """Sum each county's ``weights`` by year and draw, replicated to every batch the county spans."""

    def compute_partial_sums(batch: pa.Table) -> pa.Table:
        batch, county_offsets = _sort_and_index_counties(batch)
        sums = np.hstack(
            [
                np.add.reduceat(weights, county_offsets)
                for weights in _sample_weights(batch, num_draws)
            ]
        )
        return (
            batch.select(["fips"])
            .take(county_offsets)
            .append_column("sums", [list(sums)])
        )

    weights = (
        units.groupBy("batch")
        .applyInArrow(compute_partial_sums, "fips string, sums array<double>")
        .selectExpr("fips", "posexplode(sums) AS (slot, weight)")
        .groupBy("fips", "slot")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("fips")
        .agg(expr("sort_array(collect_list(struct(slot, weight))).weight AS weights"))
    )
    county_batches = join_parent(
        units.select("fips", "batch").distinct(), weights, ["fips"]
    )
    return county_batches.selectExpr("fips AS county", "batch AS for_batch", "weights")


def _with_bounds(batch: pa.Table, large_counties: pa.Table, num_draws: int) -> pa.Table:
    batch, county_offsets = _sort_and_index_counties(batch)
    county_ids = factorize(batch["fips"])
    fips_codes = batch["fips"].take(county_offsets).to_pylist()
    large_county_totals = {
        fips_codes.index(row["county"]): np.reshape(
            row["weights"], (len(PAST_YEARS), -1)
        )
        for row in large_counties.to_pylist()
    }
    bounds = []
    for year_idx, (year, weights) in enumerate(
        zip(PAST_YEARS, _sample_weights(batch, num_draws))
    ):
        totals = np.add.reduceat(weights, county_offsets)
        for county_id, sums in large_county_totals.items():
            totals[county_id] = sums[year_idx]
        year_bounds = (
            _share_percentiles(weights, totals, county_ids)
            * batch[f"p{year}"].to_numpy()
        )
        point_estimate = batch[f"population_{year}"].to_numpy()
        bounds.extend(
            np.where(
                np.isnan(year_bounds + point_estimate),
                point_estimate,
                np.sort(year_bounds, axis=0),
            )
        )
    columns = batch.select(_PASSTHROUGH_COLUMNS).columns + [
        pa.array(bound, from_pandas=True) for bound in bounds
    ]
    return pa.table(columns, names=_PASSTHROUGH_COLUMNS + _BOUNDS)


def _sort_and_index_counties(batch: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the batch sorted by geoid and the index of each county's first row."""
    batch = batch.sort_by("geoid")
    return batch, np.unique(factorize(batch["fips"]), return_index=True)[1]


def _sample_weights(batch: pa.Table, num_draws: int) -> Iterator[np.ndarray]:
    """Yield ``stock * pphu`` by block group and draw for each past census, treating nulls as 0."""

    def get_column_vector(name: str) -> np.ndarray:
        return batch[name].fill_null(0).to_numpy()[:, None]

    stock = np.zeros((len(batch), num_draws))
    for vintage in _VINTAGES:
        samples = keyed_normals(batch[f"stream_{vintage}"].to_numpy(), num_draws)
        samples *= np.abs(get_column_vector(f"moe_{vintage}")) / Z_90
        samples += get_column_vector(f"estimate_{vintage}")
        stock += np.maximum(samples, 0, out=samples)
        yield np.multiply(stock, get_column_vector("pphu"), out=samples)


def _share_percentiles(
    weights: np.ndarray, totals: np.ndarray, county_ids: np.ndarray
) -> np.ndarray:
    """Return the 5th and 95th percentiles of each row's county share, skipping zero-total draws."""
    shares = np.where(totals == 0, np.nan, totals)[county_ids]
    np.divide(weights, shares, out=shares).sort(axis=1)
    last_valid_idx = np.maximum(np.count_nonzero(totals, axis=1) - 1, 0)[county_ids]
    ranks = np.rint(np.outer([0.05, 0.95], last_valid_idx)).astype(int)
    return shares[np.arange(len(shares)), ranks]
