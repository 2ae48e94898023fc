"""Iterative proportional fitting (IPF) of surveyed housing vintages to census housing counts.

Counties are fitted independently. Each iteration scales vintages to the county's vintage
distribution, then block groups to their census counts. The only state between iterations is one
multiplier per county and vintage, so a county of any size can be fitted with plain aggregations.
Nearly all counties are small enough to run every iteration in memory in a single task instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from shorecount.domain import COUNTED_VINTAGES
from shorecount.functions.templates import for_each, expand_template, sum_from_template
from shorecount.operators.tables.arrow import factorize, to_matrix
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.operators.tables.reshape import to_long, union_all
from shorecount.session import checkpoint

_ESTIMATES = expand_template("estimate_{v}", v=COUNTED_VINTAGES)
_FITTED_SCHEMA = "geoid string, fips string, " + ", ".join(
    f"{v} double" for v in COUNTED_VINTAGES
)

# Target number of block groups per batch when fitting small counties together.
_UNITS_PER_BATCH = 5_000

_per_vintage = partial(for_each, v=COUNTED_VINTAGES)


def fit_vintages(
    units: DataFrame, iterations: int = 20, units_per_task: int = 200_000
) -> DataFrame:
    """Fit housing by block group and vintage with IPF, returning ``geoid, fips, vintage, homes``.

    ``units`` comes from ``build_block_groups``. Only block groups with a positive census housing
    count and complete, non-negative survey estimates with a positive sum are included.
    """
    if iterations < 1:
        raise ValueError("fitting takes at least one sweep")
    valid_estimates_sql = " AND ".join(
        expand_template("{estimate} >= 0", estimate=_ESTIMATES)
    )
    units = checkpoint(
        units.filter(
            f"housing > 0 AND {valid_estimates_sql} AND {' + '.join(_ESTIMATES)} > 0"
        ).select("geoid", "fips", "housing", *_ESTIMATES)
    )
    county_sizes = units.groupBy("fips").agg(count("*").alias("units"))
    is_large = col("units") > units_per_task
    num_units, num_large_counties = county_sizes.agg(
        zeroifnull(F.sum("units")), count_if(is_large)
    ).first()
    num_batches = num_units // min(units_per_task, _UNITS_PER_BATCH) + 1

    if num_large_counties == 0:
        fitted = _fit_small_counties(units, iterations, num_batches)
    else:
        small_df, large_df = (
            join_parent(units, county_sizes.filter(is_large), ["fips"], join_type)
            for join_type in ("left_anti", "left_semi")
        )
        fitted = union_all(
            _fit_small_counties(small_df, iterations, num_batches),
            _fit_large_counties(large_df, iterations),
        )
    return to_long(
        fitted, ["geoid", "fips"], {"vintage": COUNTED_VINTAGES}, homes="{vintage}"
    )


def _fit_small_counties(
    units: DataFrame, iterations: int, num_batches: int
) -> DataFrame:
    """Hash small counties into batches and fit each batch in memory."""

    def fit_batch(batch: pa.Table) -> pa.Table:
        county_ids = factorize(batch["fips"])
        housing = to_matrix(batch, _ESTIMATES)
        census_counts = to_matrix(batch, ["housing"])

        def sum_by_county(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [np.bincount(county_ids, column) for column in values.T]
            )

        vintage_totals = sum_by_county(housing)
        targets = (
            vintage_totals
            / vintage_totals.sum(axis=1, keepdims=True)
            * sum_by_county(census_counts)
        )
        for _ in range(iterations):
            sums = sum_by_county(housing)
            housing *= np.divide(
                targets, sums, out=np.zeros_like(sums), where=sums > 0
            )[county_ids]
            housing *= census_counts / housing.sum(axis=1, keepdims=True)
        fitted_columns = dict(zip(COUNTED_VINTAGES, housing.T))
        return pa.table(
            {"geoid": batch["geoid"], "fips": batch["fips"], **fitted_columns}
        )

    batched = units.withColumn("batch", expr(f"pmod(xxhash64(fips), {num_batches})"))
    return batched.groupBy("batch").applyInArrow(fit_batch, _FITTED_SCHEMA)


def _fit_large_counties(units: DataFrame, iterations: int) -> DataFrame:
    """Fit large counties with one aggregation per iteration, updating only their multipliers."""
    units = checkpoint(units)

    def apply_multipliers(counties: DataFrame) -> DataFrame:
        scaled_sum = sum_from_template(
            "estimate_{v} * multiplier_{v}", v=COUNTED_VINTAGES
        )
        return (
            join_parent(units, broadcast_if_few(checkpoint(counties)), ["fips"])
            .withColumn("scale", expr(f"housing / {scaled_sum}"))
            .select("*", *_per_vintage("estimate_{v} * multiplier_{v} * scale AS {v}"))
        )

    # The first iteration scales all of a county's vintages uniformly, so the multipliers start equal.
    county_scale_sql = f"sum(housing) / sum({' + '.join(_ESTIMATES)})"
    counties = units.groupBy("fips").agg(
        *_per_vintage("sum(estimate_{v}) * " + county_scale_sql + " AS target_{v}"),
        *_per_vintage("1D AS multiplier_{v}"),
    )
    update_exprs = [
        *_per_vintage("max(target_{v}) AS target_{v}"),
        *_per_vintage(
            "nvl(try_divide(max(target_{v} * multiplier_{v}), sum({v})), 0) AS multiplier_{v}"
        ),
    ]
    for _ in range(iterations - 1):
        counties = apply_multipliers(counties).groupBy("fips").agg(*update_exprs)
    return apply_multipliers(counties).select("geoid", "fips", *COUNTED_VINTAGES)
