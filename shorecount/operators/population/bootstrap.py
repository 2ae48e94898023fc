"""Confidence intervals for holdout errors, using a Poisson bootstrap clustered by tract.

Errors are correlated within a tract, so resampling individual block groups would give intervals
that are too narrow. Instead of sampling with replacement, each tract gets a deterministic Poisson
weight per resample, keyed by its tract code. All resamples are computed in one pass over the
tracts, and are unaffected by task count, partitioning or retries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from shorecount.functions.codes import parent_key
from shorecount.functions.draws import keyed_poissons
from shorecount.functions.numeric import snap_to_zero
from shorecount.functions.templates import for_each, expand_template, literal
from shorecount.operators.tables.arrow import factorize, to_matrix
from shorecount.operators.tables.reshape import to_long
from shorecount.session import checkpoint

_SCOPE = ["state_code", "year"]
_SUMS = {
    "tracts": "1",
    "pairs": "count(*)",
    "errors": "sum(error)",
    "squares": "sum(error * error)",
    "rated": "count(percentage)",
    "percentages": "nvl(sum(percentage), 0)",
}
_METRICS = {
    "mean_error": "try_divide(errors, pairs)",
    "rmse": "sqrt(try_divide(squares, pairs))",
    "mape": "try_divide(percentages, rated)",
}
_DRAWS_PER_BATCH = 2**21


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings, including the confidence level and minimum tracts for a reliable interval."""

    coverage: float = 0.9
    resamples: int = 1000
    fewest_tracts: int = 20
    seed: int = 0


def error_intervals(
    pairs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Compute each error ``metric`` and its interval by year, per state and overall (``all``).

    ``pairs`` has columns ``geoid, year, estimated, observed``, as in ``error_summary``. ``low`` and
    ``high`` are null when ``value`` is null or there are too few ``tracts``.
    """
    tract_stats = (
        pairs.selectExpr("geoid", "year", "estimated - observed AS error", "observed")
        .filter("error IS NOT NULL")
        .withColumn("percentage", expr("100 * abs(try_divide(error, observed))"))
        .groupBy(parent_key("geoid", "tract").alias("tract"), "year")
        .agg(*for_each("double({sum}) AS {name}", sum=_SUMS.values(), name=_SUMS))
        .withColumn("state_code", parent_key("tract", "state"))
        .withColumn("lot", xxhash64("tract", lit(config.seed)))
    )
    sums_schema = ", ".join(expand_template("{name} double", name=_SUMS))
    resample_sums = (
        checkpoint(tract_stats)
        .orderBy(*_SCOPE, "lot")
        .mapInArrow(
            lambda batches: _resample(batches, config.resamples),
            f"state_code string, year int, drawn bigint, {sums_schema}",
        )
        .withColumn("state_code", explode(array("state_code", lit("all"))))
        .groupBy(*_SCOPE, "drawn")
        .agg(*for_each("sum({name}) AS {name}", name=_SUMS))
    )
    labels = {"metric": list(_METRICS), "formula": list(_METRICS.values())}
    metrics = to_long(
        resample_sums, [*_SCOPE, "drawn", "pairs", "tracts"], labels, value="{formula}"
    )

    observed_template = "max({name}) FILTER (WHERE drawn = 0)"
    tail_prob = literal((1 - config.coverage) / 2)
    bounds_sql = f"percentile(value, array({tail_prob}, 1 - {tail_prob})) FILTER (WHERE drawn > 0)"
    interval = when(col("tracts") >= config.fewest_tracts, col("ends"))
    return (
        metrics.groupBy(*_SCOPE, "metric")
        .agg(
            *for_each(
                f"bigint({observed_template}) AS {{name}}", name=["pairs", "tracts"]
            ),
            snap_to_zero(expr(observed_template.format(name="value"))).alias("value"),
            expr(bounds_sql).alias("ends"),
        )
        .withColumns(
            {"low": snap_to_zero(interval[0]), "high": snap_to_zero(interval[1])}
        )
        .drop("ends")
    )


def _resample(
    batches: Iterable[pa.RecordBatch], num_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums by state, year and resample index ``drawn``; 0 is the original sample."""
    chunk_size = max(_DRAWS_PER_BATCH // num_resamples, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            tracts = pa.Table.from_batches([batch.slice(start, chunk_size)])
            weights = keyed_poissons(
                tracts["lot"].to_numpy(), num_resamples + 1
            ).astype(float)
            weights[:, 0] = 1
            values = to_matrix(tracts, list(_SUMS))
            group_ids = factorize(tracts["state_code"]) * len(tracts) + factorize(
                tracts["year"]
            )
            for first_idx in np.unique(group_ids, return_index=True)[1]:
                group_mask = group_ids == group_ids[first_idx]
                sums = np.einsum("ts,tr->sr", values[group_mask], weights[group_mask])
                key_columns = [
                    pa.repeat(tracts[name][first_idx], num_resamples + 1)
                    for name in _SCOPE
                ]
                columns = [*key_columns, np.arange(num_resamples + 1), *sums]
                yield pa.record_batch(columns, [*_SCOPE, "drawn", *_SUMS])
