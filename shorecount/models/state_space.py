"""Forecasts with prediction intervals from a structural time-series model: a damped local trend.

The square root of a block group's population is modelled in ten-year steps::

    value = level + noise
    level = previous level + damping * previous slope + level shock
    slope = damping * previous slope + slope shock

Eight observations can't identify these parameters, so they are pooled across block groups. The
Kalman filter is linear in the observations and depends only on which of them are missing. Spark
therefore sums cross-products per missingness pattern (at most 256), and the likelihood is computed
from those sums. Each block group's final state is then a weighted sum of its own observations.
"""

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS, Z_90
from shorecount.functions.templates import (
    array_from_template,
    expand_template,
    literal,
    sum_from_template,
)
from shorecount.operators.population.projection import controlled_trends
from shorecount.session import checkpoint
from shorecount.sources.literals import create_inline_table

_STEPS = len(CENSUS_YEARS)
_VALUES = np.array(expand_template("value_{year}", year=CENSUS_YEARS))

# Prior variance of the initial level, relative to the others. Large because that level is unknown.
_DIFFUSE_PRIOR_VARIANCE = 1e7


@dataclass(frozen=True)
class TrendModel:
    """The slope damping factor and the three variances, as scalars or arrays of candidates."""

    damping: float | np.ndarray
    level: float | np.ndarray
    slope: float | np.ndarray
    noise: float | np.ndarray


@dataclass(frozen=True)
class KalmanResult:
    """Kalman filter output for one missingness pattern, per candidate model."""

    # The final level and slope as weights on the observations, and their covariance.
    weights: np.ndarray
    covariance: np.ndarray
    # The squared standardised forecast errors as a quadratic form, and their log variances.
    errors: np.ndarray
    log_variance: np.ndarray


def kalman_filter(model: TrendModel, pattern: int) -> KalmanResult:
    """Run the Kalman filter. Step ``t`` is observed if bit ``t`` of ``pattern`` is set."""
    damping = np.atleast_1d(model.damping)
    transition, process_cov, covariance = np.zeros((3, len(damping), 2, 2))
    transition[:, 0, 0], transition[:, 0, 1], transition[:, 1, 1] = 1, damping, damping
    process_cov[:, 0, 0], process_cov[:, 1, 1] = model.level, model.slope
    covariance[:, 0, 0] = _DIFFUSE_PRIOR_VARIANCE * (
        model.level + model.slope + model.noise
    )
    covariance[:, 1, 1] = model.slope / (1 - damping**2)
    weights = np.zeros((len(damping), 2, _STEPS))
    errors = np.zeros((len(damping), _STEPS, _STEPS))
    log_variance = np.zeros(len(damping))
    for t in range(_STEPS):
        weights = transition @ weights
        covariance = transition @ covariance @ transition.mT + process_cov
        if not pattern >> t & 1:
            continue
        innovation = np.eye(_STEPS)[t] - weights[:, :1]
        variance = (covariance[:, 0, 0] + model.noise)[:, None, None]
        # The first observation only initialises the level, so exclude it from the likelihood.
        if pattern % (1 << t):
            errors += innovation.mT @ innovation / variance
            log_variance += np.log(variance.ravel())
        gain = covariance[:, :, :1] / variance
        weights = weights + gain @ innovation
        covariance = covariance - gain @ covariance[:, :1]
    return KalmanResult(weights, covariance, errors, log_variance)


def fit_trend_model(series: DataFrame) -> tuple[TrendModel, list[int]]:
    """Return the maximum-likelihood model from a grid search and the missingness patterns found."""
    row_idx, col_idx = np.triu_indices(_STEPS)
    cross_products = array_from_template(
        "sum({a} * {b})", a=_VALUES[row_idx], b=_VALUES[col_idx]
    )
    pattern_stats = (
        series.groupBy("pattern").agg(F.count("*"), cross_products).collect()
    )

    ratios = [0, *np.logspace(-2, 2, 13)]
    damping, level, noise = map(
        np.ravel, np.meshgrid(np.arange(0.3, 1, 0.05), ratios, ratios)
    )
    candidates = TrendModel(damping, level, 1.0, noise)
    sse = np.zeros(len(damping))
    log_variance = np.zeros(len(damping))
    num_forecasts = 0
    for pattern, count, product_sums in sorted(pattern_stats):
        result = kalman_filter(candidates, pattern)
        sse += result.errors[:, row_idx, col_idx] @ (
            np.where(row_idx == col_idx, 1, 2) * product_sums
        )
        log_variance += count * result.log_variance
        num_forecasts += count * max(pattern.bit_count() - 1, 0)
    # The optimal common scale of each candidate's variances has a closed form.
    scale = np.maximum(sse / max(num_forecasts, 1), 1e-12)
    best_idx = np.argmin(log_variance + num_forecasts * np.log(scale))
    variances = scale[best_idx] * np.array([level[best_idx], 1, noise[best_idx]])
    return TrendModel(damping[best_idx], *variances), [
        row.pattern for row in pattern_stats
    ]


def to_sqrt_series(estimates: DataFrame) -> DataFrame:
    """Return square-root populations (0 if missing) and a ``pattern`` bitmask of observed years."""
    pattern_sql = sum_from_template(
        "nvl2(population_{year}, 1 << {t}, 0)", year=CENSUS_YEARS, t=range(_STEPS)
    )
    sqrt_exprs = expand_template(
        "sqrt(greatest(population_{year}, 0)) AS value_{year}", year=CENSUS_YEARS
    )
    return estimates.selectExpr(
        "geoid", "fips", f"{pattern_sql} AS pattern", *sqrt_exprs
    )


def state_space_projection(estimates: DataFrame, controls: DataFrame) -> DataFrame:
    """Return ``geoid, fips, year, forecast, population, low, high`` for each projected year.

    ``forecast`` is the unscaled model median. ``population`` and the 90% prediction interval from
    ``low`` to ``high`` are scaled to the county control total. All four are null for a block group
    with no observations.
    """
    series = checkpoint(to_sqrt_series(estimates))
    model, patterns = fit_trend_model(series)
    states = checkpoint(_compute_final_states(series, model, patterns))
    mean, variance = _forecast_sql(model)
    margin = f"{Z_90} * sqrt({variance})"
    return controlled_trends(
        states, controls, expr(_population_from_sqrt_sql(mean))
    ).selectExpr(
        "geoid",
        "fips",
        "year",
        "trend AS forecast",
        "scale * trend AS population",
        "scale * " + _population_from_sqrt_sql(f"{mean} - {margin}") + " AS low",
        "scale * " + _population_from_sqrt_sql(f"{mean} + {margin}") + " AS high",
    )


def _forecast_sql(model: TrendModel) -> tuple[str, str]:
    """Return SQL for the forecast mean and variance in ``year``, given the final state."""
    damping, level, slope, noise = (literal(float(value)) for value in astuple(model))
    decades = f"((year - {BASE_YEAR}) / 10)"

    def geometric_sum(ratio: str) -> str:
        return f"(1 - pow({ratio}, {decades})) / (1 - {ratio})"

    # Cumulative effect of the current slope on the level, and the sum of the squared effects of
    # all future slope shocks.
    slope_coef = f"({damping} * {geometric_sum(damping)})"
    slope_shock_coef = (
        f"pow({damping} / (1 - {damping}), 2)"
        f" * ({decades} - 2 * {geometric_sum(damping)} + {geometric_sum(f'pow({damping}, 2)')})"
    )
    variance = (
        f"level_variance + 2 * {slope_coef} * covariance + {slope_coef} * {slope_coef} * slope_variance"
        f" + {level} * {decades} + {slope} * greatest({slope_shock_coef}, 0) + {noise}"
    )
    return f"level + slope * {slope_coef}", variance


def _population_from_sqrt_sql(sqrt_expr: str) -> str:
    return f"if({sqrt_expr} < 0, 0, pow({sqrt_expr}, 2))"


def _compute_final_states(
    series: DataFrame, model: TrendModel, patterns: list[int]
) -> DataFrame:
    """Compute each block group's base-year ``level`` and ``slope``, and their covariance."""
    filter_results = {
        pattern: kalman_filter(model, pattern) for pattern in patterns or [0]
    }
    pattern_lookup = create_inline_table(
        series.sparkSession,
        [
            (
                pattern,
                *result.weights.ravel(),
                *result.covariance[0][np.triu_indices(2)],
            )
            for pattern, result in filter_results.items()
        ],
        [
            "pattern",
            *(
                f"{state}_per_{value}"
                for state in ("level", "slope")
                for value in _VALUES
            ),
            *("level_variance", "covariance", "slope_variance"),
        ],
    )
    # Always safe to broadcast: eight observations give at most 256 missingness patterns.
    return series.join(broadcast(pattern_lookup), "pattern").selectExpr(
        "geoid",
        "fips",
        f"if(pattern = 0, NULL, {sum_from_template('{value} * level_per_{value}', value=_VALUES)}) AS level",
        f"{sum_from_template('{value} * slope_per_{value}', value=_VALUES)} AS slope",
        "level_variance",
        "covariance",
        "slope_variance",
    )
