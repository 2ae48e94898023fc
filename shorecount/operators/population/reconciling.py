"""Reconcile survey housing estimates with their totals by non-negative weighted least squares.

Estimates are weighted by inverse squared margin of error, so the least certain ones are adjusted
most. A block group's total is treated as another estimate; the county total is a hard constraint.

At the optimum, each of a block group's counted vintages is ``max(0, estimate + variance * pull)``
for a common adjustment factor ``pull``. All block groups in a county share a Lagrange multiplier,
``price``: the adjustment factor plus the weighted residual of the block group's total. A block
group's counted homes are thus a non-decreasing, piecewise linear function of the multiplier, with
at most nine breakpoints, one where each vintage reaches 0. The county sum has all of those
breakpoints. A distributed sort over them gives the exact multiplier, without iterating or
processing a whole county in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, lit

from shorecount.domain import (
    BASE_YEAR,
    COUNTED_VINTAGES,
    NEWEST_VINTAGE,
    SURVEY_VARIABLES,
    TOTAL_VARIABLE,
    VINTAGES,
)
from shorecount.functions.templates import expand_template, sum_from_template
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.quantiles import with_running_weight
from shorecount.operators.tables.reshape import to_long
from shorecount.session import checkpoint

_TOTAL = SURVEY_VARIABLES[TOTAL_VARIABLE]
_USABLE = "(estimate_{vintage} IS NOT NULL AND moe_{vintage} > 0)"
_HOMES = "greatest(estimate_{vintage} + variance_{vintage} * pull, 0)"
_COUNTED = sum_from_template(_HOMES, vintage=COUNTED_VINTAGES)


def reconcile_survey(homes: DataFrame, totals: DataFrame) -> DataFrame:
    """Reconcile ``survey_units`` with margins, returning ``geoid, fips, variable, estimate, homes``.

    A block group is eligible if every vintage has an estimate and a positive margin of error. Its
    total is used only if it meets the same condition. Where a county has a positive housing count
    in the base year, its vintages up to that year are constrained to sum to that count.
    """
    units = checkpoint(_with_breakpoints(_prepare_eligible_units(homes)))
    controls = totals.selectExpr("fips", f"h{BASE_YEAR} AS control").filter(
        "control > 0"
    )
    with_multipliers = join_parent(
        units, _solve_county_multipliers(units, controls), ["fips"]
    ).fillna(0.0, ["price"])

    # The adjustment factor is concave in the multiplier, so it is the minimum of its linear pieces.
    segment_sql = f"pull + (price - {_price()}) / (1 + {_residual_slope_sql('<=')} * {_homes_slope_sql('<=')})"
    adjustment_sql = f"least(price - {_weighted_residual_sql('0')}, array_min(transform(bends, pull -> {segment_sql})))"
    newest_homes_sql = f"estimate_{NEWEST_VINTAGE} - variance_{NEWEST_VINTAGE} * {_weighted_residual_sql(_COUNTED)}"
    solved = with_multipliers.withColumn("pull", expr(adjustment_sql)).selectExpr(
        "*",
        *expand_template(_HOMES + " AS homes_{vintage}", vintage=COUNTED_VINTAGES),
        f"greatest({newest_homes_sql}, 0) AS homes_{NEWEST_VINTAGE}",
    )
    variables = {
        code: label for code, label in SURVEY_VARIABLES.items() if label in VINTAGES
    }
    return to_long(
        solved,
        ["geoid", "fips"],
        {"variable": list(variables), "vintage": list(variables.values())},
        estimate="estimate_{vintage}",
        homes="homes_{vintage}",
    ).drop("vintage")


def with_reconciled_estimates(survey: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Replace the survey's vintage estimates and totals with reconciled values where available."""
    totals = reconciled.groupBy("geoid", lit(TOTAL_VARIABLE)).agg(F.sum("homes"))
    homes = reconciled.select("geoid", "variable", "homes").union(totals)
    merged = survey.join(homes, ["geoid", "variable"], "left")
    return merged.withColumn("estimate", coalesce("homes", "estimate")).drop("homes")


def _prepare_eligible_units(homes: DataFrame) -> DataFrame:
    """Select the estimates, variances and total's residual weights for eligible block groups.

    The ``soft`` weight applies while the newest vintage is positive and can absorb part of the
    residual. The ``hard`` weight applies once that vintage reaches 0.
    """
    has_total = _USABLE.format(vintage=_TOTAL)
    return (
        homes.filter(" AND ".join(expand_template(_USABLE, vintage=VINTAGES)))
        .selectExpr(
            "geoid",
            "fips",
            *expand_template("estimate_{vintage}", vintage=VINTAGES),
            *expand_template(
                "pow(moe_{vintage}, 2) AS variance_{vintage}", vintage=VINTAGES
            ),
            f"if({has_total}, estimate_{_TOTAL}, 0) AS total",
            f"if({has_total}, pow(moe_{_TOTAL}, -2), 0) AS hard",
        )
        .withColumn("soft", expr(f"hard / (1 + hard * variance_{NEWEST_VINTAGE})"))
    )


def _with_breakpoints(units: DataFrame) -> DataFrame:
    """Add the ``pull`` at which each vintage reaches 0, and the distinct breakpoints as ``bends``."""
    breakpoint_template = (
        "(0 - estimate_{vintage}) / variance_{vintage} AS zero_{vintage}"
    )
    breakpoints_sql = f"array({', '.join(expand_template('zero_{vintage}', vintage=COUNTED_VINTAGES))})"
    homes_threshold_sql = f"total + try_divide(estimate_{NEWEST_VINTAGE}, hard * variance_{NEWEST_VINTAGE})"
    segment_sql = (
        f"pull + ({homes_threshold_sql} - {_COUNTED}) / {_homes_slope_sql('<=')}"
    )
    return (
        units.selectExpr(
            "*", *expand_template(breakpoint_template, vintage=COUNTED_VINTAGES)
        )
        .selectExpr(
            "*",
            f"array_min(transform({breakpoints_sql}, pull -> {segment_sql})) AS zero_newest",
        )
        .selectExpr(
            "*",
            f"array_compact(array_union({breakpoints_sql}, array(zero_newest))) AS bends",
        )
    )


def _solve_county_multipliers(units: DataFrame, controls: DataFrame) -> DataFrame:
    """Find the multiplier (``price``) at which each county's counted homes match its control total."""
    right_slope, left_slope = (
        f"{_homes_slope_sql(op)} / (1 + {_residual_slope_sql(op)} * {_homes_slope_sql(op)})"
        for op in ("<=", "<")
    )
    breakpoints = (
        join_parent(units, controls, ["fips"], "inner")
        .withColumn("pull", explode("bends"))
        .groupBy("fips", "control", expr(f"{_price()} AS value"))
        .agg(expr(f"sum({right_slope} - {left_slope}) AS slope"))
        .withColumn("moment", expr("slope * value"))
    )
    is_candidate = (
        "running_slope = slope OR running_slope * value - running_moment <= control"
    )
    return (
        with_running_weight(breakpoints, ["fips"], ["slope", "moment"])
        .filter(f"running_slope > 0 AND ({is_candidate})")
        .groupBy("fips")
        .agg(expr("max_by((control + running_moment) / running_slope, value) AS price"))
    )


def _weighted_residual_sql(counted_homes_sql: str) -> str:
    """Build SQL for the weighted residual of a block group's homes against its survey total."""
    residual_sql = f"({counted_homes_sql} - total)"
    return f"greatest(hard * {residual_sql}, soft * ({residual_sql} + estimate_{NEWEST_VINTAGE}))"


def _price() -> str:
    return f"(pull + {_weighted_residual_sql(_COUNTED)})"


def _homes_slope_sql(op: str) -> str:
    """Build SQL for the right (``<=``) or left (``<``) derivative of counted homes in ``pull``."""
    term = f"if(zero_{{vintage}} {op} pull, variance_{{vintage}}, 0)"
    return sum_from_template(term, vintage=COUNTED_VINTAGES)


def _residual_slope_sql(op: str) -> str:
    """Build SQL for the weighted residual's right (``<=``) or left (``<``) slope per counted home."""
    return f"if(zero_newest {op} pull, hard, soft)"
