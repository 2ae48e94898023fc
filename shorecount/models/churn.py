"""Adjust the housing backcast for homes that the current survey no longer captures.

The survey only covers surviving homes, with ages reported by their occupants. Historical
block-group counts are used to estimate the resulting error as three non-negative rates::

    torn_down = rate * surviving homes * decades since    demolished and not replaced
    rebuilt   = rate * homes built later                  replaced an older home
    misdated  = rate * (homes of the next decade - homes of the previous decade)
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS, COUNTED_VINTAGES
from shorecount.functions.templates import expand_template
from shorecount.models.regression import cross_fit, non_negative, with_fold
from shorecount.operators.tables.joins import attach_group_totals
from shorecount.operators.tables.reshape import to_long
from shorecount.session import checkpoint

# The exposure term that each churn rate is multiplied by.
_AT_RISK = {
    "torn_down": f"surviving * ({BASE_YEAR} - year) / 10",
    "rebuilt": "coverage * nvl(later, 0)",
    "misdated": "coverage * nvl(step, 0)",
}


def churn_adjusted_backcast(
    estimates: DataFrame, observed_counts: DataFrame
) -> DataFrame:
    """Return ``housing`` and ``adjusted_housing`` per surveyed block group and census year.

    ``surviving`` is the surveyed stock, scaled to the census housing count. The three churn
    components are added to it, and the sum is raked back to the county total. ``misdated`` is a net
    figure and may be negative. Each row's rates are fitted without its own tract, so
    ``adjusted_housing`` can be evaluated against the historical counts without leakage.
    """
    churn_terms = _build_churn_terms(estimates)
    observed = observed_counts.selectExpr("geoid", "year", "housing AS observed")
    rates = cross_fit(
        churn_terms.join(observed, ["geoid", "year"]),
        list(_AT_RISK.values()),
        "observed - surviving",
        non_negative,
    )
    churn_exprs = expand_template(
        "if(surviving IS NULL, NULL, nvl(rates[{at}], 0) * {at_risk}) AS {kind}",
        at=range(len(_AT_RISK)),
        at_risk=_AT_RISK.values(),
        kind=_AT_RISK,
    )
    adjusted = (
        churn_terms.withColumn("rates", rates)
        .selectExpr("geoid", "fips", "year", "housing", "surviving", *churn_exprs)
        .withColumn(
            "restored", expr(f"greatest(surviving + {' + '.join(_AT_RISK)}, 0)")
        )
    )
    scale = expr("try_divide(sum(housing), sum(restored)) AS scale")
    return attach_group_totals(adjusted, ["fips", "year"], scale).selectExpr(
        "* EXCEPT (restored, scale)", "restored * scale AS adjusted_housing"
    )


def _build_churn_terms(estimates: DataFrame) -> DataFrame:
    """Return the churn formula inputs, one row per surveyed block group and census year."""
    block_groups = checkpoint(
        with_fold(estimates.filter("surveyed")).selectExpr(
            "geoid",
            "fips",
            "fold",
            f"nvl(try_divide(housing, stock_{BASE_YEAR}), 1) AS coverage",
            *expand_template("estimate_{vintage}", vintage=COUNTED_VINTAGES),
            *expand_template("stock_{year}", year=CENSUS_YEARS),
            *expand_template("housing_{year}", year=CENSUS_YEARS),
        )
    )
    # The base year is counted directly, so pair its vintage with itself to zero out misdating.
    next_vintages = (*COUNTED_VINTAGES[1:], COUNTED_VINTAGES[-1])
    return to_long(
        block_groups,
        ["geoid", "fips", "fold", "coverage"],
        {"year": CENSUS_YEARS, "vintage": COUNTED_VINTAGES, "following": next_vintages},
        housing="housing_{year}",
        surviving="coverage * stock_{year}",
        later=f"stock_{BASE_YEAR} - stock_{{year}}",
        step="estimate_{following} - estimate_{vintage}",
    )
