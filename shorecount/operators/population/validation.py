"""Error metrics for validating estimates against holdout counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, lit

from shorecount.domain import BASE_YEAR, CENSUS_YEARS, PAST_YEARS
from shorecount.functions.codes import parent_key
from shorecount.functions.numeric import snap_to_zero
from shorecount.functions.templates import case_from_template
from shorecount.operators.population.projection import project
from shorecount.operators.tables.joins import attach_group_totals, join_parent
from shorecount.operators.tables.quantiles import (
    interpolated_quantile,
    with_running_weight,
)
from shorecount.session import checkpoint


def error_summary(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute bias, RMSE, MAPE and exact median absolute percentage error per group.

    Rows with a null ``estimated`` or ``observed`` are dropped. Percentage errors exclude
    observations of 0.
    """
    errors = pairs.selectExpr(*keys, "estimated - observed AS error", "observed")
    # Errors become shuffle keys below, so checkpoint them to give retried tasks identical values.
    histogram = (
        checkpoint(errors.filter("error IS NOT NULL"))
        .withColumn("value", expr("100 * abs(try_divide(error, observed))"))
        .groupBy(*keys, "value")
        .agg(
            expr("count(value) AS weight"),
            expr("count(*) AS pairs"),
            expr("sum(error) AS errors"),
            expr("sum(error * error) AS squares"),
        )
    )
    metrics = {
        "mean_error": expr("sum(errors) / sum(pairs)"),
        "rmse": expr("sqrt(sum(squares) / sum(pairs))"),
        "mape": expr("try_divide(sum(value * weight), sum(weight))"),
        "median_ape": interpolated_quantile(0.5),
    }
    return (
        with_running_weight(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("pairs").alias("pairs"),
            *(snap_to_zero(metric).alias(name) for name, metric in metrics.items()),
        )
    )


def holdout_pairs(
    estimates: DataFrame, observed_counts: DataFrame, measure: str = "population"
) -> DataFrame:
    """Join each historical count (``observed``) to the back-cast for its year (``estimated``)."""
    observed = observed_counts.selectExpr("geoid", "year", f"{measure} AS observed")
    estimate_for_year = case_from_template(measure + "_{year}", year=CENSUS_YEARS)
    return estimates.join(observed, "geoid").withColumn("estimated", estimate_for_year)


def holdout_errors(
    estimates: DataFrame, observed_counts: DataFrame, measure: str = "population"
) -> DataFrame:
    """Summarise holdout errors of back-cast ``population`` or ``housing`` by county and year."""
    return error_summary(
        holdout_pairs(estimates, observed_counts, measure), ["fips", "year"]
    )


def projection_holdout(estimates: DataFrame, totals: DataFrame) -> DataFrame:
    """Project the base year from earlier decades and summarise the errors by county."""
    controls = totals.selectExpr(
        "fips", f"{BASE_YEAR} AS year", f"p{BASE_YEAR} AS population"
    )
    with_observed = estimates.withColumn("observed", col(f"population_{BASE_YEAR}"))
    projected = project(with_observed, controls, PAST_YEARS, keep=["observed"])
    return error_summary(
        projected.withColumnRenamed("population", "estimated"), ["fips"]
    )


def projection_errors(
    estimates: DataFrame, controls: DataFrame, counts: DataFrame
) -> DataFrame:
    """Summarise projection errors against later block-group ``counts`` by county and year."""
    matched_controls = controls.join(
        counts.select("year").distinct(), "year", "left_semi"
    )
    projected = project(estimates, matched_controls).withColumnRenamed(
        "population", "estimated"
    )
    observed = counts.selectExpr("geoid", "year", "population AS observed")
    return error_summary(projected.join(observed, ["geoid", "year"]), ["fips", "year"])


def error_autocorrelation(
    housing: DataFrame,
    observed_counts: DataFrame,
    mapped_units: DataFrame,
    neighbours: DataFrame,
) -> DataFrame:
    """Compute Moran's I of relative back-cast housing errors per census, by state and overall.

    Includes block groups in ``mapped_units`` that have a back-cast and a positive observed count.
    Values near 0 mean that the errors of ``neighbours`` are uncorrelated; positive values indicate
    spatially clustered housing churn.
    """
    counts = observed_counts.filter("housing > 0").selectExpr(
        "geoid", "year", "housing AS counted"
    )
    group_keys = ["state_code", "year"]
    errors = checkpoint(
        housing.filter("housing IS NOT NULL")
        .join(counts.join(mapped_units, "geoid", "left_semi"), ["geoid", "year"])
        .withColumn(
            "state_code", explode(array(parent_key("geoid", "state"), lit("all")))
        )
        .selectExpr(*group_keys, "geoid", "(housing - counted) / counted AS error")
    )
    errors_with_mean = attach_group_totals(
        errors, group_keys, avg("error").alias("mean")
    )
    low_deviations, high_deviations = (
        errors_with_mean.selectExpr(
            *group_keys, f"geoid AS {endpoint}", f"error - mean AS z_{endpoint}"
        )
        for endpoint in ("low", "high")
    )
    pairs = join_parent(neighbours, low_deviations, ["low"], "inner")
    pairs = join_parent(pairs, high_deviations, ["high", *group_keys], "inner")
    terms = low_deviations.selectExpr(
        *group_keys, "z_low * z_low AS square", "double(NULL) AS product"
    ).union(pairs.selectExpr(*group_keys, "NULL", "z_low * z_high"))
    return terms.groupBy(*group_keys).agg(
        count("square").alias("units"),
        count("product").alias("links"),
        expr(
            "if(sum(square) >= 1e-12, try_divide(avg(product), avg(square)), NULL) AS morans_i"
        ),
    )
