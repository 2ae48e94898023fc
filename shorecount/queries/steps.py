"""Queries that expose the inputs and outputs of individual pipeline steps.

Use them to trace a suspect published value back to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, initcap

from shorecount.domain import (
    AREA_WIDTHS,
    BASE_YEAR,
    CENSUS_VARIABLES,
    PAST_YEARS,
    SCENARIOS,
    TIERS,
)
from shorecount.functions import aggregates, codes, numeric
from shorecount.operators.flooding import elevation, exposure, layers, timeline
from shorecount.operators.population import backcast, projection, vintages
from shorecount.operators.tables import joins, reshape
from shorecount.plans.exposure import coast_land, land_with_tide
from shorecount.plans.ingest import append_deliveries
from shorecount.plans.population import (
    backcast_from_stored,
    read_stored_census,
    read_stored_totals,
    read_stored_units,
    write_populations,
)
from shorecount.queries.flooding import exposure_timeline
from shorecount.session import new_temp_path
from shorecount.sources import literals
from shorecount.sources.inputs import Inputs


def state_block_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return census counts for block groups in states, excluding territories."""
    census_df = read_stored_census(Inputs(spark, data_dir))
    return census_df.filter(codes.is_state(codes.parent_key("geoid", "state")))


def enclosing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state, county and tract codes of every block group in the census."""
    geoids_df = Inputs(spark, data_dir).read("census_long").select("geoid").distinct()
    return geoids_df.withColumns(
        {area: codes.parent_key("geoid", area) for area in AREA_WIDTHS}
    )


def padded_request_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad each response's codes and page number so they sort correctly as strings."""
    widths = {"state_code": 2, "county_code": 3, "page": 4}
    responses_df = (
        Inputs(spark, data_dir)
        .read("responses")
        .select("response_id", *widths)
        .distinct()
    )
    return responses_df.withColumns(
        {name: codes.zero_pad(name, widths[name]) for name in widths}
    )


def requested_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct responses per county FIPS code, built from the state and county codes."""
    fips = codes.concat_codes(("state_code", 2), ("county_code", 3)).alias("fips")
    responses_df = Inputs(spark, data_dir).read("responses")
    return responses_df.groupBy(fips).agg(
        count_distinct("response_id").alias("responses")
    )


def delivered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest census and survey values for all counties into one long-format table."""
    return append_deliveries(
        Inputs(spark, data_dir), new_temp_path(spark, "delivered_values")
    )


def labelled_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the survey and add the vintage label for each variable."""
    survey_df = Inputs(spark, data_dir).read("survey").distinct()
    return survey_df.withColumn("vintage", codes.vintage_label(col("variable")))


def upper_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the margin of error to each survey estimate and drop the ``moe`` column."""
    survey_df = Inputs(spark, data_dir).read("survey")
    return survey_df.selectExpr(
        "geoid", "variable", "estimate + moe AS estimate"
    ).distinct()


def wide_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census with one row per block group and one column per variable."""
    return read_stored_census(Inputs(spark, data_dir))


def filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored county totals with nulls filled with 0."""
    return read_stored_totals(Inputs(spark, data_dir))


def group_quarters_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's population share in group quarters, or null if population is 0."""
    share = numeric.safe_ratio("group_quarters", "population").alias("share")
    return read_stored_census(Inputs(spark, data_dir)).select("geoid", "fips", share)


def strict_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum census counts by county, returning null if any block group's count is null."""
    agg_exprs = [
        aggregates.sum_strict(name).alias(name) for name in CENSUS_VARIABLES.values()
    ]
    return read_stored_census(Inputs(spark, data_dir)).groupBy("fips").agg(*agg_exprs)


def known_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum census counts by county, ignoring null block group counts."""
    agg_exprs = [
        aggregates.sum_skip_missing(name).alias(name)
        for name in CENSUS_VARIABLES.values()
    ]
    return read_stored_census(Inputs(spark, data_dir)).groupBy("fips").agg(*agg_exprs)


def counts_beside_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each county's summed block group counts to its base-year control totals."""
    controls_df = read_stored_totals(Inputs(spark, data_dir)).selectExpr(
        "fips",
        f"h{BASE_YEAR} AS control_housing",
        f"p{BASE_YEAR} AS control_population",
    )
    return known_county_counts(spark, data_dir).join(controls_df, "fips", "left")


def counts_beside_county_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's census population with its county total."""
    census_df = read_stored_census(Inputs(spark, data_dir)).select(
        "geoid", "fips", "population"
    )
    county_sum = aggregates.sum_skip_missing("population").alias("county_population")
    return joins.attach_group_totals(census_df, ["fips"], county_sum)


def stock_beside_county_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed block group's housing stock with its county total, per census year."""
    backcast_df = backcast_from_stored(Inputs(spark, data_dir))
    return backcast.unpivot_years(
        backcast_df.filter("surveyed"), "stock", "county_stock"
    )


def survey_beside_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey and census housing units for every block group in either table."""
    return read_stored_units(Inputs(spark, data_dir)).selectExpr(
        "geoid",
        "fips",
        "surveyed",
        "counted",
        "estimate_totala AS surveyed_homes",
        "housing",
    )


def stock_beside_past_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join survey housing stock with historical counts on block group and year."""
    inputs = Inputs(spark, data_dir)
    stock_df = vintages.cumulative_stock(vintages.survey_units(inputs.read("survey")))
    return joins.natural_join(
        stock_df.drop("fips", "built"), inputs.read("observed_counts")
    )


def backcast_workings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block group's population and its intermediate values, per past census year."""
    value_cols = ("stock", "factor", "housing", "seed", "population")
    return backcast.unpivot_years(
        backcast_from_stored(Inputs(spark, data_dir)), *value_cols, years=PAST_YEARS
    )


def anchored_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backcast with a ``basis`` column: census in the base year, backcast before it."""
    backcast_df = backcast_from_stored(Inputs(spark, data_dir))
    return projection.with_basis(backcast.unpivot_years(backcast_df, "population"))


def recent_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published population columns from 1970 onward, the years with historical counts."""
    wide_df = backcast.to_published_layout(
        backcast_from_stored(Inputs(spark, data_dir))
    )
    return wide_df.select(
        "geoid", "fips", *reshape.column_range(wide_df, "p1970fin", "p2010fin")
    )


def ordered_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published populations in file order, sorted by county and then block group."""
    backcast_df = backcast_from_stored(Inputs(spark, data_dir))
    return backcast.to_published_layout(backcast_df).orderBy("fips", "geoid")


def populations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backcast from the stored tables, write it as CSV and read it back."""
    backcast_df = backcast_from_stored(Inputs(spark, data_dir))
    return write_populations(backcast_df, new_temp_path(spark, "populations"))


def upper_populations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast from the stored estimates plus margins of error, write the CSV and read it back."""
    inputs = Inputs(spark, data_dir)
    units_df = read_stored_units(inputs, margins=True)
    backcast_df = backcast.backcast(
        units_df, read_stored_totals(inputs), backcast.UPPER
    )
    return write_populations(backcast_df, new_temp_path(spark, "populations_upper"))


def scenario_dry_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry land area per coastal county and scenario year, from grid or polygon data."""
    scenarios_df = literals.create_inline_table(
        spark, SCENARIOS.items(), ["year", "level_ft"]
    )
    scenario_land_df = layers.explode_water_levels(
        coast_land(Inputs(spark, data_dir))
    ).join(scenarios_df, "level_ft")
    dry_area = expr("sum(dry_area[level_ft]) AS dry_area")
    return scenario_land_df.groupBy("fips", "year", "level_ft").agg(dry_area)


def ranked_elevation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population per block group and elevation tier, with a rank for exposed tiers."""
    tiers_df = elevation.classify_elevation(Inputs(spark, data_dir).read("cells"))
    rank = codes.label_position(initcap("tier"), TIERS).alias("tier_rank")
    return tiers_df.select("geoid", "fips", "tier", rank, "population")


def county_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the exposure timeline to one row per county, year and tier."""
    return exposure.unpivot_tiers(exposure_timeline(spark, data_dir), ["fips", "year"])


def national_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the national exposed population by scenario year and tier, over grid and polygon data."""
    inputs = Inputs(spark, data_dir)
    exposure_df = exposure.with_exposure(
        timeline.explode_scenarios(land_with_tide(inputs, coast_land(inputs)))
    )
    grouped_tiers = exposure.unpivot_tiers(exposure_df, ["year"]).groupBy(
        "year", "exposure", "tier_rank"
    )
    return grouped_tiers.agg(F.sum("people").alias("people"))


def national_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national tiers with stacked bar start and end offsets per scenario year."""
    return exposure.stack_tiers(national_tiers(spark, data_dir), ["year"])
