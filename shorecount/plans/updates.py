"""Jobs that update a stored table incrementally by writing only the changed rows.

Each job compares the incoming data with the stored table and then writes once. Updates are atomic
and idempotent: an interrupted run leaves the table unchanged, and a repeated run is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, isnotnull, isnull, lead, lit

from shorecount.domain import CENSUS_YEARS, TOTAL_COLUMNS
from shorecount.functions.templates import for_each, expand_template
from shorecount.operators.population.backcast import backcast
from shorecount.operators.population.census import totals_by_year
from shorecount.operators.tables.joins import broadcast_if_few, filter_by_counties
from shorecount.operators.tables.reshape import to_long, union_all
from shorecount.plans.ingest import load_records, load_totals
from shorecount.plans.population import (
    backcast_from_stored,
    read_stored_totals,
    read_units_for_counties,
)
from shorecount.session import checkpoint, writing_unsorted
from shorecount.sources.inputs import SCHEMAS, Inputs
from shorecount.sources.keyed import COUNTY_BUCKET_KEYS, KeyedTable
from shorecount.sources.responses import PRODUCTS, to_census_rows, to_survey_rows


def survey_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the survey table maintained by ``upsert_survey``."""
    schema = (
        "geoid string, variable string, estimate double, moe double, "
        "old_estimate double, old_moe double, outcome string"
    )
    return KeyedTable(
        spark, f"{output}/survey", schema, ["geoid", "variable"], COUNTY_BUCKET_KEYS
    )


def census_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the census table maintained by ``upsert_census``."""
    schema = (
        "geoid string, variable string, value double, old_value double, outcome string"
    )
    return KeyedTable(
        spark, f"{output}/census", schema, ["geoid", "variable"], COUNTY_BUCKET_KEYS
    )


def controls_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the county totals table maintained by ``upsert_controls``."""
    schema = (
        "fips string, year int, housing double, population double, "
        "old_housing double, old_population double, outcome string"
    )
    return KeyedTable(spark, f"{output}/controls", schema, ["fips", "year"])


def backcast_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``refresh_backcast``, including each row's control totals."""
    schema = (
        "geoid string, fips string, year int, old_population double, population double, "
        "refreshed boolean, control_housing double, control_population double"
    )
    path = f"{output}/backcast"
    return KeyedTable(
        spark, path, schema, ["geoid", "year"], ["fips"], written_by=["fips"]
    )


def applied_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of totals applied to each county's back-cast (null during a refresh)."""
    return KeyedTable(
        spark, f"{output}/applied_totals", SCHEMAS["county_history"], ["fips"]
    )


def upsert_survey(inputs: Inputs, output: str) -> DataFrame:
    """Merge the latest fetched survey values into the stored survey table."""
    records = load_records(inputs, output, {"survey": PRODUCTS["survey"]})
    return merge_survey(inputs, output, records)


def upsert_census(inputs: Inputs, output: str) -> DataFrame:
    """Merge the latest fetched census counts into the stored census table."""
    records = load_records(inputs, output, {"decennial": PRODUCTS["decennial"]})
    return merge_census(inputs, output, records)


def merge_survey(inputs: Inputs, output: str, records: DataFrame) -> DataFrame:
    """Merge already loaded records into the stored survey table."""
    table = survey_table(inputs.spark, output)
    _upsert(table, inputs.read("survey"), to_survey_rows(records), ["estimate", "moe"])
    return table.read().drop("old_estimate", "old_moe")


def merge_census(inputs: Inputs, output: str, records: DataFrame) -> DataFrame:
    """Merge already loaded records into the stored census table."""
    table = census_table(inputs.spark, output)
    _upsert(table, inputs.read("census_long"), to_census_rows(records), ["value"])
    return table.read().drop("old_value")


def upsert_controls(inputs: Inputs, output: str) -> DataFrame:
    """Merge corrected county totals from the workbooks into the stored totals."""
    incoming = totals_by_year(load_totals(inputs, output))
    table = controls_table(inputs.spark, output)
    _upsert(
        table,
        totals_by_year(read_stored_totals(inputs)),
        incoming,
        ["housing", "population"],
    )
    return table.read()


def refresh_backcast(inputs: Inputs, output: str) -> DataFrame:
    """Recompute the stored back-cast for counties whose totals changed in the workbooks."""
    table = backcast_table(inputs.spark, output)
    applied_totals = applied_totals_table(inputs.spark, output)
    if not table.exists():
        applied_totals.upsert(read_stored_totals(inputs))
        initial = _with_controls(
            table.in_buckets(backcast_from_stored(inputs)), "population_{year}"
        )
        with writing_unsorted(inputs.spark):
            table.upsert(initial.withColumn("refreshed", lit(False)), placed=True)

    incoming = load_totals(inputs, output).select("fips", *TOTAL_COLUMNS)
    pending = checkpoint(
        incoming.join(applied_totals.read(), incoming.columns, "left_anti")
    )
    # Invalidate these counties' totals so that, if this run fails, the next rechecks their rows.
    applied_totals.upsert(
        pending.withColumns(dict.fromkeys(TOTAL_COLUMNS, expr("double(NULL)")))
    )
    existing = checkpoint(
        filter_by_counties(table.read(near=pending), broadcast_if_few(pending))
    )

    changed_totals = checkpoint(_find_changed_totals(pending, existing))
    recomputed = backcast(
        read_units_for_counties(inputs, changed_totals.select("fips")), changed_totals
    )
    _rewrite_counties(
        table,
        recomputed,
        filter_by_counties(existing, broadcast_if_few(changed_totals)),
    )
    applied_totals.upsert(pending)
    return table.read().drop("control_housing", "control_population")


def _upsert(
    table: KeyedTable, initial: DataFrame, incoming: DataFrame, value_cols: list[str]
) -> None:
    """Seed the table from ``initial`` if it doesn't exist, then upsert the incoming changes.

    A row's ``outcome`` is inserted, updated, unchanged, or kept if no incoming row ever matched it.
    """
    if not table.exists():
        old_value_exprs = expand_template("{value} AS old_{value}", value=value_cols)
        seed_rows = _deduplicate(table, initial, value_cols).selectExpr(
            "*", *old_value_exprs, "'kept' AS outcome"
        )
        table.upsert(seed_rows, placed=True)
    values_equal = " AND ".join(
        expand_template("{value} <=> old_{value}", value=value_cols)
    )
    outcome_expr = f"""
        CASE WHEN kept IS NULL THEN 'inserted'
             WHEN NOT ({values_equal}) THEN 'updated'
             WHEN kept THEN 'unchanged' END
    """
    compared = _join_stored_values(table, incoming, value_cols).withColumn(
        "outcome", expr(outcome_expr)
    )
    table.upsert(compared.filter("outcome IS NOT NULL").drop("kept"), placed=True)


def _deduplicate(table: KeyedTable, df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Drop duplicate rows, reusing the shuffle and sort that the write already requires."""
    partitioned = table.in_key_ranges(df.select(*table.keys, *value_cols))
    row_number = F.row_number().over(
        Window.partitionBy("bucket", *table.keys, *value_cols).orderBy("bucket")
    )
    return partitioned.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _join_stored_values(
    table: KeyedTable, incoming: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Add the stored ``old_<value>`` and ``kept`` to incoming rows (one per key); null if new.

    Uses a union and window, as a left join would shuffle both sides by key, then again by bucket.
    """
    existing = table.read(near=incoming).selectExpr(
        *table.keys, *value_cols, "outcome = 'kept' AS kept"
    )
    combined = table.in_key_ranges(
        union_all(incoming.select(*table.keys, *value_cols), existing)
    )
    # ``kept`` is null only for incoming rows, so they sort first within each key.
    key_window = Window.partitionBy("bucket", *table.keys).orderBy("kept")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paired = combined.select(
        "bucket",
        *table.keys,
        *(first(name).over(running_window).alias(name) for name in value_cols),
        *for_each("nvl2(kept, {value}, NULL) AS old_{value}", value=value_cols),
        "kept",
        (isnotnull("kept") & first("kept").over(running_window).isNull()).alias(
            "matched"
        ),
        (isnull("kept") & lead("kept").over(key_window).isNull()).alias("new"),
    )
    return paired.filter("matched OR new").drop("matched", "new")


def _rewrite_counties(
    table: KeyedTable, estimates: DataFrame, existing: DataFrame
) -> None:
    """Rewrite entire counties from their new estimates and existing rows."""
    agg_template = "max(population) FILTER (WHERE year = {year}) AS old_{year}"
    old_populations = existing.groupBy("geoid").agg(
        *for_each(agg_template, year=CENSUS_YEARS)
    )
    population_cols = expand_template("population_{year}", year=CENSUS_YEARS)
    new_populations = estimates.select(
        "geoid", "fips", *population_cols, *TOTAL_COLUMNS
    )
    # Each task hashes only its partition of the old populations; the wider side streams unsorted.
    joined = checkpoint(
        new_populations.join(old_populations.hint("shuffle_hash"), "geoid", "full")
    )
    recomputed = _with_controls(
        table.in_buckets(joined.filter("fips IS NOT NULL")), "old_{year}"
    )
    # Retain the existing rows of block groups that are no longer in the inputs.
    missing_geoids = broadcast_if_few(joined.filter("fips IS NULL").select("geoid"))
    retained = table.in_buckets(existing.join(missing_geoids, "geoid", "left_semi"))
    with writing_unsorted(table.spark):
        table.upsert(
            recomputed.withColumn("refreshed", lit(True)).unionByName(retained),
            placed=True,
        )


def _with_controls(bucketed: DataFrame, old_population_template: str) -> DataFrame:
    """Unpivot block groups to one row per census year, including the control totals.

    The input is already bucketed, so one row per block group is shuffled instead of eight.
    """
    return to_long(
        bucketed,
        ["bucket", "geoid", "fips"],
        {"year": CENSUS_YEARS},
        old_population=old_population_template,
        population="population_{year}",
        control_housing="h{year}",
        control_population="p{year}",
    )


def _find_changed_totals(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming counties whose totals differ from those used by the stored back-cast."""
    applied_totals = existing.selectExpr(
        "fips", "year", "control_housing AS housing", "control_population AS population"
    )
    changed = totals_by_year(incoming).join(
        applied_totals.distinct(), applied_totals.columns, "left_anti"
    )
    return incoming.join(changed, "fips", "left_semi")
