"""Validate the statistics service's response log and parse it into block-group tables.

Each body is a JSON array of arrays whose first row is the header. Bodies are parsed in the JVM
before any shuffle, so only the extracted values are shuffled.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shorecount.domain import CENSUS_VARIABLES, GEOGRAPHY, SURVEY_VARIABLES
from shorecount.functions.codes import concat_codes, parent_key
from shorecount.functions.templates import array_from_template, for_each, literal
from shorecount.functions.text import parse_numbers, prevent_reparsing
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import to_long, union_all

# Maps each product to its required value columns, as named in the response header.
ProductColumns = Mapping[str, Collection[str]]

# Required value columns per product, mapped to their names in the block-group table.
PRODUCTS = {
    "decennial": CENSUS_VARIABLES,
    "survey": {
        code + suffix: f"{measure}_{label}"
        for code, label in SURVEY_VARIABLES.items()
        for suffix, measure in (("E", "estimate"), ("M", "moe"))
    },
}

# One delivery of a block group's values, in ``PRODUCTS`` order. Deduplication keeps the max struct.
_DELIVERY_TYPE = "struct<fetched_at timestamp, response_id bigint, row_no int, entries array<double>>"

RECORD_SCHEMA = "geoid string, fips string, " + ", ".join(
    f"{p} {_DELIVERY_TYPE}" for p in PRODUCTS
)

# Spark's JSON parser validates tokens, but accepts nested values and trailing text.
_FLAT_ARRAY_PATTERN = r'\[(?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+")*+\]'
_FLAT_TABLE_PATTERN = rf"\A\s*+\[\s*+{_FLAT_ARRAY_PATTERN}(?:\s*+,\s*+{_FLAT_ARRAY_PATTERN})*+\s*+\]\s*+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_survey_columns(variables: Collection[str]) -> list[str]:
    """Return each survey variable's estimate column followed by its margin of error column."""
    return [variable + suffix for variable in variables for suffix in "EM"]


def classify_responses(
    responses: DataFrame,
    columns: ProductColumns = PRODUCTS,
    geography: str = "block group",
) -> DataFrame:
    """Add ``fips`` and a ``verdict``: failed, malformed, mismatched, incomplete or usable.

    A usable response has all of its product's ``columns``. Its ``body`` is replaced by parsed
    ``rows`` (geoid and values) and their count, ``data_rows``. Other responses keep the body for
    quarantine. A response with codes at a finer level than ``geography`` is ``mismatched``.
    """
    depth = list(GEOGRAPHY).index(geography) + 1
    geo_levels = list(GEOGRAPHY)[:depth]
    finer_levels = map(literal, list(GEOGRAPHY)[depth:])
    flat_body = when(
        (col("http_status") == 200) & col("body").rlike(_FLAT_TABLE_PATTERN),
        col("body"),
    )
    parsed_body = from_json(flat_body, "array<array<string>>", _STRICT_JSON_OPTIONS)
    required_cols = _get_product_columns(
        {product: [*geo_levels, *names] for product, names in columns.items()}
    )
    verdict_sql = f"""
        CASE WHEN NOT http_status <=> 200 THEN 'failed'
             WHEN parsed IS NULL OR exists(parsed, row -> size(row) != size(header))
                 THEN 'malformed'
             WHEN arrays_overlap(header, array({", ".join(finer_levels)})) THEN 'mismatched'
             WHEN forall(needed, name -> size(filter(header, title -> title = name)) = 1)
                 THEN 'usable'
             ELSE 'incomplete' END
    """
    positions = expr("transform(needed, name -> int(array_position(header, name)) - 1)")
    is_usable = col("verdict") == "usable"
    raw_rows = F.slice("parsed", 2, size("parsed"))
    parsed_rows = transform(raw_rows, lambda row: _parse_row(row, geo_levels))
    return (
        responses.withColumn("parsed", prevent_reparsing(parsed_body))
        .withColumns({"header": get("parsed", 0), "needed": required_cols})
        .withColumn("verdict", expr(verdict_sql))
        .withColumn("positions", prevent_reparsing(positions))
        .withColumns(
            {
                "body": when(~is_usable, col("body")),
                "fips": concat("state_code", "county_code"),
                "data_rows": when(is_usable, size("parsed") - 1),
                "rows": when(is_usable, parsed_rows),
            }
        )
        .drop("parsed", "header", "needed", "positions")
    )


def _get_product_columns(columns: ProductColumns) -> Column:
    """Look up the column names for each row's product, or null for an unknown product."""
    name_arrays = [
        array_from_template("{name}", name=map(literal, names))
        for names in columns.values()
    ]
    columns_by_product = map_from_arrays(lit(list(columns)), array(*name_arrays))
    return try_element_at(columns_by_product, col("product"))


def _parse_row(row: Column, geo_levels: list[str]) -> Column:
    """Parse a data row into ``geoid`` and ``entries``. Negative sentinel values become null."""
    positions = col("positions")
    codes = [
        (row[positions[i]], GEOGRAPHY[level]) for i, level in enumerate(geo_levels)
    ]
    value_positions = F.slice(positions, len(geo_levels) + 1, size(positions))
    entries = parse_numbers(
        transform(value_positions, lambda position: row[position]), lowest=0
    )
    return struct(concat_codes(*codes).alias("geoid"), entries.alias("entries"))


def summarize_verdicts(classified_df: DataFrame) -> DataFrame:
    """Return one row per response with its verdict and, if usable, its data row count."""
    return classified_df.select(
        "response_id", "product", "fips", "verdict", "data_rows"
    ).distinct()


def get_unusable_responses(classified_df: DataFrame) -> DataFrame:
    """Return the deduplicated responses to quarantine, with their original columns and verdict."""
    return (
        classified_df.filter("verdict != 'usable'")
        .drop("fips", "data_rows", "rows")
        .distinct()
    )


def get_latest_records(classified_df: DataFrame) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per block group with the latest delivery of each product."""
    latest_exprs = for_each(
        "max(delivery) FILTER (WHERE product = '{name}') AS {name}", name=PRODUCTS
    )
    latest_df = _explode_deliveries(classified_df).groupBy("geoid").agg(*latest_exprs)
    return latest_df.select("geoid", parent_key("geoid").alias("fips"), *PRODUCTS)


def get_latest_values(classified_df: DataFrame, columns: ProductColumns) -> DataFrame:
    """Return one row per product, block group and variable, taken from the latest delivery."""
    latest_df = (
        _explode_deliveries(classified_df)
        .groupBy("product", "geoid")
        .agg(F.max("delivery").alias("won"))
    )
    return latest_df.select("*", posexplode("won.entries").alias("at", "value")).select(
        "product",
        "geoid",
        parent_key("geoid").alias("fips"),
        _get_product_columns(columns)[col("at")].alias("variable"),
        "value",
        "won.response_id",
    )


def _explode_deliveries(classified_df: DataFrame) -> DataFrame:
    deliveries = classified_df.select(
        "*", posexplode("rows").alias("row_no", "row")
    ).selectExpr(
        "product",
        "row.geoid",
        "struct(fetched_at, response_id, row_no, row.entries) AS delivery",
    )
    return deliveries.filter("geoid IS NOT NULL")


def to_block_groups(records: DataFrame) -> DataFrame:
    """Flatten records to the ``build_block_groups`` schema, including margins of error."""
    value_exprs = [
        f"{product}.entries[{i}] AS {name}"
        for product, names in PRODUCTS.items()
        for i, name in enumerate(names.values())
    ]
    presence_flags = [
        "survey IS NOT NULL AS surveyed",
        "decennial IS NOT NULL AS counted",
    ]
    return records.selectExpr("geoid", "fips", *presence_flags, *value_exprs)


def to_census_rows(
    records: DataFrame, variables: Collection[str] = CENSUS_VARIABLES
) -> DataFrame:
    """Unpivot census records to ``geoid, fips, variable, value, response_id``."""
    return _unpivot_records(
        records, "decennial", list(variables), value="entries[{at}]"
    )


def to_survey_rows(
    records: DataFrame, variables: Collection[str] = SURVEY_VARIABLES
) -> DataFrame:
    """Unpivot survey records to ``geoid, fips, variable, estimate, moe, response_id``."""
    measures = {"estimate": "entries[2 * {at}]", "moe": "entries[2 * {at} + 1]"}
    return _unpivot_records(records, "survey", list(variables), **measures)


def to_combined_rows(records: DataFrame) -> DataFrame:
    """Unpivot both products in one pass, treating census values as estimates with a null margin."""
    specs = [
        (code, "survey", 2 * i, 2 * i + 1) for i, code in enumerate(SURVEY_VARIABLES)
    ]
    specs += [(code, "decennial", i, -1) for i, code in enumerate(CENSUS_VARIABLES)]
    long_df = to_long(
        records,
        ["geoid", "fips"],
        dict(zip(["variable", "product", "at", "margin_at"], zip(*specs))),
        estimate="{product}.entries[{at}]",
        moe="get({product}.entries, {margin_at})",
        response_id="{product}.response_id",
    )
    return long_df.filter("response_id IS NOT NULL").drop("product", "at", "margin_at")


def _unpivot_records(
    records: DataFrame, product: str, codes: list[str], **measures: str
) -> DataFrame:
    product_df = records.filter(f"{product} IS NOT NULL").select(
        "geoid", "fips", f"{product}.*"
    )
    labels = {"variable": codes, "at": range(len(codes))}
    long_df = to_long(
        product_df, ["geoid", "fips"], labels, **measures, response_id="response_id"
    )
    return long_df.drop("at")


def find_pending_requests(
    classified_df: DataFrame, counties: DataFrame, products: Collection[str] = PRODUCTS
) -> DataFrame:
    """Return the requests for ``counties`` that have no usable response, with their last attempt.

    Each product is expected to have page 1, plus any other page that was ever requested.
    """
    first_pages = to_long(counties, ["fips"], {"product": list(products)}, page="1")
    requests = (
        union_all(classified_df.filter(col("product").isin(*products)), first_pages)
        .groupBy("product", "fips", "page")
        .agg(
            expr("count_if(verdict = 'usable') AS answers"),
            expr("count(DISTINCT response_id) AS attempts"),
            expr("max(struct(fetched_at, response_id, http_status)) AS latest"),
        )
    )
    return join_parent(
        requests.filter("answers = 0"), counties, ["fips"], "left_semi"
    ).selectExpr(
        "product",
        "fips",
        "page",
        "attempts",
        "latest.fetched_at AS last_fetched_at",
        "latest.http_status AS last_http_status",
    )
