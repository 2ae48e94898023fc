"""Parser for the county code file, a headerless CSV listing the counties in a national run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shorecount.functions.codes import is_state, concat_codes
from shorecount.functions.templates import for_each
from shorecount.functions.text import prevent_reparsing

# All fields are strings to preserve leading zeros in codes.
COUNTY_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("state", "state_code", "county_code", "name", "class_code")
    ]
)

# Spark's CSV parser silently repairs malformed quoting, so fields are parsed with a regex instead.
# It matches a quoted or unquoted value, its surrounding whitespace and the trailing comma.
_FIELD_PATTERN = r'[ \t]*+("(?:[^"]|"")*+"|(?:[^",][^,]*?)?)[ \t]*+,'


def parse_county_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into fields, with the rejection reason, if any, in ``problem``."""
    line = concat("line", lit(","))
    num_fields = len(COUNTY_SCHEMA)
    rejection_reason = (
        when(line.isNull() | line.rlike(r"\A\s*,\z"), "blank")
        .when(regexp_count(line, lit('"')) % 2 == 1, "unclosed_quote")
        .when(
            ~line.rlike(rf"\A(?:{_FIELD_PATTERN}){{{num_fields}}}\z"), "not_five_fields"
        )
    )
    fields = transform(regexp_extract_all(line, lit(_FIELD_PATTERN)), _unquote)
    record = struct(*for_each("get(fields, {at})", at=range(num_fields))).cast(
        COUNTY_SCHEMA
    )
    return (
        lines_df.withColumn("fields", prevent_reparsing(fields))
        .withColumns({"problem": rejection_reason, "record": record})
        .select("line_no", "line", "problem", "record.*")
    )


def extract_county_codes(parsed_df: DataFrame) -> DataFrame:
    """Return the valid county records with a ``fips`` column, excluding territories."""
    valid_df = parsed_df.filter("problem IS NULL AND county_code IS NOT NULL")
    fips = concat_codes(("state_code", 2), ("county_code", 3))
    return valid_df.filter(is_state(col("state_code"))).select(
        "line_no", fips.alias("fips"), *COUNTY_SCHEMA.fieldNames()
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse as ``line_no, line, problem``."""
    return parsed_df.filter("problem IS NOT NULL").select("line_no", "line", "problem")


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
