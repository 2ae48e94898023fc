"""Area codes and labels. Codes are strings to preserve leading zeros."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lpad,
    nullifzero,
    substring,
)

from shorecount.domain import (
    AREA_WIDTHS,
    LAST_STATE_CODE,
    NEWEST_VINTAGE,
    SURVEY_VARIABLES,
)
from shorecount.functions.templates import array_from_template, literal


def parent_key(geoid: Column | str, area: str = "county") -> Column:
    """Return the code of the state, county or tract that contains a block group."""
    return substring(geoid, 1, AREA_WIDTHS[area])


def zero_pad(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def concat_codes(*parts: tuple[Column | str, int]) -> Column:
    """Zero-pad and concatenate ``(code, width)`` parts into one key; null if any part is null."""
    return concat(*[zero_pad(code, width) for code, width in parts])


def is_state(state_code: Column, max_code: int = LAST_STATE_CODE) -> Column:
    """Check whether a code identifies a state. False for territories and codes with non-digits."""
    return state_code.rlike(r"\A[0-9]+\z") & (state_code.try_cast("double") <= max_code)


def label_position(label: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of a label in ``labels``, or null if it is not found."""
    position = array_position(
        array_from_template("{label}", label=map(literal, labels)), label
    )
    return nullifzero(position.cast("int"))


def vintage_label(variable: Column) -> Column:
    """Map a survey variable to its label. Unknown codes default to the newest vintage."""
    labels = array_from_template("'{label}'", label=SURVEY_VARIABLES.values())
    matched_label = get(labels, label_position(variable, list(SURVEY_VARIABLES)) - 1)
    return coalesce(matched_label, lit(NEWEST_VINTAGE))
