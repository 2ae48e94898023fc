"""Expressions for cleaning names and parsing numbers in string columns."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, regexp_replace, transform, when

_DECIMAL = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def collapse_spaces(text: Column | str) -> Column:
    """Replace each run of two or more ASCII whitespace characters with one space."""
    return regexp_replace(text, r"\s{2,}", " ")


def prevent_reparsing(value: Column) -> Column:
    """Wrap ``value`` in an optimizer barrier so that downstream expressions don't re-parse it."""
    return explode(array(value))


def parse_numbers(texts: Column, lowest: float = -sys.float_info.max) -> Column:
    """Parse an array of decimal strings as doubles.

    Elements that are malformed, non-finite or below ``lowest`` become null.
    """
    numbers = transform(
        texts, lambda text: when(text.rlike(_DECIMAL), text.cast("double"))
    )
    return transform(numbers, lambda n: when(n.between(lowest, sys.float_info.max), n))
