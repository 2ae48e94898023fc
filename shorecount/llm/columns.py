"""Text and document column expressions shared by the operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# In Java, \S is every character but the space and \x09 to \x0D.
_WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Return the words of a text in order, or an empty array if it is null."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regex pattern, returning 0 if the text is null."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 if it is null."""
    return count_matches(text, _WORD_PATTERN)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a column's expression into the lambdas that reference it, where it would be
    re-evaluated for every array element. A lambda's own argument is never inlined.
    """
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic value in [0, 1), so task retries get the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) * 2.0**-53


def document_key(*extra_cols: str) -> Column:
    """Build a document key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    The key is never null, and it distinguishes different documents with null or duplicate ids.
    """
    # xxhash64 skips nulls, so each value is hashed together with a null flag.
    hash_inputs = [
        part for name in ("text", *extra_cols) for part in (isnull(name), name)
    ]
    return struct("doc_id", xxhash64(*hash_inputs).alias("content")).alias("key")


def key_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Wrap each document as ``key`` and ``row`` to avoid name collisions with temporary columns."""
    return documents.select(document_key(*extra_cols), struct("*").alias("row"))
