"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010).

Each word is weighted by its term frequency. For every sample, ``r`` and ``c`` are drawn from
Gamma(2, 1) and ``b`` from Uniform(0, 1), all seeded by the word, giving the weighted hash

    a = c / exp(r * (t - b + 1)),   where t = floor(ln(weight) / r + b).

The minimum hash is selected. Two texts select the same word and ``t`` with a probability equal to
their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximums.
A hash identifies its word and ``t``, so each sample is a ``min`` that Spark aggregates map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
)

from shorecount.functions.templates import array_from_template
from shorecount.llm.columns import let, index_range, extract_words

_HEX_DIGITS = 4

# The minimum hash times the total weight is exponential with mean 1. Hashes known to exceed this
# bound are skipped: the chance of pruning the minimum is exp(-25), far below that of a collision.
_PRUNING_FACTOR = 25.0


def weighted_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = 64
) -> DataFrame:
    """Compute a ``fingerprint`` for each value of ``keys``, with four hex digits per sample.

    Words are lowercased before comparison. Texts that are null, empty or contain no words share one
    fingerprint, which is dissimilar to all others. Rows with the same keys (which may be null) are
    merged using each word's maximum count, so duplicate rows have no effect. Long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(*keys, "text").toDF(*key_cols, "text")
    word_runs = texts.select(
        *key_cols, inline(array(let(extract_words(lower("text")), _word_runs)))
    )
    terms = word_runs.select(*key_cols, "bar", explode_outer("runs").alias("run"))
    terms = terms.selectExpr(
        "*", "substring_index(nvl(run, ''), ' ', 1) AS word"
    ).selectExpr(
        *key_cols,
        "nvl(bar, 0D) AS bar",
        "xxhash64(word) AS term",
        "nvl(octet_length(run) / (octet_length(word) + 1), 1D) AS weight",
    )
    min_hash_aggs = [
        expr(f"min({_weighted_hash_sql(sample)}) AS bid_{sample}")
        for sample in range(num_samples)
    ]
    min_hashes = array_from_template("nvl(bid_{sample}, 0D)", sample=range(num_samples))
    digits = transform(
        min_hashes,
        lambda min_hash: F.right(F.hex(xxhash64(min_hash)), lit(_HEX_DIGITS)),
    )
    fingerprints = (
        terms.groupBy(*key_cols)
        .agg(*min_hash_aggs)
        .select(*key_cols, lower(array_join(digits, "")))
    )
    return fingerprints.toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""

    def match_fraction(pair: Column) -> Column:
        def is_match(sample: Column) -> Column:
            start = sample * _HEX_DIGITS + 1
            left_digits, right_digits = (
                substring(pair[side], start, _HEX_DIGITS) for side in (0, 1)
            )
            return left_digits == right_digits

        num_samples = (length(pair[0]) / _HEX_DIGITS).cast("int")
        return try_divide(
            size(F.filter(index_range(num_samples), is_match)), num_samples
        )

    return let(array(left.cast("binary"), right.cast("binary")), match_fraction)


def _word_runs(its_words: Column) -> Column:
    """Return ``runs`` of identical words, e.g. ``"to to to "``, and the pruning threshold ``bar``.

    Sorting within the row allows words to be counted without a shuffle.
    """
    sorted_text = concat(array_join(sort_array(its_words), " "), lit(" "))
    return struct(
        regexp_extract_all(sorted_text, lit(r"([^ ]++ )\1*+"), 0).alias("runs"),
        try_divide(lit(_PRUNING_FACTOR), size(its_words)).alias("bar"),
    )


def _weighted_hash_sql(sample: int) -> str:
    """Build SQL for the hash of ``term`` at ``weight``, or null if it is known to exceed ``bar``.

    With uniform ``u1`` and ``u2``, ``r = -ln(u1 * u2)`` is Gamma(2, 1) and ``b = -ln(u1) / r`` is
    uniform and independent of it. The hash is then ``c * u2 * (u1 * u2) ** t``, and ``t`` is 0
    unless ``weight * u2 >= 1``. ``c = -ln(v)`` for a product ``v`` of two more uniforms, so
    ``1 - v`` is a lower bound on ``c`` that avoids computing a logarithm.
    """
    first_hash, second_hash = (
        f"xxhash64({2 * sample + offset}, term)" for offset in (0, 1)
    )
    u1 = _uniform_sql(second_hash, 32, 32)
    u2 = _uniform_sql(first_hash, 32, 32)
    v = f"{_uniform_sql(first_hash, 0, 16)} * {_uniform_sql(first_hash, 16, 16)}"
    t = f"floor(ln(weight * {u2}) / -ln({u1} * {u2})) + 1"
    return f"""
        if(weight * {u2} < 1,
           if((1 - {v}) * {u2} < bar, -ln({v}) * {u2}, NULL),
           if((1 - {v}) * {u1} * {u2} < bar * weight,
              -ln({v}) * {u2} * pow({u1} * {u2}, {t}), NULL))
    """


def _uniform_sql(hash_sql: str, bit_offset: int, num_bits: int) -> str:
    """Build SQL that maps ``num_bits`` bits of a hash to a uniform value in (0, 1)."""
    return f"(((shiftrightunsigned({hash_sql}, {bit_offset}) & {2**num_bits - 1}L) + 0.5D) * {2.0**-num_bits}D)"
