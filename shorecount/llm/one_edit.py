"""Similarity self-join for words at edit distance 1, using asymmetric q-chunks.

The shorter word of a pair is split into two disjoint chunks, each half its length. One edit affects
at most one chunk, so the other matches a positional q-gram of the longer word, shifted by at most
one position. Chunks and q-grams are joined by bucket, and each candidate pair is verified.

Buckets can be skewed, for example by a common prefix. All words in a bucket share the chunk, so two
of them can match through it only if their remainders are also within one edit. Oversized buckets
are therefore split by the chunks and q-grams of the remainders, which halves the remainders on each
iteration without losing any pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import stored

# Spark's levenshtein takes quadratic time, so longer words are compared position by position.
_MAX_LEVENSHTEIN_LENGTH = 64


def find_one_edit_pairs(
    words: DataFrame, max_pairs_per_bucket: int = 4096
) -> DataFrame:
    """Return distinct ``(word, other)`` pairs that are exactly one edit apart.

    An edit inserts, deletes or substitutes one code point. The input must be distinct and non-null,
    and is scanned twice. ``word`` is the shorter of the pair, with ties broken by code-point order.
    A bucket produces at most ``max_pairs_per_bucket`` candidates, unless only a single code point
    remains to distinguish its words.
    """
    roles = "stack(3, true, 0, false, 0, false, 1) AS (chunked, longer_by)"
    rows = words.selectExpr("word", "word AS rest", roles)
    rows = rows.withColumn("bucket", expr("bigint(length(word) - longer_by)"))
    candidate_count = "double(count_if(chunked)) * count_if(NOT chunked)"
    needs_split = (
        f"{candidate_count} > {max_pairs_per_bucket} AND min(length(rest)) > 1"
    )
    final_buckets = []
    while True:
        rows = union_all(
            _split_into_chunks(rows.filter("chunked")),
            _grams(rows.filter("NOT chunked")),
        )
        rows = _assign_buckets(rows).distinct()
        bucket_stats = rows.groupBy("bucket").agg(
            expr(candidate_count).alias("candidates"),
            expr(needs_split).alias("crowded"),
        )
        # Every chunk matches a q-gram of its own word, so a single candidate is a self-match.
        shared_buckets = bucket_stats.filter("candidates > 1").drop("candidates")
        rows = stored(join_parent(rows, shared_buckets, ["bucket"], "inner"), "buckets")
        final_buckets.append(rows.filter("NOT crowded"))
        rows = rows.filter("crowded")
        if rows.isEmpty():
            return _verified(union_all(*final_buckets))


def _split_into_chunks(rows: DataFrame) -> DataFrame:
    chunks = _with_chunk_length(rows).withColumn("chunk", explode(lit([0, 1])))
    return chunks.withColumn("position", expr("chunk * q"))


def _grams(rows: DataFrame) -> DataFrame:
    """Pair each q-gram position with every chunk index that starts within one position of it."""
    return (
        _with_chunk_length(rows)
        .withColumn("position", expr("explode(sequence(0, length(rest) - q))"))
        .withColumn("chunk", explode(lit([0, 1])))
        .filter("abs(position - chunk * q) <= 1")
    )


def _with_chunk_length(rows: DataFrame) -> DataFrame:
    return rows.withColumn("q", expr("int((length(rest) - longer_by) DIV 2)"))


def _assign_buckets(rows: DataFrame) -> DataFrame:
    """Hash each row's chunk or q-gram into its ``bucket`` key and remove it from ``rest``."""
    return rows.selectExpr(
        "word",
        "chunked",
        "longer_by",
        "xxhash64(bucket, chunk, substr(rest, position + 1, q)) AS bucket",
        "concat(left(rest, position), substr(rest, position + q + 1)) AS rest",
    )


def _verified(rows: DataFrame) -> DataFrame:
    chunks = rows.filter("chunked").select("bucket", "word")
    grams = rows.filter("NOT chunked").selectExpr(
        "bucket", "word AS other", "longer_by"
    )
    pairs = chunks.join(grams, "bucket").filter("longer_by = 1 OR word < other")
    return pairs.filter(_is_one_edit_apart()).select("word", "other").distinct()


def _is_one_edit_apart() -> Column:
    char_matches = (
        "zip_with(split(word, ''), split(other, ''), (mine, theirs) -> mine <=> theirs)"
    )
    first_mismatch = f"int(array_position({char_matches}, false))"
    return expr(f"""
        if(length(other) <= {_MAX_LEVENSHTEIN_LENGTH},
           levenshtein(word, other) = 1,
           substr(word, {first_mismatch} + 1 - longer_by) = substr(other, {first_mismatch} + 1))
    """)
