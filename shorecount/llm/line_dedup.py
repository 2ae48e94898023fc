"""Deduplicate sequences of lines across a corpus.

Each sliding window of consecutive lines is hashed. The first occurrence of a window is kept, and
all lines in later occurrences are removed. Duplicate detection shuffles only hashes and line
numbers, and map-side aggregation reduces a frequent window to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shorecount.llm.columns import document_key, key_documents, let, index_range
from shorecount.operators.tables.joins import join_parent

_WHITE_SPACE = " \t\x0b\x0c\r"


def cut_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``n_removed_lines`` and ``removed_spans``.

    Lines are split on ``\\n``, numbered from 0 and trimmed for comparison. Windows skip blank
    lines, so a text that is null or has too few non-blank lines is unchanged. Occurrences are
    ordered by ``doc_id`` (nulls first), then by line number. Rows with the same id and text are
    treated as one document; different texts with the same id are ordered by hash. Long texts are
    not truncated. Other columns are ignored, and empty input produces empty output.
    """
    text = col("row.text")
    spans = coalesce("spans", array())
    num_removed = aggregate(
        spans,
        lit(0),
        lambda acc, span: acc + span["last_line"] - span["first_line"] + 1,
    )
    return _with_duplicate_spans(
        documents.select("doc_id", "text"), window_size
    ).select(
        "row.doc_id",
        when(col("spans").isNull(), text)
        .otherwise(_remove_spans(text, spans))
        .alias("text"),
        num_removed.cast("long").alias("n_removed_lines"),
        spans.alias("removed_spans"),
    )


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate lines as in ``cut_repeated_lines`` and drop documents that become blank.

    All columns are preserved, and ``n_chars``, if present, is recomputed when the text changes.
    Documents with no removed lines are returned unchanged, even if their text is null or empty.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" in documents.columns:
            length = F.length(text).cast(documents.schema["n_chars"].dataType)
            row = row.withField("n_chars", length)
        return when(text.rlike(r"\S"), array(row))

    deduplicated = let(_remove_spans(col("row.text"), col("spans")), with_text)
    rows = when(col("spans").isNull(), array("row")).otherwise(deduplicated)
    return _with_duplicate_spans(documents, window_size).select(inline(rows))


def _with_duplicate_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each ``row`` with the ``spans`` of duplicate lines to remove, or null if none."""
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    windows = documents.select(document_key(), "text").select(
        "key", inline(_hash_line_windows(col("text"), window_size))
    )
    position = struct("key", "first_line")
    repeated_hashes = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = join_parent(windows, repeated_hashes, ["high", "low"], "inner").filter(
        position > col("first")
    )
    # A document has at most one window per line, so the set size is bounded by its line count.
    covered = sort_array(collect_set(struct("first_line", "last_line")))
    spans = duplicates.groupBy("key").agg(let(covered, _merge_spans).alias("spans"))
    return join_parent(key_documents(documents), spans, ["key"])


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each window's line range and hash. 128 bits avoid collisions among 10**12 windows."""
    numbered_lines = transform(
        split(text, "\n"),
        lambda line, line_number: struct(
            btrim(line, lit(_WHITE_SPACE)).alias("content"), line_number.alias("number")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            contents = [
                lines[start + offset]["content"] for offset in range(window_size)
            ]
            return struct(
                xxhash64(lit(1), *contents).alias("high"),
                xxhash64(lit(2), *contents).alias("low"),
                lines[start]["number"].alias("first_line"),
                lines[start + window_size - 1]["number"].alias("last_line"),
            )

        return transform(index_range(size(lines) - window_size + 1), hash_window)

    return let(
        F.filter(numbered_lines, lambda line: line["content"] != ""), build_windows
    )


def _merge_spans(covered: Column) -> Column:
    """Merge sorted line ranges that overlap or are adjacent."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["first_line"] > earlier["last_line"] + 1, lit(True))

    span_starts = F.filter(
        covered, lambda window, index: has_gap(get(covered, index - 1), window)
    )
    span_ends = F.filter(
        covered, lambda window, index: has_gap(window, get(covered, index + 1))
    )
    return zip_with(
        span_starts,
        span_ends,
        lambda start, end: start.withField("last_line", end["last_line"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` without the lines covered by ``spans``."""

    def join_remaining_lines(lines: Column) -> Column:
        def lines_in_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["last_line"] + 1, lit(0))
            stop = coalesce(get(spans, index)["first_line"], size(lines))
            return transform(
                index_range(stop - start), lambda offset: lines[start + offset]
            )

        return array_join(
            flatten(transform(index_range(size(spans) + 1), lines_in_gap)), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
