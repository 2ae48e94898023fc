"""Text quality signals. Each is computed per row, so no text is shuffled."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shorecount.llm.columns import (
    count_matches,
    let,
    null_to_empty,
    index_range,
    extract_words,
)

REPEAT_WINDOW_WORDS = 5


def compute_signals(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 if it is null or has no words.

    - ``n_words`` and ``word_chars``: words and their total length in code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals`` and ``n_non_letters``: uppercase letters, and non-letter characters in words.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by five-word windows that occur more than once.
    """
    lines = F.filter(split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(parts: Column) -> Column:
        text_words = parts["words"]
        text_lines = parts["lines"]
        signals = {
            "n_words": size(text_words),
            "word_chars": length(array_join(text_words, "")),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_non_letters": count_matches(text, r"[^\p{L}\s\p{M}]"),
            "n_lines": size(text_lines),
            "n_dup_lines": size(text_lines) - size(array_distinct(text_lines)),
            "n_repeat_words": let(_window_hashes(text_words), _count_repeated_words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    return let(
        struct(extract_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _window_hashes(words: Column) -> Column:
    return transform(
        index_range(size(words) - REPEAT_WINDOW_WORDS + 1),
        lambda start: xxhash64(*(words[start + i] for i in range(REPEAT_WINDOW_WORDS))),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have none and skip the sort."""
    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            neighbours = (get(sorted_windows, index + step)["hash"] for step in (-1, 1))
            return window["hash"].isin(*neighbours)

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        # Count only words past the previous window's end; least() ignores the first window's null.
        increments = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(windows), find_repeated_starts), count_covered)
    )
