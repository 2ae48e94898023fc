"""Group rare spelling variants of a word under its common spelling.

    variants = group_variants(extract_letter_runs(documents))

Word counts are partially aggregated in each task before the shuffle. All later steps operate on the
vocabulary, where a word has a bounded number of neighbours regardless of its frequency.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
    zeroifnull,
)

from shorecount.llm.columns import ascii_lower
from shorecount.llm.one_edit import find_one_edit_pairs
from shorecount.operators.tables.joins import join_parent
from shorecount.session import stored

# Uppercase and lowercase ASCII letters, plus the accented letters of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingConfig:
    """Minimum word length, occurrence count and frequency ratio of a form to its variants."""

    shortest: int = 6
    fewest: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.shortest < 1 or self.dominance <= 1:
            raise ValueError(
                "words need a code point, and a form must outnumber its variants"
            )


def extract_letter_runs(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return one ``(doc_id, word)`` row per maximal run of letters, with ASCII letters lowercased.

    Null texts produce no rows, very long texts are processed in full, and duplicate input rows
    produce duplicate output.
    """
    runs = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    is_ascii = length("run") == octet_length("run")
    word = when(is_ascii, lower("run")).otherwise(ascii_lower("run"))
    return documents.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return the vocabulary of the ``word`` column as ``word, form, root, n, n_near, form_n``.

    A word occurs ``n`` times and has ``n_near`` neighbours at edit distance 1. Its ``form`` is the
    most frequent neighbour, with ties broken by code-point order, if that neighbour meets the
    ``dominance`` ratio. Otherwise ``form`` and ``form_n`` are null. Following ``form`` transitively
    gives the ``root``, which identifies the word's group.

    Every row counts as an occurrence, including duplicates. Null and empty words are skipped, very
    long words are compared in full, and other columns are ignored. Empty input gives empty output.
    """
    candidates = occurrences.select("word").filter(length("word") >= config.shortest)
    counts = candidates.groupBy("word").agg(count("*").alias("n"))
    vocabulary = stored(counts.filter(col("n") >= config.fewest), "words")

    symmetric_pairs = find_one_edit_pairs(vocabulary).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    neighbour_stats = (
        symmetric_pairs.join(
            vocabulary.selectExpr("word AS other", "n AS other_n"), "other"
        )
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-other_n, other, other_n)) AS best"),
        )
    )
    form = when(col("best.other_n") >= config.dominance * col("n"), col("best"))
    variants = vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        form["other"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["other_n"].alias("form_n"),
    )
    variants = stored(variants, "variants")
    return variants.join(_resolve_roots(variants), "word", "left").selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find the root of each word with a form by pointer jumping, doubling the hops each round."""
    roots = variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS beyond")
        joined = stored(join_parent(roots, next_hops, ["root"]), "roots")
        roots = joined.selectExpr("word", "nvl(beyond, root) AS root")
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return roots
