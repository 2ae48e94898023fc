"""Small test corpora. All data is synthetic."""

import random
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shorecount.llm.inputs import SCHEMAS
from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n\n\n",
    "one",
    "ONE",
    "Éa\u00a0b\u2003c\x1cd\x85e İ ß 😀\x00 <|endoftext|>",
    "to to to to to to to to to to to to",
    "a b\r\na b\r\n a b\na b\na b",
]

# Names the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "key row content spans size rows weight target copies kept stratum levels join_key bar term "
    "host path rule verdict page slice position section part shard score bits count form token vote"
).split() + ["dotted.name"]


def random_text(
    seed: int, num_words: int = 60, line_words: int = 12, letters: str = "aeinorstlu"
) -> str:
    """Generate lines of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    with_defaults = [
        (*row, "en", "web")[:3] + (*row[3:], "web")[:1] for row in map(tuple, rows)
    ]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return table(spark, SCHEMAS["documents"], with_lengths)


def make_edge_case_rows() -> list[tuple]:
    """Build document rows with nulls in every column, duplicate rows and IDs, and one very long text."""
    rows = [(100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, random_text(1), "en", "a"),
        (None, random_text(2), "en", "a"),
        (None, None, None, None),
    ]
    rows += [(7, random_text(3), "en", "b")] * 2 + [
        (8, random_text(4), "en", "b"),
        (8, random_text(5), "de", "a"),
    ]
    return [
        *rows,
        (-(2**63), random_text(6), "en", "a"),
        (2**63 - 1, random_text(7, 60_000), "en", "b"),
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a column for each name the operators use, to test for name collisions."""
    return rows.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def spark_hash(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of little-endian encoded values, as an unsigned integer."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]
