"""Mix sources to target weights by upsampling or downsampling whole documents.

A source's target divided by its size is the sampling rate for each of its documents. The integer
part gives the base number of copies, and pivotal rounding selects the documents that get an extra
one. With independent Bernoulli sampling, the deviation from the target would grow with source
size; here it is at most half of one document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shorecount.llm.columns import document_key, key_documents, word_count
from shorecount.llm.pivotal import pivotal_sample
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.operators.tables.quantiles import with_running_weight
from shorecount.session import checkpoint


@dataclass(frozen=True)
class MixBudget:
    """A budget of ``scale`` times the corpus word count, capped at ``most_epochs`` per source.

    With ``unbiased``, even single-document sources meet their targets in expectation, but a source
    can deviate from its target by a whole document instead of half.
    """

    scale: float = 1.5
    most_epochs: float = 2.0
    unbiased: bool = False

    def __post_init__(self) -> None:
        if self.scale < 0 or self.most_epochs < 0:
            raise ValueError("scale and most_epochs can't be negative")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order (nulls last)."""
    sort_key = struct(col("source").isNull().alias("missing"), "source").alias("value")
    ranked = with_running_weight(
        documents.select(sort_key, lit(1).alias("weight")).distinct(), []
    )
    index = ((col("running_weight") - 1) % len(weights)).cast("int")
    return ranked.select(
        "value.source", lit([float(w) for w in weights])[index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``size`` in words, source size and ``target``, ``taken`` and ``copies``.

    The budget is allocated in proportion to the ``(source, weight)`` rows, and any excess over a
    source's cap is redistributed the same way. Null is treated as a regular source. A source with
    no positive weight gets no allocation, and one with several weights uses the maximum. Documents
    with no words get zero copies. Rows with the same id, source and text get the same copy count,
    so they act as one document of their combined size. Long documents are never split. Ids may be
    null, other columns are ignored, and either input may be empty.
    """
    plan = _build_plan(documents, weights, budget, seed)
    return plan.withColumn("repeat", explode(sequence(lit(1), "rows"))).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: MixBudget = MixBudget(),
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``plan_mix``."""
    copy_counts = (
        _build_plan(documents, weights, budget, seed)
        .filter("copies > 0")
        .select("key", "copies")
    )
    sampled = join_parent(
        key_documents(documents, "source"), copy_counts, ["key"], "inner"
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def compute_source_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` rows. Checkpoint the input first.

    Each iteration raises the words per unit of weight to redistribute the excess from newly capped
    sources. This is Newton's method on a concave piecewise linear function: every iteration either
    caps another source or is the last.
    """
    cap = col("source_size") * budget.most_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_budget = F.sum("source_size") * budget.scale - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_estimate


def _build_plan(
    documents: DataFrame, weights: DataFrame, budget: MixBudget, seed: int
) -> DataFrame:
    """Return one row per ``key``, with its input row count (``rows``) and ``copies`` per row."""
    doc_sizes = documents.select(
        document_key("source"), "source", word_count("text").alias("size")
    )
    doc_sizes = checkpoint(
        doc_sizes.groupBy("key", "source", "size").agg(count("*").alias("rows"))
    )

    source_sizes = doc_sizes.groupBy("source").agg(
        expr("sum(size * rows) AS source_size")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        join_parent(source_sizes, max_weights, ["source"]).fillna({"weight": 0.0})
    )
    targets = broadcast_if_few(compute_source_targets(sources, budget))

    sampling_rate = when(
        col("size") > 0, try_divide("target", "source_size")
    ).otherwise(0.0)
    doc_rates = join_parent(doc_sizes, targets, ["source"]).withColumn(
        "due", sampling_rate
    )
    fractional_rates = doc_rates.filter("due % 1 > 0").selectExpr(
        "source AS stratum", "key", "size * rows AS size", "due % 1 AS chance"
    )
    extra_copies = pivotal_sample(
        fractional_rates, seed, unbiased=budget.unbiased
    ).withColumn("extra", lit(1))
    copies = expr("int(floor(due)) + nvl(extra, 0)")
    return doc_rates.join(extra_copies, "key", "left").withColumn("copies", copies)
