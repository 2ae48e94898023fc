"""Prune and plan pairwise comparisons in oversized neighbourhoods of similar documents.

Comparing all pairs of blocks takes quadratic work. Three exact pruning rules remove most of it.
Here a shingle is *shared* if it occurs in documents of at least two groups, and otherwise *private*.

- Members of the largest group are already connected, which handles large numbers of duplicates.
- A text with ``c`` shared and ``p`` private shingles has similarity at most ``c / (c + p)`` to any
  text of another group. If that is below the threshold, it needs no comparisons.
- Two texts have similarity at most ``c / (c + 2 * p)``, using the one with fewer private shingles.
  Texts whose bound is below the threshold are *distant* and need not be compared with each other.

The last two rules handle large numbers of pages that fill one template with different content.

Pages assembled from boilerplate phrases have almost no private shingles. They are split into
progressively finer neighbourhoods for as long as splitting costs less than comparing would.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, expr, lit, pmod, xxhash64

from shorecount.llm.batches import to_list_array, slice_by_text_size
from shorecount.llm.columns import index_range
from shorecount.llm.shingles import TEXT_BYTES_PER_BATCH, ShingleSets
from shorecount.operators.tables.joins import (
    attach_group_totals,
    broadcast_if_few,
    join_parent,
)
from shorecount.session import checkpoint

# With at most this many blocks outside the largest group, comparing costs less than pruning.
_SMALL_BLOCK_COUNT = 3


class SplitStrategy(NamedTuple):
    """A strategy for splitting texts into finer ``neighbourhoods`` of ``(anchor, doc_id)`` rows.

    Its cost is equivalent to shuffling each text to ``price`` tasks.
    """

    price: float
    neighbourhoods: Callable[[DataFrame], DataFrame]


def assign_block(n_blocks: Column) -> Column:
    """Hash each member ``(anchor, doc_id)`` to one of ``n_blocks`` blocks."""
    return pmod(xxhash64("anchor", "doc_id"), n_blocks)


def plan_comparisons(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    strategies: Iterable[SplitStrategy] = (),
) -> DataFrame:
    """Return ``(anchor, doc_id, task)`` rows; neighbours that could link two groups share a task.

    ``members`` has rows ``(anchor, doc_id, load)``, where the load is a fraction of a block, and
    ``roots`` has the current groups as ``(node, root)``. ``strategies`` must be in ascending order
    of ``price``. Each task receives at most about two blocks.
    """
    with_roots = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.selectExpr(
        "anchor", "doc_id", "load", "nvl(root, doc_id) AS root"
    )
    unresolved = _find_unresolved_neighbourhoods(with_roots)

    large = unresolved.filter(col("fringe") > _SMALL_BLOCK_COUNT)
    small = unresolved.filter(col("fringe") <= _SMALL_BLOCK_COUNT).withColumn(
        "distant", lit(False)
    )
    if large.isEmpty():
        return _build_block_pairs(_split_into_blocks(small))
    texts_with_roots = texts.join(large.select("doc_id", "root").distinct(), "doc_id")
    candidates = large.join(
        _filter_candidates(texts_with_roots, shingle_words, threshold), "doc_id"
    )
    return _build_block_pairs(
        _choose_cheapest_blocks(
            checkpoint(small.unionByName(candidates)), texts, strategies
        )
    )


def _find_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep multi-group neighbourhoods; add the ``largest`` group and remaining load, ``fringe``."""
    members = checkpoint(members)
    groups = members.groupBy("anchor", "root").agg(F.sum("load").alias("load"))
    stats = groups.groupBy("anchor").agg(
        expr("max(struct(load, root)).root AS largest"),
        expr("sum(load) - max(load) AS fringe"),
        expr("sum(load) <= 1 AS fits"),
    )
    return checkpoint(
        join_parent(members, stats.filter("fringe > 0"), ["anchor"], "inner")
    )


def _choose_cheapest_blocks(
    members: DataFrame, texts: DataFrame, strategies: Iterable[SplitStrategy]
) -> DataFrame:
    """Return blocks for the current neighbourhoods, or for finer ones that shuffle fewer rows."""
    best_blocks = _split_into_blocks(members)
    shuffle_rows = _estimate_shuffle_rows(best_blocks)
    if shuffle_rows <= _SMALL_BLOCK_COUNT * members.count():
        return best_blocks
    distant = bool_and("distant").alias("distant")
    documents = checkpoint(members.groupBy("doc_id", "load", "root").agg(distant))
    texts = texts.join(documents, "doc_id", "left_semi")
    n_documents = documents.count()
    for strategy in strategies:
        if strategy.price * n_documents >= shuffle_rows:
            break
        finer_blocks = _split_into_blocks(
            _find_unresolved_neighbourhoods(
                strategy.neighbourhoods(texts).join(documents, "doc_id")
            )
        )
        if (finer_shuffle_rows := _estimate_shuffle_rows(finer_blocks)) < shuffle_rows:
            best_blocks = finer_blocks
            shuffle_rows = finer_shuffle_rows
    return best_blocks


def _estimate_shuffle_rows(blocks: DataFrame) -> int:
    """Return the total number of texts that would be shuffled to the comparison tasks."""
    return blocks.agg(F.sum("partners")).first()[0] or 0


def _filter_candidates(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each ``doc_id`` whose text could link to another ``root``, with a ``distant`` flag."""
    passthrough_cols = ["doc_id", "root", "content"]

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_size(batches, TEXT_BYTES_PER_BATCH):
            sets = ShingleSets.of(batch["text"], shingle_words)
            yield (
                batch.select(passthrough_cols)
                .append_column("size", pa.array(sets.sizes))
                .append_column(
                    "shingles", to_list_array(sets.hashes.view(np.int64), sets.bounds)
                )
            )

    shingle_sets = texts.withColumn("content", xxhash64("text")).mapInArrow(
        compute_shingles,
        "doc_id bigint, root bigint, content bigint, size bigint, shingles array<bigint>",
    )
    doc_shingles = shingle_sets.select(
        *passthrough_cols, "size", explode("shingles").alias("shingle")
    )
    shared = doc_shingles.groupBy("shingle").agg(
        expr("min(root) < max(root) AS contested")
    )
    shared = broadcast_if_few(checkpoint(shared.filter("contested").select("shingle")))

    def meets_threshold(intersection: Column, union: Column) -> Column:
        return intersection * threshold.denominator >= union * threshold.numerator

    n_shared = col("count")
    n_shingles = col("size")
    return (
        join_parent(doc_shingles, shared, ["shingle"], "left_semi")
        .groupBy("doc_id", "content", "size")
        .count()
        .filter(meets_threshold(n_shared, n_shingles))
        .groupBy("doc_id")
        .agg(
            bool_and(~meets_threshold(n_shared, 2 * n_shingles - n_shared)).alias(
                "distant"
            )
        )
    )


def _split_into_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a ``block``, paired with all but the ``skipped`` blocks from ``start`` on.

    Two blocks need no comparison if both are distant or both belong to the largest group. A
    neighbourhood that ``fits`` in one block is not split.
    """
    kinds = ("near", "far", "core")
    kind = expr(
        "if(fits, 'near', if(root = largest, 'core', if(distant, 'far', 'near')))"
    )
    block_counts = [
        expr(f"bigint(ceil(sum(if(kind = '{k}', load, 0)))) AS {k}") for k in kinds
    ]
    with_counts = attach_group_totals(
        members.withColumn("kind", kind), ["anchor"], *block_counts
    )

    # Blocks are numbered consecutively by kind. Only near blocks are paired with their own kind.
    with_ranges = with_counts.selectExpr(
        "anchor",
        "doc_id",
        "kind",
        "near + far + core AS total",
        "CASE kind WHEN 'near' THEN 0 WHEN 'far' THEN near ELSE near + far END AS start",
        "CASE kind WHEN 'near' THEN near WHEN 'far' THEN far ELSE core END AS own",
    )
    return (
        with_ranges.withColumn("block", col("start") + assign_block(col("own")))
        .withColumn("skipped", expr("if(kind = 'near', 0, own)"))
        .withColumn("partners", expr("total - skipped"))
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Assign a ``task`` to each pair of blocks that must be compared."""
    return (
        blocks.withColumn("place", explode(index_range(col("partners"))))
        .withColumn("partner", expr("if(place < start, place, place + skipped)"))
        .withColumn(
            "task", expr("least(block, partner) * total + greatest(block, partner)")
        )
        .select("anchor", "doc_id", "task")
    )
