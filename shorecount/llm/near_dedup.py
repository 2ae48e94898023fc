"""Near-duplicate detection using min-max hash LSH, verified with exact Jaccard similarity.

1. Sketch every text in one pass. Documents with identical shingle sets share one representative.
2. Documents whose signatures match on a band share a bucket. Buckets with the same minimum id
   (the *anchor*) are merged into a *neighbourhood*, so a text that matches the same documents
   in many bands is shuffled only once.
3. Each task takes a bounded block of one neighbourhood, computes exact overlaps and returns a
   spanning forest of the similarity graph. Candidate pairs are never materialized as rows.
4. Multi-block neighbourhoods also need cross-block comparisons, except for those that ``crowds``
   can safely prune. If many comparisons remain, the members are first re-bucketed using more and
   longer bands.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from shorecount.llm.batches import to_list_array, slice_by_text_size
from shorecount.llm.columns import document_key, key_documents, null_to_empty
from shorecount.llm.crowds import SplitStrategy, assign_block, plan_comparisons
from shorecount.llm.shingles import TEXT_BYTES_PER_BATCH, ShingleSets
from shorecount.operators.spatial.graph import (
    connected_components,
    find_component_roots,
)
from shorecount.operators.tables.arrow import repartition_across_tasks
from shorecount.operators.tables.joins import (
    attach_group_totals,
    broadcast_if_few,
    join_parent,
)
from shorecount.session import checkpoint, stored

# Computing this many signature values for a text costs about as much as shuffling it.
_VALUES_PER_SHUFFLED_TEXT = 512

_VALUES_PER_BATCH = 1 << 22
_LINKS_PER_TASK = 500_000
_KEY = ["doc_id", "content"]
_SKETCH_SCHEMA = "doc_id bigint, content bigint, n_shingles bigint, digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose word shingle sets reach a Jaccard ``threshold``.

    A pair with similarity ``s`` is missed with probability at most ``(1 - s ** band_size) ** bands``:
    5 in a million at 0.8 with the defaults, and twice that in a re-bucketed neighbourhood. A block
    holds up to about ``block_bytes`` of text and ``block_documents`` documents; these limits bound
    task memory and never truncate the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    block_bytes: int = 2 << 20
    block_documents: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def with_band_size(self, band_size: int) -> "Similarity":
        """Return a copy with ``band_size`` and enough bands not to raise the false negative rate."""
        match_probability = min(self.threshold, 0.999)
        old, new = (
            math.log1p(-(match_probability**size))
            for size in (self.band_size, band_size)
        )
        return replace(
            self, band_size=band_size, bands=math.ceil(self.bands * old / new)
        )


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept with a null ``component_id``. Rows that share an id form one node with the edges of all
    their texts. Long texts are not truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    return _assign_components(documents, similarity).drop("content")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the full rows kept by ``near_duplicate_groups``, deduplicated by id and text."""
    decisions = _assign_components(documents, similarity).groupBy(
        struct(*_KEY).alias("key")
    )
    decisions = decisions.agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint(decisions.filter("NOT kept OR rows > 1"))

    keyed = key_documents(documents)
    result = join_parent(
        keyed, broadcast_if_few(affected.select("key")), ["key"], "left_anti"
    )
    duplicate_keys = affected.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        result = result.union(
            join_parent(keyed, duplicate_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return result.select("row.*")


def _assign_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    texts = documents.select(document_key(), null_to_empty("text").alias("text"))
    texts = texts.select(
        col("key.doc_id").cast("long").alias("doc_id"), "key.content", "text"
    )
    sketches = stored(_compute_sketches(texts, similarity), "sketches")

    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible.groupBy("digest").agg(
        F.min(struct(*_KEY)).alias("original"), F.count("*").alias("rows")
    )
    duplicates = checkpoint(
        join_parent(eligible, representatives.filter("rows > 1"), ["digest"], "inner")
        .filter(struct(*_KEY) != col("original"))
        .select(*_KEY, col("original.doc_id").alias("low"))
    )
    distinct = eligible.join(
        broadcast_if_few(duplicates.select(*_KEY)), _KEY, "left_anti"
    )

    links = _verify_links(_build_neighbourhoods(distinct), texts, similarity)
    roots = connected_components(
        links.union(duplicates.selectExpr("low", "doc_id AS high")), _LINKS_PER_TASK
    )
    return join_parent(
        sketches, roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
    ).selectExpr(
        *_KEY,
        "n_shingles",
        "nvl(root, doc_id) AS component_id",
        "nvl(root = doc_id, true) AS kept",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    max_rows = _VALUES_PER_BATCH // (similarity.bands * similarity.band_size) + 1

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            source.slice(i, max_rows)
            for source in batches
            for i in range(0, len(source), max_rows)
        )
        for batch in slice_by_text_size(slices, TEXT_BYTES_PER_BATCH):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            band_keys = shingle_sets.band_keys(similarity.bands, similarity.band_size)
            offsets = np.arange(len(batch) + 1) * similarity.bands
            yield (
                batch.select(_KEY)
                .append_column("n_shingles", pa.array(shingle_sets.sizes))
                .append_column("digest", pa.array(shingle_sets.digests()))
                .append_column("buckets", to_list_array(band_keys.reshape(-1), offsets))
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``(anchor, doc_id)`` rows such that any two ids in a bucket share an anchor."""
    entries = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("highest"))
        .filter("anchor < highest")
        .drop("highest")
    )
    members = join_parent(
        entries, broadcast_if_few(checkpoint(shared_buckets)), ["bucket"], "inner"
    )
    return checkpoint(members.select("anchor", "doc_id").distinct())


def _iter_longer_band_splits(similarity: Similarity) -> Iterator[SplitStrategy]:
    """Yield splits with increasingly long bands, reducing false positives without losing recall."""

    def rebucket(texts: DataFrame, refined: Similarity) -> DataFrame:
        texts = repartition_across_tasks(
            texts.withColumn("content", xxhash64("text")), *_KEY
        )
        return _build_neighbourhoods(
            stored(
                _compute_sketches(texts, refined).filter("n_shingles > 0"), "sketches"
            )
        )

    for multiplier in count(2):
        refined = similarity.with_band_size(multiplier * similarity.band_size)
        cost = refined.bands * refined.band_size / _VALUES_PER_SHUFFLED_TEXT
        yield SplitStrategy(cost, partial(rebucket, refined=refined))


def _verify_links(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(low, high)`` edges that span the verified matches within each neighbourhood."""
    candidate_ids = broadcast_if_few(checkpoint(members.select("doc_id").distinct()))
    texts = join_parent(
        texts.select("doc_id", "text"), candidate_ids, ["doc_id"], "left_semi"
    )
    texts = stored(texts.distinct(), "candidate-texts")

    # A member's load is the fraction of a block's capacity that it uses.
    byte_load = octet_length("text") / similarity.block_bytes
    load = greatest(byte_load, lit(1 / similarity.block_documents)).cast(
        "decimal(18, 8)"
    )
    loads = texts.groupBy("doc_id").agg(F.sum(load).alias("load"))
    num_blocks = ceil(F.sum("load")).cast("long").alias("blocks")
    members = checkpoint(
        attach_group_totals(members.join(loads, "doc_id"), ["anchor"], num_blocks)
    )

    intra_block_tasks = members.select(
        "anchor", "doc_id", assign_block(col("blocks")).alias("task")
    )
    links = checkpoint(_spanning_links(intra_block_tasks, texts, similarity))
    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return links
    roots = connected_components(links, _LINKS_PER_TASK)
    threshold = similarity.exact_threshold
    splits = _iter_longer_band_splits(similarity)
    cross_block_tasks = plan_comparisons(
        oversized, roots, texts, similarity.shingle_words, threshold, splits
    )
    return links.union(_spanning_links(cross_block_tasks, texts, similarity))


def _spanning_links(
    tasks: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Link each document to the minimum id in its component of verified matches, per task."""
    threshold = similarity.exact_threshold

    def link_block(members: pa.Table) -> pa.Table:
        members = members.sort_by("doc_id")
        shingle_sets = ShingleSets.of(
            members["text"].combine_chunks(), similarity.shingle_words
        )
        overlap = shingle_sets.overlaps().astype(np.int64)
        union = np.add.outer(shingle_sets.sizes, shingle_sets.sizes) - overlap
        adjacency = (overlap * threshold.denominator >= union * threshold.numerator) & (
            overlap > 0
        )
        ids = members["doc_id"].to_numpy()
        root_ids = ids[find_component_roots(len(ids), *np.nonzero(adjacency))]
        return pa.table({"low": root_ids, "high": ids}).filter(root_ids != ids)

    blocks = tasks.join(texts, "doc_id").groupBy("anchor", "task")
    return blocks.applyInArrow(link_block, "low bigint, high bigint")
