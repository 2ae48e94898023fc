"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

Repeats form intervals in the sorted order of all suffixes. Each shard of the text sorts only its
own suffixes to build a Burrows-Wheeler transform. The transforms are then merged by refining their
interleave, which also yields the common prefixes and therefore the intervals.

Merging all shards at once would not fit in one task, so the text is split into segments by anchors
(see ``anchors``), and the anchors are hash-partitioned into *families* of bounded size. Identical
windows always have the same anchor, so no interval spans two families and each family's shards can
be merged independently. Three optimizations reduce data size and skew without changing the result:

- A segment whose anchor is unique has nothing to merge with and is filtered out.
- Segments are deduplicated by a 128-bit hash and stored once in a shard, with a copy count.
- A hot anchor, one with too many distinct segments, is split again using longer anchors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from shorecount.llm import burrows_wheeler
from shorecount.llm.anchors import split_into_segments
from shorecount.llm.batches import sizes_to_offsets
from shorecount.llm.columns import (
    document_key,
    key_documents,
    let,
    null_to_empty,
    index_range,
)
from shorecount.operators.tables.joins import join_parent
from shorecount.session import releasing_shuffles, stored

_SEGMENT_KEY = ["anchor", "digest"]
_SHARD_SCHEMA = (
    "family long, transform binary, "
    "segments array<struct<anchor long, digest long, copies long, length int>>"
)
_SPAN_SCHEMA = "anchor long, digest long, first int, after int"

# An anchor is hot (the ``crowded`` column) if its segments would fill more than this many families.
_FAMILIES_PER_HOT_ANCHOR = 4


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for the minimum repeat length and the amount of text processed per task."""

    shortest_bytes: int = 200
    shard_bytes: int = 2**16
    shards_per_merge: int = 4

    def __post_init__(self) -> None:
        if min(self.shortest_bytes, self.shard_bytes, self.shards_per_merge) < 1:
            raise ValueError("lengths and sizes must be positive")

    @property
    def family_bytes(self) -> int:
        """The target number of text bytes per merge."""
        return self.shard_bytes * self.shards_per_merge


def cut_repeats(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed_spans`` and remaining bytes (``kept``).

    A UTF-8 byte is removed if it is part of a substring of length ``shortest_bytes`` that also
    starts at another position, in the same text or a different one. All occurrences are removed,
    including the first, so no tie-breaking is needed and duplicate rows are treated like any other
    copy. Substrings never cross text boundaries. Spans are maximal, sorted, half-open intervals
    ``[start, stop)``.

    Null texts are treated as empty, and very long texts are distributed across tasks. IDs may be
    null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    data = _to_bytes("row.text")
    spans = coalesce("spans", array())
    return _with_duplicate_spans(documents.select("doc_id", "text"), config).select(
        "row.doc_id",
        octet_length(data).cast("long").alias("n_bytes"),
        spans.alias("removed_spans"),
        _remove_spans(data, spans).cast("binary").alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the same spans as ``cut_repeats`` from each text, expanded to character boundaries.

    All rows and columns are preserved. If present, ``n_chars`` is recomputed for modified texts.
    Documents without repeats are returned unchanged, including those with null text.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" not in documents.columns:
            return row
        return row.withField(
            "n_chars", length(text).cast(documents.schema["n_chars"].dataType)
        )

    def deduplicate_text(data: Column) -> Column:
        expanded_spans = F.transform(
            "spans", lambda span: _expand_to_char_boundaries(data, span)
        )
        return let(
            let(expanded_spans, lambda spans: _remove_spans(data, spans)), with_text
        )

    row = when(col("spans").isNull(), col("row")).otherwise(
        let(_to_bytes("row.text"), deduplicate_text)
    )
    return _with_duplicate_spans(documents, config).select(inline(array(row)))


def _with_duplicate_spans(documents: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return each ``row`` with the ``spans`` to remove from it, or null if there are none."""
    texts = documents.select(
        document_key(),
        lit(1).cast("long").alias("copies"),
        _to_bytes("text").alias("text"),
    )
    with releasing_shuffles(documents.sparkSession):
        raw_spans = _find_repeated_spans(
            texts, config, slack=config.shortest_bytes * 3 // 4
        )
        # A text has at most one span per byte, so the collected set is bounded by the text length.
        sorted_spans = sort_array(collect_set(struct("start", "stop")))
        spans = stored(
            raw_spans.groupBy("key").agg(
                let(sorted_spans, _merge_spans).alias("spans")
            ),
            "spans",
        )
    return join_parent(key_documents(documents), spans, ["key"])


def _find_repeated_spans(
    texts: DataFrame, config: RepeatConfig, slack: int
) -> DataFrame:
    """Return ``key, start, stop`` for each run of repeated windows in ``(key, copies, text)`` rows.

    Anchors are ``slack`` bytes shorter than windows. With zero slack, each anchor has exactly one
    distinct segment.
    """
    window = config.shortest_bytes
    segments = stored(split_into_segments(texts, window, window - slack), "segments")
    repeated_anchors = (
        segments.groupBy("anchor").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    segments = stored(
        join_parent(segments, repeated_anchors, ["anchor"], "left_semi"), "segments"
    )
    deduped = stored(_deduplicate_segments(segments, texts, config), "segments")

    is_hot = col("crowded") & lit(slack > 0)
    sizes = dict(deduped.groupBy(is_hot).agg(F.sum("length")).collect())
    spans = _merge_families(deduped.filter(~is_hot), sizes.get(False, 0), config)
    if True in sizes:
        hot_segments = deduped.filter(is_hot).select(
            struct(*_SEGMENT_KEY).alias("key"), "copies", "text"
        )
        hot_spans = _find_repeated_spans(hot_segments, config, slack // 8)
        spans = spans.union(hot_spans.select("key.*", "start", "stop"))
    return join_parent(segments, spans, _SEGMENT_KEY, "inner").selectExpr(
        "key", "start + first AS start", "start + after AS stop"
    )


def _deduplicate_segments(
    segments: DataFrame, texts: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Return distinct segments with their ``copies``, ``text`` and hot-anchor flag ``crowded``."""
    deduped = segments.groupBy(*_SEGMENT_KEY, "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("place")
    )
    deduped = stored(deduped, "segments")
    is_hot = (F.sum("length") > _FAMILIES_PER_HOT_ANCHOR * config.family_bytes).alias(
        "crowded"
    )
    segment_struct = struct(*_SEGMENT_KEY, "copies", "length", "crowded", "place.start")
    segments_by_text = (
        join_parent(deduped, deduped.groupBy("anchor").agg(is_hot), ["anchor"])
        .groupBy("place.key")
        .agg(collect_list(segment_struct).alias("wanted"))
    )
    return (
        segments_by_text.join(texts.select("key", "text"), "key")
        .dropDuplicates(["key"])
        .select("text", inline("wanted"))
        .selectExpr("* EXCEPT (text, start)", "substr(text, start + 1, length) AS text")
    )


def _merge_families(segments: DataFrame, size: int, config: RepeatConfig) -> DataFrame:
    """Find each run of repeated windows in ``segments``, whose total length is ``size`` bytes."""
    family = pmod("anchor", lit(size // config.family_bytes + 1))
    shard = pmod(xxhash64("digest"), lit(config.shards_per_merge))
    return (
        segments.withColumns({"family": family, "shard": shard})
        .groupBy("family", "shard")
        .applyInArrow(_transform_shard, _SHARD_SCHEMA)
        .groupBy("family")
        .applyInArrow(
            lambda shards: _merge_shards(shards, config.shortest_bytes), _SPAN_SCHEMA
        )
    )


def _transform_shard(shard: pa.Table) -> pa.Table:
    transform = burrows_wheeler.transform(shard["text"].to_pylist())
    segments = (
        shard.select([*_SEGMENT_KEY, "copies", "length"])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "family": shard["family"][:1],
            "transform": [transform.tobytes()],
            "segments": pa.ListArray.from_arrays([0, len(shard)], segments),
        }
    )


def _merge_shards(family: pa.Table, window: int) -> pa.Table:
    transforms = family["transform"].to_pylist()
    shards = burrows_wheeler.BwtShards(
        [np.frombuffer(t, burrows_wheeler.SYMBOL) for t in transforms]
    )
    segments = pa.Table.from_struct_array(pc.list_flatten(family["segments"]))
    segment_ids, suffix_lengths = shards.repeats(window, segments["copies"].to_numpy())

    # Find runs of repeated windows in one flat mask, with a gap after each segment as a separator.
    bounds = sizes_to_offsets(segments["length"].to_numpy() + 1)
    is_repeated = np.zeros(bounds[-1], bool)
    is_repeated[bounds[segment_ids + 1] - 1 - suffix_lengths] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    run_segment_ids = np.searchsorted(bounds, starts, "right") - 1
    return (
        segments.select(_SEGMENT_KEY)
        .take(run_segment_ids)
        .append_column("first", pa.array(starts - bounds[run_segment_ids], pa.int32()))
        .append_column(
            "after", pa.array(stops - bounds[run_segment_ids] + window - 1, pa.int32())
        )
    )


def _to_bytes(text: str) -> Column:
    return null_to_empty(text).cast("binary")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. As runs of equal-length windows, they never nest."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later["start"] > earlier["stop"], lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into a string, which may be invalid UTF-8."""

    def concat_gaps(text_bytes: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["stop"], lit(0))
            stop = coalesce(get(spans, index)["start"], octet_length(text_bytes))
            return substring(text_bytes, start + 1, stop - start).cast("string")

        return array_join(F.transform(index_range(F.size(spans) + 1), extract_gap), "")

    return let(data, concat_gaps)


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    def align(offset: Column, direction: int) -> Column:
        candidates = F.transform(
            lit([0, 1, 2, 3]), lambda delta: offset + direction * delta
        )
        char_starts = F.filter(
            candidates,
            lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
        )
        return coalesce(get(char_starts, 0), offset)

    return struct(
        align(span["start"], -1).alias("start"), align(span["stop"], 1).alias("stop")
    )
