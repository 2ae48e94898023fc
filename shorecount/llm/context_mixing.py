"""Score texts in bits per byte with a context-mixing model trained on the corpus.

Training scans the texts once to build an n-gram frequency table, which supplies the bit predictors'
counts. The mixer is then trained online on each shard of that table: it predicts every gram from
leave-one-out counts, as if that occurrence had come last, and learns from the error. The per-shard
mixers are averaged.

During scoring, the match predictors in ``recall`` adapt to the current text, so a repeated passage
costs less. No state carries over between texts, so each score depends only on its own text.
Finally, the predictor in ``phrases`` lowers the cost of passages repeated in the training texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shorecount.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    slice_by_text_size,
    normalize_texts,
)
from shorecount.llm.bit_counts import (
    predict_grams,
    predict_training_grams,
    count_suffixes,
    unpack_predictions,
)
from shorecount.llm.bit_models import COST_STEP, ContextPredictors, Mixer
from shorecount.llm.columns import null_to_empty
from shorecount.llm.grams import (
    GramBatch,
    hash_to_buckets,
    iter_gram_batches,
    count_grams_per_text,
)
from shorecount.llm.phrases import (
    Phrases,
    predict_next_phrases,
    split_phrases,
    bits_saved,
    with_prediction,
)
from shorecount.llm.recall import predict_matches, compute_bit_savings
from shorecount.llm.unigram import most_frequent
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import stored

_TEXT_BYTES_PER_BATCH = 2 << 20
_GRAMS_PER_SHARD = 500_000
_MAX_BROADCAST_GRAMS = 1 << 20
_CACHE_BITS = 21
_GRAMS_PER_STEP = 128
_GRAMS_PER_CALL = 4096
_PHRASE_KEY = ["place", "phrase"]
_PARTIAL_SCORE_SCHEMA = """
    n_bytes bigint, bits double, phrase bigint, context bigint, digest bigint,
    gram bigint, times bigint,
    guesses array<bigint>, outcomes array<tinyint>, costs array<float>, unpriced array<bigint>
"""


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the mixer's ``parameters``, and stored tables that grow with the corpus.

    ``counts`` holds the output of ``count_suffixes``, ``known`` the predictions for every training
    gram, and ``sequels`` the output of ``predict_next_phrases``.
    """

    contexts: ContextPredictors
    counts: DataFrame
    known: DataFrame
    sequels: DataFrame
    parameters: np.ndarray
    words_only: bool

    def cost_table(self, grams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with the ``cost`` of its byte in bits."""
        return _compute_gram_costs(
            predict_grams(grams, self.counts, self.contexts.orders), self
        )

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the bit cost of each gram's byte for a local array. Each call runs Spark jobs."""
        keys = grams.astype(np.int64)
        grams_df = self.counts.sparkSession.createDataFrame(
            pa.table({"gram": np.unique(keys)})
        )
        return _lookup_costs(keys, *_collect_sorted_costs(self.cost_table(grams_df)))


class _CostCache:
    """A direct-mapped cache of recent lookups in the broadcast cost table."""

    def __init__(self, broadcast_costs: Broadcast) -> None:
        self._common = broadcast_costs.value
        self._grams = np.zeros(1 << _CACHE_BITS, np.uint64)
        self._costs = np.full(len(self._grams), self._search(self._grams[:1])[0])

    def _search(self, grams: np.ndarray) -> np.ndarray:
        return _lookup_costs(grams.view(np.int64), *self._common)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Return gram costs (NaN if not broadcast), searching the table only on cache misses."""
        slots = hash_to_buckets(grams, _CACHE_BITS)
        costs = self._costs.take(slots)
        misses = np.flatnonzero(self._grams.take(slots) != grams)
        encoded = pa.array(grams[misses]).dictionary_encode()
        new_grams = encoded.dictionary.to_numpy()
        new_costs = self._search(new_grams)
        slots = hash_to_buckets(new_grams, _CACHE_BITS)
        costs[misses] = new_costs[encoded.indices.to_numpy()]

        self._grams[slots] = new_grams
        is_cached = self._grams[slots] == new_grams
        self._costs[slots[is_cached]] = new_costs[is_cached]
        return costs


def train_model(
    documents: DataFrame,
    contexts: ContextPredictors = ContextPredictors(),
    words_only: bool = False,
) -> ContextMixingModel:
    """Train on the UTF-8 bytes of every ``text``, treating null as empty and counting duplicates.

    With ``words_only``, each text is normalized to its words, ASCII-lowercased and separated by
    single spaces. The result does not depend on the input partitioning. A model trained on empty
    input assigns eight bits to every byte.
    """
    orders = contexts.orders
    frequencies = stored(
        _count_grams_and_phrases(documents, orders[-1], words_only), "sightings"
    )
    grams = frequencies.where("context IS NULL").selectExpr("item AS gram", "times")
    counts = stored(count_suffixes(grams, orders), "counts")
    predictions = stored(predict_training_grams(counts, orders), "grams")
    pairs = frequencies.where(col("context").isNotNull() & lit(contexts.phrases))
    next_phrases = stored(
        predict_next_phrases(pairs.withColumnRenamed("item", "digest")), "sequels"
    )
    parameters = _train_mixer(predictions, len(orders))
    return ContextMixingModel(
        contexts, counts, predictions, next_phrases, parameters, words_only
    )


def score_texts(
    documents: DataFrame,
    model: ContextMixingModel,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carried`` columns with ``n_bytes``, ``bits``, ``bits_per_byte`` and ``score``.

    ``score`` is the log10 probability of the text and its terminator, which adds one to
    ``n_bytes``. Null text is scored as empty. Each input row produces one output row, and identical
    texts score the same. Very long texts are scored in full, but match state resets every 256 KB.

    The costs of frequent grams are broadcast, which keeps most of the text out of the shuffle. The
    remaining grams are joined to the full counts table, so no context is lost.
    """
    frequent = most_frequent(model.known, "times", 2**model.contexts.table_bits)
    broadcast_costs = documents.sparkSession.sparkContext.broadcast(
        _collect_sorted_costs(_compute_gram_costs(frequent, model))
    )
    rows = documents.select(
        monotonically_increasing_id().alias("place"),
        struct(*carried).alias("row"),
        null_to_empty("text").alias("text"),
    )
    partial_scores = stored(
        _compute_partial_scores(
            rows, broadcast_costs, model.contexts, model.words_only
        ),
        "tallies",
    )
    remainder = _score_remainder(partial_scores, model)
    totals = (
        partial_scores.where("n_bytes IS NOT NULL")
        .join(remainder, "place", "left")
        .orderBy("place")
    )
    return totals.withColumn("bits", expr("bits + nvl(rest, 0)")).select(
        "row.*",
        "n_bytes",
        "bits",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("score"),
    )


def _count_grams_and_phrases(
    documents: DataFrame, order: int, words_only: bool
) -> DataFrame:
    """Count the ``times`` each ``item`` occurs: a gram, or a phrase following a ``context``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = None
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            texts = normalize_texts(batch["text"]) if words_only else batch["text"]
            for gram_batch in iter_gram_batches(texts, order):
                _, contexts, digests = split_phrases(gram_batch).pairs()
                yield pa.record_batch(
                    [contexts, digests, np.ones_like(digests)], column_names
                )
                batch_counts = np.unique(
                    gram_batch.grams.view(np.int64), return_counts=True
                )
                buffered = (
                    _merge_counts(buffered, batch_counts) if buffered else batch_counts
                )
                if len(buffered[0]) > _MAX_BROADCAST_GRAMS:
                    yield to_count_batch(*buffered)
                    buffered = None
        if buffered:
            yield to_count_batch(*buffered)

    def to_count_batch(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.nulls(len(grams), pa.int64()), grams, counts], column_names
        )

    column_names = ["context", "item", "times"]
    rows = documents.select(null_to_empty("text").alias("text"))
    partial_counts = rows.mapInArrow(
        count_batches, "context bigint, item bigint, times bigint"
    )
    return partial_counts.groupBy("context", "item").agg(F.sum("times").alias("times"))


def _merge_counts(
    *tables: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(column) for column in zip(*tables))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.add.reduceat(counts[order], starts)


def _compute_partial_scores(
    rows: DataFrame,
    broadcast_costs: Broadcast,
    contexts: ContextPredictors,
    words_only: bool,
) -> DataFrame:
    """Score each text using only the broadcast costs, emitting four kinds of rows.

    Partial ``bits`` go in one row per text and one per ``phrase`` with a ``context``. Deferred work
    goes in one row per rare (non-broadcast) ``gram`` of a phrase, and one per segment with a rare
    gram among its match predictions (``guesses``). A segment is keyed by its first phrase's index.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _CostCache(broadcast_costs)
        phrase_offset = 0
        for batch in slice_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            texts = normalize_texts(batch["text"]) if words_only else batch["text"]
            bits = np.zeros(len(texts))
            row_ids = batch["place"].to_numpy()
            for gram_batch in iter_gram_batches(texts, contexts.orders[-1]):
                phrases = split_phrases(gram_batch)
                costs = cache.costs(gram_batch.grams)
                savings, *deferred = _recall(
                    gram_batch, phrases, costs, contexts.recalling
                )
                rare_idx = np.flatnonzero(np.isnan(costs))
                costs[rare_idx] = 0
                phrase_bits = np.add.reduceat(costs, phrases.bounds[:-1]) - savings
                text_idx = gram_batch.owners.repeat(np.diff(phrases.stretches))
                np.add.at(bits, text_idx, phrase_bits)

                next_idx, context, digest = phrases.pairs()
                next_phrases = next_idx, {
                    "context": context,
                    "digest": digest,
                    "bits": phrase_bits[next_idx],
                }
                for idx, columns in (
                    next_phrases,
                    _count_per_phrase(gram_batch, phrases, rare_idx),
                    deferred,
                ):
                    yield to_score_batch(
                        batch,
                        place=row_ids[text_idx[idx]],
                        phrase=phrase_offset + idx,
                        **columns,
                    )
                phrase_offset += len(phrase_bits)
            passthrough = {"place": batch["place"], "row": batch["row"]}
            yield to_score_batch(
                batch, **passthrough, n_bytes=count_grams_per_text(texts), bits=bits
            )

    def to_score_batch(
        batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        fields = [*batch.drop_columns("text").schema, *to_arrow_schema(score_schema)]
        nulls = {
            field.name: pa.nulls(len(columns["place"]), field.type) for field in fields
        }
        return pa.record_batch(nulls | columns)

    score_schema = StructType.fromDDL(_PARTIAL_SCORE_SCHEMA)
    return rows.mapInArrow(
        score_batches,
        StructType([*rows.drop("text").schema.toNullable(), *score_schema]),
    )


def _recall(
    gram_batch: GramBatch, phrases: Phrases, costs: np.ndarray, n_predictors: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return per-phrase match savings, segments deferred for missing costs, and their matches."""
    targets, sources, outcomes, offsets = predict_matches(gram_batch, n_predictors)
    costs = costs[sources].astype(np.float32)
    rare_idx = np.flatnonzero(np.isnan(costs))
    rare_offsets = np.searchsorted(rare_idx, offsets)
    is_deferred = np.diff(rare_offsets) > 0
    savings = compute_bit_savings(outcomes, np.nan_to_num(costs), offsets)
    savings[is_deferred.repeat(np.diff(offsets))] = 0
    match_counts = np.diff(np.searchsorted(targets, phrases.bounds))
    match_columns = {
        "guesses": to_list_array(match_counts, phrases.stretches),
        "outcomes": to_list_array(outcomes, offsets),
        "costs": to_list_array(costs, offsets),
        "unpriced": to_list_array(
            gram_batch.grams[sources[rare_idx]].view(np.int64), rare_offsets
        ),
    }
    deferred = {
        name: lists.filter(is_deferred) for name, lists in match_columns.items()
    }
    return (
        _sum_runs(savings, match_counts),
        phrases.stretches[:-1][is_deferred],
        deferred,
    )


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(np.arange(len(sizes)).repeat(sizes), values, len(sizes)).astype(
        float
    )


def _count_per_phrase(
    gram_batch: GramBatch, phrases: Phrases, positions: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Count the grams at ``positions`` by phrase; return phrase indices, ``gram`` and ``times``."""
    phrase_idx = np.searchsorted(phrases.bounds, positions, "right") - 1
    grams, gram_idx = np.unique(
        gram_batch.grams[positions].view(np.int64), return_inverse=True
    )
    pairs, counts = np.unique(phrase_idx << 32 | gram_idx, return_counts=True)
    return pairs >> 32, {"gram": grams[pairs & 0xFFFFFFFF], "times": counts}


def _score_remainder(partial_scores: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Sum each text's rare gram costs, minus its deferred match and next-phrase savings."""
    rare_grams = partial_scores.where("gram IS NOT NULL").select(
        *_PHRASE_KEY, "gram", "times"
    )
    gram_costs = stored(model.cost_table(rare_grams), "prices")
    with_costs = join_parent(rare_grams, gram_costs, ["gram"])
    predictions = with_prediction(
        partial_scores.where("context IS NOT NULL"), model.sequels
    )
    contributions = union_all(
        with_costs.selectExpr(*_PHRASE_KEY, "times * double(cost) AS late"),
        _compute_deferred_savings(
            partial_scores.where("guesses IS NOT NULL"), gram_costs
        ),
        predictions.select(*_PHRASE_KEY, "bits", "chance", "hit"),
    )
    deferred_bits = zeroifnull(F.sum("late"))
    savings = zeroifnull(
        bits_saved(F.max("chance"), F.max("hit"), F.max("bits") + deferred_bits)
    )
    by_phrase = (
        contributions.repartition("place")
        .groupBy(*_PHRASE_KEY)
        .agg((deferred_bits - savings).alias("rest"))
    )
    return by_phrase.groupBy("place").agg(F.sum("rest").alias("rest"))


def _compute_deferred_savings(deferred: DataFrame, gram_costs: DataFrame) -> DataFrame:
    """Return each deferred phrase's match adjustment in bits (``late``), usually negative."""

    def compute_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = np.array(batch["costs"].flatten())
            costs[np.isnan(costs)] = batch["late"].flatten().to_numpy()
            offsets = sizes_to_offsets(batch["costs"].value_lengths().to_numpy())
            savings = compute_bit_savings(
                batch["outcomes"].flatten().to_numpy(), costs, offsets
            )
            savings = _sum_runs(savings, batch["guesses"].flatten().to_numpy())
            segment_offsets = sizes_to_offsets(
                batch["guesses"].value_lengths().to_numpy()
            )
            yield batch.select(_PHRASE_KEY).append_column(
                "saved", to_list_array(savings, segment_offsets)
            )

    rare_grams = deferred.select(
        *_PHRASE_KEY, posexplode("unpriced").alias("turn", "gram")
    )
    ordered_costs = expr("sort_array(collect_list(struct(turn, cost))).cost AS late")
    resolved_costs = (
        join_parent(rare_grams, gram_costs, ["gram"])
        .groupBy(*_PHRASE_KEY)
        .agg(ordered_costs)
    )
    return (
        deferred.select(*_PHRASE_KEY, "guesses", "outcomes", "costs")
        .join(resolved_costs, _PHRASE_KEY)
        .mapInArrow(compute_savings, "place bigint, phrase bigint, saved array<double>")
        .select(*_PHRASE_KEY, posexplode("saved").alias("turn", "saved"))
        .selectExpr("place", "phrase + turn AS phrase", "-saved AS late")
    )


def _compute_gram_costs(predictions: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Compute the ``cost`` of each ``gram`` by mixing the predictions in its ``heard`` column."""
    n_inputs = len(model.contexts.orders)
    parameters = model.parameters

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(n_inputs, parameters)
        for batch in batches:
            for start in range(0, len(batch), _GRAMS_PER_CALL):
                chunk = batch.slice(start, _GRAMS_PER_CALL)
                grams = chunk["gram"].to_numpy().view(np.uint64)
                steps = np.rint(
                    mixer.code(grams, unpack_predictions(chunk["heard"], n_inputs))
                    / COST_STEP
                )
                costs = (steps * COST_STEP).astype(np.float32)
                yield pa.record_batch({"gram": chunk["gram"], "cost": costs})

    return predictions.select("gram", "heard").mapInArrow(
        compute_costs, "gram bigint, cost float"
    )


def _collect_sorted_costs(gram_costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = gram_costs.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["cost"].to_numpy()


def _lookup_costs(keys: np.ndarray, grams: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Look up the costs of ``keys`` in the sorted ``grams``, returning NaN for missing keys."""
    if not len(grams):
        return np.full(len(keys), np.nan)
    positions = np.searchsorted(grams, keys).clip(max=len(grams) - 1)
    return np.where(grams[positions] == keys, costs[positions], np.float64("nan"))


def _train_mixer(predictions: DataFrame, n_inputs: int) -> np.ndarray:
    """Train a mixer on each shard in one online pass and return the averaged parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        mixer = Mixer(n_inputs)
        mean_count = shard["times"].to_numpy().mean()
        for batch in shard.sort_by("turn").combine_chunks().to_batches(_GRAMS_PER_STEP):
            grams = batch["gram"].to_numpy().view(np.uint64)
            leave_one_out = unpack_predictions(batch["heard_before"], n_inputs)
            mixer.code(grams, leave_one_out, batch["times"].to_numpy() / mean_count)
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    n_shards = predictions.count() // _GRAMS_PER_SHARD + 1
    sharded = predictions.drop("heard").withColumn(
        "shard", pmod(xxhash64("gram"), lit(n_shards))
    )
    sharded = sharded.repartition(2 * n_shards, "shard")
    shuffled = sharded.withColumn("turn", xxhash64("gram", "shard"))
    shard_parameters = shuffled.groupBy("shard").applyInArrow(
        train_shard, "place bigint, value float"
    )
    parameters = Mixer(n_inputs).parameters
    for idx, value in shard_parameters.groupBy("place").agg(avg("value")).collect():
        parameters[idx] = value
    return parameters
