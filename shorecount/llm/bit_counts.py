"""Exact counts for the bit predictors, stored in a table that grows with the corpus.

A gram's order-n *suffix* is its target byte plus the n preceding bytes. It fits in 64 bits, so it
is used directly as a key. At most 256 suffixes differ only in their last byte, and sorting makes
those that share a bit context adjacent.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    shiftright,
    struct,
)

from shorecount.llm.bit_models import encode_predictions
from shorecount.session import stored

_PREDICTION_BYTES = 16


def count_suffixes(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Aggregate the per-``gram`` counts in ``times`` by ``order`` and ``suffix``."""
    suffixes = grams.select(_explode_suffixes(orders), "times")
    return suffixes.groupBy("order", "suffix").agg(F.sum("times").alias("times"))


def predict_training_grams(counts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return each training ``gram`` with its count (``times``) and bit predictions (``heard``).

    ``heard_before`` holds leave-one-out predictions, which exclude one occurrence of the gram.
    """
    suffixes = counts.withColumn("wanted", lit(True))
    return _compute_predictions(suffixes, orders, {"heard": 0, "heard_before": 1})


def predict_grams(
    grams: DataFrame, counts: DataFrame, orders: Sequence[int]
) -> DataFrame:
    """Return each distinct ``gram``, seen or unseen, with its bit predictions (``heard``)."""
    requested = grams.select(_explode_suffixes(orders)).distinct()
    requested = requested.selectExpr("*", "0L AS times", "true AS wanted")
    suffixes = counts.withColumn("wanted", lit(False)).unionByName(requested)
    return _compute_predictions(suffixes, orders, {"heard": 0}).drop("times")


def unpack_predictions(predictions: pa.Array, num_inputs: int) -> np.ndarray:
    """Unpack predictions into mixer input: one row per order, one column per bit of each gram."""
    fixed = predictions.cast(pa.binary(num_inputs * _PREDICTION_BYTES))
    start = fixed.offset * fixed.type.byte_width
    values = np.frombuffer(
        fixed.buffers()[1], np.int16, len(fixed) * num_inputs * 8, start
    )
    return values.reshape(-1, num_inputs, 8).swapaxes(0, 1).reshape(num_inputs, -1)


def _suffix(gram_col: str, order: int) -> Column:
    return col(gram_col).bitwiseAND(expr(f"shiftrightunsigned(-1L, {56 - 8 * order})"))


def _explode_suffixes(orders: Sequence[int]) -> Column:
    structs = [
        struct(lit(n).alias("order"), _suffix("gram", n).alias("suffix"))
        for n in orders
    ]
    return inline(array(*structs))


def _compute_predictions(
    suffixes: DataFrame, orders: Sequence[int], holdout_counts: Mapping[str, int]
) -> DataFrame:
    """Compute bit predictions for each gram flagged as ``wanted``.

    ``holdout_counts`` maps each output column to how many of the gram's occurrences to exclude.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_context(batches):
            is_requested = batch["wanted"].to_numpy(zero_copy_only=False)
            bits, zeros, ones = (values[is_requested] for values in _bit_counts(batch))
            output_batch = batch.filter(is_requested).drop_columns("wanted")
            for name, holdout in holdout_counts.items():
                encoded = encode_predictions(
                    zeros - holdout * (1 - bits), ones - holdout * bits
                )
                packed = pa.Array.from_buffers(
                    pa.binary(_PREDICTION_BYTES),
                    len(encoded),
                    [None, pa.py_buffer(encoded.tobytes())],
                )
                output_batch = output_batch.append_column(
                    name, packed.cast(pa.binary())
                )
            yield output_batch

    partitioned = suffixes.repartition("order", shiftright("suffix", 8))
    prediction_ddl = ", ".join(f"{name} binary" for name in holdout_counts)
    schema = f"order int, suffix bigint, times bigint, {prediction_ddl}"
    predictions = partitioned.sortWithinPartitions("order", "suffix").mapInArrow(
        predict_batches, schema
    )
    predictions = stored(predictions, "opinions")

    # Join each order to the next to avoid skew: the few short suffixes would otherwise be hot keys.
    joined = predictions.filter(col("order") == orders[0])
    for prev_order, order in pairwise(orders):
        shorter = joined.select(
            col("suffix").alias("tail"), struct(*holdout_counts).alias("below")
        )
        longer = predictions.filter(col("order") == order).withColumn(
            "tail", _suffix("suffix", prev_order)
        )
        joined = longer.join(shorter, "tail").select(
            "suffix",
            "times",
            *(concat(f"below.{name}", name).alias(name) for name in holdout_counts),
        )
    return joined.select(col("suffix").alias("gram"), "times", *holdout_counts)


def _rebatch_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that those differing only in their last byte share a batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        if last_run_start := _find_run_starts(batch, 8)[-1]:
            yield batch.slice(0, last_run_start)
        pending = [batch.slice(last_run_start)]
    yield from pending


def _find_run_starts(batch: pa.RecordBatch, ignored_bits: int) -> np.ndarray:
    """Return the start of each run of equal order and suffix, ignoring the low ``ignored_bits``."""
    orders = batch["order"].to_numpy()
    contexts = batch["suffix"].to_numpy() >> ignored_bits
    is_boundary = (orders[1:] != orders[:-1]) | (contexts[1:] != contexts[:-1])
    return np.flatnonzero(np.concatenate([[True], is_boundary]))


def _bit_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bits of each suffix's last byte, and the 0 and 1 counts for each bit's context."""
    suffixes = batch["suffix"].to_numpy()
    suffix_counts = batch["times"].to_numpy()
    bits, zeros, ones = np.empty((3, 8, len(batch)), np.int64)
    for pos in range(8):
        starts = _find_run_starts(batch, 8 - pos)
        sizes = np.diff(starts, append=len(batch))
        bits[pos] = suffixes >> (7 - pos) & 1
        for bit, counts in enumerate((zeros, ones)):
            counts[pos] = np.add.reduceat(
                suffix_counts * (bits[pos] == bit), starts
            ).repeat(sizes)
    return bits.T, zeros.T, ones.T
