"""Run a streaming query in micro-batches, resuming from its checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shorecount.operators.tables.joins import join_parent
from shorecount.sources.keyed import KeyedTable


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a file stream."""

    files_per_batch: int = 1000
    # A processing-time interval such as "5 minutes" keeps the query running. If unset, the query
    # stops after processing all available files.
    every: str | None = None


def run(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    base_dir: str,
    options: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch, checkpointing under ``base_dir``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{base_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_affected_groups(
    table: KeyedTable, upserted_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read all rows of the groups in ``upserted_df`` from a table bucketed by ``keys``."""
    affected_keys_df = upserted_df.select(*keys).distinct()
    return join_parent(
        table.read(near=affected_keys_df), affected_keys_df, keys, "left_semi"
    )
