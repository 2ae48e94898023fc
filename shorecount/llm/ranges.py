"""Range-partition a sort key into balanced slices with explicit bounds.

``repartitionByRange`` does not expose its bounds. A sweep-line algorithm needs them to route an
interval to every slice it overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from shorecount.llm.columns import let

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16
_MAX_SLICES = 2**15
_DRAWS_PER_SAMPLE = 8
_DRAWS_PER_TASK = 2**18

# Sort keys with a common prefix of this many bytes fall in the same slice.
BOUND_BYTES = 256


def slice_bounds(df: DataFrame, sort_key: Column) -> list[bytes]:
    """Return sorted bounds that split a binary ``sort_key`` into a few slices per shuffle partition.

    Rows are counted first so that the sample size does not depend on the input partition count.
    Oversampling, sorting and taking every nth row spaces the sample more evenly than simple random
    sampling. The choice of bounds affects only balance, not correctness.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(n_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    sample_size = n_slices * _SAMPLES_PER_SLICE
    n_rows = max(df.count(), 1)
    stride = min(max(n_rows // sample_size, 1), _DRAWS_PER_SAMPLE)
    sample = (
        df.sample(min(sample_size * stride / n_rows, 1.0), seed=0)
        .select(substring(sort_key, 1, BOUND_BYTES).alias("bound"))
        .repartition(sample_size * stride // _DRAWS_PER_TASK + 1)
        .sortWithinPartitions("bound")
        .filter(monotonically_increasing_id() % stride == 0)
        .collect()
    )
    keys = sorted(bytes(bound) for (bound,) in sample)
    return sorted({keys[len(keys) * i // n_slices] for i in range(1, n_slices) if keys})


def find_slice_index(sort_key: Column, bounds: Sequence[bytes]) -> Column:
    """Return the number of bounds less than or equal to ``sort_key``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_col = expr(
        "array(" + ", ".join(f"X'{bound.hex()}'" for bound in bounds) + ")"
    )
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds_col, index + step - 1) <= value, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(sort_key, binary_search)
