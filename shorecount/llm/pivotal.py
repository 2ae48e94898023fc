"""Pivotal sampling: jointly round inclusion probabilities while preserving their weighted sum.

Each step transfers mass between two undecided items until one is selected or rejected, with
probabilities that preserve each item's expected mass (Deville and Tillé, 1998). Reducing a node
leaves one undecided item, which is passed to the parent node. A group of any size can therefore be
sampled by a tree reduction with about ``fan_in`` items per node.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shorecount.llm.columns import let, uniform
from shorecount.operators.tables.joins import broadcast_if_few, join_parent
from shorecount.session import checkpoint


def pivotal_sample(
    items: DataFrame, seed: int = 0, fan_in: int = 128, unbiased: bool = False
) -> DataFrame:
    """Sample from ``(stratum, key, size, chance)`` rows and return each selected ``key``.

    Keys must be unique, sizes positive and ``chance`` in [0, 1). Each pivotal step preserves the
    inclusion probabilities. A stratum's last undecided item is rounded to the nearer of 0 and 1, so
    the total sampled size differs from its expectation by at most half of that item's size. The
    sample depends only on the keys and ``seed``, not on partitioning.

    The final rounding under- or oversamples strata with very few items. With ``unbiased``, the last
    item is also sampled randomly: inclusion probabilities are then exact, and each total is off by
    less than one item's size.
    """
    if fan_in < 2:
        raise ValueError("a node needs at least two children")
    leaf_counts = checkpoint(
        items.groupBy("stratum").agg(ceil(count("*") / fan_in).alias("leaves"))
    )
    num_nodes = leaf_counts.agg(F.max("leaves")).first()[0] or 1
    undecided = join_parent(items, broadcast_if_few(leaf_counts), ["stratum"]).select(
        "stratum",
        pmod(xxhash64("key", lit(seed)), col("leaves")).alias("node"),
        expr(
            "struct(double(size) AS size, key, double(size * chance) AS mass) AS item"
        ),
    )

    selected = []
    while True:
        level = checkpoint(_reduce_nodes(undecided, lit(seed), lit(len(selected))))
        selected.append(level.select(explode("drawn").alias("key")))
        undecided = level.selectExpr("stratum", f"node DIV {fan_in} AS node", "item")
        if num_nodes == 1:
            break
        num_nodes = -(-num_nodes // fan_in)
    threshold = (
        1 - uniform(col("item.key"), lit(seed), lit(len(selected))) if unbiased else 0.5
    )
    selected.append(
        undecided.filter(col("item.mass") >= threshold * col("item.size")).select(
            "item.key"
        )
    )
    return reduce(DataFrame.union, selected)


def _make_state(item: Column, selected_keys: Column) -> Column:
    return struct(item.alias("item"), selected_keys.alias("drawn"))


def _reduce_nodes(undecided: DataFrame, *salts: Column) -> DataFrame:
    """Reduce each node to its selected keys (``drawn``) and its remaining undecided ``item``."""
    template = undecided.select(_make_state(col("item"), array("item.key")))
    state_type = template.schema.toNullable()[0].dataType

    def reduce_queue(queue: Column) -> Column:
        return aggregate(
            F.slice(queue, 2, size(queue)),
            _make_state(queue[0], array()).cast(state_type),
            lambda state, item: _pivotal_step(
                state, item, uniform(item["key"], *salts)
            ),
        )

    # Process large items first, leaving as many steps as possible for smaller items to resolve them.
    queue = sort_array(collect_list("item"), asc=False)
    reduced = undecided.groupBy("stratum", "node").agg(
        let(queue, reduce_queue).alias("outcome")
    )
    return reduced.select("stratum", "node", "outcome.*")


def _pivotal_step(state: Column, incoming: Column, random_value: Column) -> Column:
    current = state["item"]
    total = current["mass"] + incoming["mass"]
    max_mass = least(current["size"], total)
    min_mass = greatest(total - incoming["size"], lit(0.0))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = _make_state(
            donor.withField("mass", total - recipient["size"]),
            concat(state["drawn"], array(recipient["key"])),
        )
        donor_rejected = _make_state(recipient.withField("mass", total), state["drawn"])
        return when(total >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    current_gains = random_value * (max_mass - min_mass) < current["mass"] - min_mass
    return when(current_gains, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
