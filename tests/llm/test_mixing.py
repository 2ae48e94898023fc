"""Tests for source mixing targets and pivotal sampling."""

from collections import Counter, defaultdict
from struct import pack

import numpy as np
import pytest

from shorecount.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from shorecount.llm.pivotal import pivotal_sample
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    random_text,
    spark_hash,
    with_clashing_columns,
)
from tests.support import table

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark, [(1, "", "en", source) for source in ["b", None, "Z", "é", "a", "b"]]
    )
    weights = dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect())
    assert weights == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (0.08, [50, 20, 10, 0]),
        (1.5, [200, 600, 700, 0]),
        (9, [200, 600, 1000, 0]),
        (0, [0] * 4),
    ],
)
def test_redistributes_budget_above_source_cap(spark, scale, expected):
    rows = [("a", 100, 5), ("b", 300, 2), ("c", 500, 1), ("d", 100, 0)]
    sources_df = table(spark, "source string, source_size bigint, weight double", rows)
    actual = (
        compute_source_targets(sources_df, MixBudget(scale)).orderBy("source").collect()
    )
    assert [row.target for row in actual] == pytest.approx(expected)


def test_multilevel_sampling_preserves_inclusion_probabilities_and_stratum_totals(
    spark,
):
    sizes = [1, 1, 1, 1, 2, 2, 3, 5] * 3
    probabilities = [0.1, 0.9, 0.5, 0.3, 0.75, 0.2, 0.6, 0.3] * 3
    n_strata = 1500
    items_df = spark.range(n_strata * 24).selectExpr(
        "id DIV 24 AS stratum",
        "id AS key",
        f"array{tuple(sizes)}[int(id % 24)] AS size",
        f"double(array{tuple(probabilities)}[int(id % 24)]) AS chance",
    )
    keys = [row.key for row in pivotal_sample(items_df, fan_in=3).collect()]
    sample_counts = np.bincount(keys, minlength=n_strata * 24).reshape(n_strata, 24)
    assert sample_counts.max() == 1
    assert sample_counts.mean(axis=0) == pytest.approx(probabilities, abs=0.045)
    assert (
        np.abs(sample_counts @ sizes - np.dot(sizes, probabilities)).max() <= 2.5 + 1e-9
    )


def reference_pivotal_sample(sizes, probabilities, fan_in, levels):
    mass = sizes * probabilities
    n_leaves = -(-len(sizes) // fan_in)
    nodes = {key: spark_hash(pack("<q", key), bytes(4)) for key in range(len(sizes))}
    nodes = {key: (node - (node >> 63 << 64)) % n_leaves for key, node in nodes.items()}
    for level in range(levels):
        queues = defaultdict(list)
        for key in sorted(nodes, key=lambda key: (sizes[key], key), reverse=True):
            queues[nodes.pop(key)].append(key)
        for node, (pivot, *candidates) in queues.items():
            for candidate in candidates:
                gain = min(sizes[pivot] - mass[pivot], mass[candidate])
                loss = min(sizes[candidate] - mass[candidate], mass[pivot])
                draw = (
                    spark_hash(pack("<q", candidate), bytes(4), pack("<i", level))
                    / 2**64
                )
                delta = gain if draw < loss / (gain + loss) else -loss
                mass[pivot], mass[candidate] = (
                    mass[pivot] + delta,
                    mass[candidate] - delta,
                )
                pivot = pivot if 1e-9 < mass[pivot] < sizes[pivot] - 1e-9 else candidate
            nodes[pivot] = node // fan_in
    return np.flatnonzero(2 * mass >= sizes).tolist()


def test_pivotal_sample_matches_reference_implementation(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 50, 100)
    probabilities = rng.random(100)
    rows = [(0, key, int(sizes[key]), float(probabilities[key])) for key in range(100)]
    items_df = table(spark, "stratum int, key bigint, size int, chance double", rows)
    actual = sorted(row.key for row in pivotal_sample(items_df, fan_in=5).collect())
    assert actual == reference_pivotal_sample(sizes, probabilities, fan_in=5, levels=3)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents(
        spark, [(n, random_text(n, 1 + n % 9)) for n in range(400)]
    )
    weights_df = table(spark, WEIGHTS_SCHEMA, [("web", 1)])
    baseline = sorted(plan_mix(docs_df, weights_df).collect())
    assert sorted(plan_mix(docs_df.repartition(5), weights_df).collect()) == baseline
    assert sorted(plan_mix(docs_df, weights_df, seed=1).collect()) != baseline


def test_unbiased_mix_samples_single_document_sources_at_target_rate(spark):
    docs_df = make_documents(
        spark, [(n, "one two three four five", "en", f"site{n}") for n in range(2000)]
    )
    weights_df = docs_df.selectExpr("source", "1D AS weight")
    taken = [
        row.taken
        for row in plan_mix(
            docs_df, weights_df, MixBudget(0.4, unbiased=True)
        ).collect()
    ]
    assert set(taken) == {0, 5} and sum(taken) == pytest.approx(4000, rel=0.08)


def test_handles_edge_case_rows_and_weights(spark):
    docs_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    weight_rows = [
        (None, 1),
        ("a", 1),
        ("a", 0),
        ("b", None),
        ("b", float("nan")),
        ("unknown", 9),
    ]
    weights_df = table(spark, WEIGHTS_SCHEMA, weight_rows)
    eligible_rows = docs_df.filter(r"text RLIKE '\\S' AND NOT source <=> 'b'").collect()
    assert Counter(mix_sources(docs_df, weights_df).collect()) == Counter(
        eligible_rows * 2
    )
    assert plan_mix(docs_df, weights_df.limit(0)).filter("copies = 0").count() == len(
        make_edge_case_rows()
    )
    assert mix_sources(docs_df.limit(0), weights_df).count() == 0
