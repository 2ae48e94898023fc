"""K-means clustering of block groups by when their housing was built.

Spark first bins the growth curves on a coarse lattice, which has a few thousand points regardless
of survey size. Clustering those points gives nearly converged initial centroids, so the passes
over all block groups usually converge in two iterations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, array_position, avg, col, count, sort_array

from shorecount.domain import BASE_YEAR, PAST_YEARS
from shorecount.errors import ConvergenceError
from shorecount.functions.templates import (
    array_from_template,
    expand_template,
    literal,
    sum_from_template,
)
from shorecount.operators.population.vintages import with_stock
from shorecount.session import checkpoint

_SHARES = expand_template("share_{year}", year=PAST_YEARS)

# Seven sorted shares quantised to eight levels give at most 3,432 lattice points.
_LATTICE_STEPS = 8

# Stop iterating once at most this fraction of block groups would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 50


def cluster_growth_curves(
    homes: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return ``geoid, homes, cluster, distance`` for the ``survey_units`` that have any homes.

    A block group's curve is the share of its homes already built at each past census. Cluster 0 has
    the oldest mean curve, and ``distance`` is the squared distance to the cluster mean.
    """
    total_col = f"stock_{BASE_YEAR}"
    share_exprs = expand_template(
        "stock_{year} / " + total_col + " AS share_{year}", year=PAST_YEARS
    )
    curves = checkpoint(
        with_stock(homes)
        .filter(f"{total_col} > 0")
        .selectExpr("geoid", f"{total_col} AS homes", *share_exprs)
    )
    centroids, means = _refine_centroids(
        curves, _init_centroids(curves, n_clusters, seed), n_clusters
    )
    rank = np.argsort(np.argsort(-means.sum(axis=1), kind="stable"))
    return curves.withColumn("group", _nearest_centroid(centroids)).select(
        "geoid",
        "homes",
        array_from_template("{rank}", rank=rank)[col("group")].alias("cluster"),
        _distances(means)[col("group")].alias("distance"),
    )


def _distances(centroids: np.ndarray) -> Column:
    squared_diff = "({share} - {at}) * ({share} - {at})"
    distance_exprs = [
        sum_from_template(squared_diff, share=_SHARES, at=map(literal, centroid))
        for centroid in centroids
    ]
    return array_from_template("{distance}", distance=distance_exprs)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _distances(centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _init_centroids(curves: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    bin_template = (
        f"least(greatest(floor({{share}} * {_LATTICE_STEPS}), 0), {_LATTICE_STEPS - 1})"
    )
    lattice = sorted(
        curves.groupBy(sort_array(array_from_template(bin_template, share=_SHARES)))
        .agg(
            count("*").alias("size"),
            array_from_template("avg({share})", share=_SHARES).alias("mean"),
        )
        .collect()
    )
    if not lattice:
        return np.zeros((1, len(_SHARES)))
    points = np.array([point.mean for point in lattice])
    weights = np.array([point.size for point in lattice])
    rng = np.random.default_rng(seed)
    runs = [_weighted_k_means(points, weights, n_clusters, rng) for _ in range(5)]
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centroids."""

    def squared_distances() -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while (
        len(centroids) < n_clusters
        and (sampling_weights := weights * squared_distances().min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    cost = np.inf
    while (new_cost := weights @ squared_distances().min(axis=1)) < cost:
        cost = new_cost
        assignments = squared_distances().argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = np.average(
                points, axis=0, weights=weights * (assignments == cluster)
            )
    return cost, centroids


def _refine_centroids(
    curves: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine centroids on all curves and return the final centroids and their cluster means."""
    for _ in range(_MAX_ITERATIONS):
        if not (cluster_stats := _compute_cluster_stats(curves, centroids)):
            return centroids, centroids
        centroids = centroids[[row.group for row in cluster_stats]]
        means = np.array([row.mean for row in cluster_stats])
        widest = max(
            cluster_stats, key=lambda row: np.subtract(row.highest, row.lowest).max()
        )
        if len(cluster_stats) < n_clusters and not np.allclose(
            widest.lowest, widest.highest, 0, 1e-12
        ):
            # Split the cluster along its widest axis, with a centroid on each side of its mean.
            spread = np.subtract(widest.highest, widest.lowest)
            offset = np.where(
                np.arange(len(spread)) == spread.argmax(), spread / 10_000, 0
            )
            other_means = [row.mean for row in cluster_stats if row is not widest]
            centroids = np.array(
                [*other_means, widest.mean - offset, widest.mean + offset]
            )
            continue
        reassigned_fraction = avg(
            (_nearest_centroid(centroids) != _nearest_centroid(means)).cast("int")
        )
        if curves.agg(reassigned_fraction).first()[0] <= _CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means
    raise ConvergenceError(
        f"the clusters have not settled after {_MAX_ITERATIONS} passes"
    )


def _compute_cluster_stats(curves: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Return the mean, minimum and maximum shares of each non-empty cluster."""
    aggregations = {
        "mean": "avg({share})",
        "lowest": "min({share})",
        "highest": "max({share})",
    }
    return sorted(
        curves.groupBy(_nearest_centroid(centroids).alias("group"))
        .agg(
            *(
                array_from_template(template, share=_SHARES).alias(name)
                for name, template in aggregations.items()
            )
        )
        .collect()
    )
