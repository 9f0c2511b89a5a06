"""K-means clustering of entity profiles, with multiple random starts sharing each pass over the data.

A few outlier economies can trap a single start in a poor local optimum. Running the starts together needs no extra
passes, and seeding them from hashes of the entity code makes the result independent of partitioning.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    ln,
    max_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from macropanel.models.similarity import PROFILE_INDICATORS

_PROFILE_DIMENSIONS = range(len(PROFILE_INDICATORS))
_TRIAL_ITERATIONS = 6
_MAX_PASSES = 500
_CONVERGENCE_THRESHOLD = 0.002


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 5, num_starts: int = 16, seed: int = 0
) -> DataFrame:
    """Add each entity's ``cluster_no`` and its ``distance`` to the cluster mean.

    No cluster is empty, and there are fewer than ``num_clusters`` only if there are fewer distinct profiles. At
    convergence, at most one entity in 500 is closer to another cluster's mean. Raises ``RuntimeError`` if the
    clustering does not converge.
    """
    initial_centroids = _init_centroids(profiles_df, num_clusters, num_starts, seed)
    if not initial_centroids.size:
        return profiles_df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    centroids, means = _iterate_until_converged(
        profiles_df, *_select_best_start(profiles_df, initial_centroids)
    )
    assigned_df = _assign_clusters(profiles_df, centroids[None]).withColumn(
        "mean", _array_literal(means)[col("cluster_no")]
    )
    return assigned_df.select(
        *profiles_df.columns,
        "cluster_no",
        sqrt(_squared_distance("mean")).alias("distance"),
    )


def _init_centroids(
    profiles_df: DataFrame, num_clusters: int, num_starts: int, seed: int
) -> np.ndarray:
    """Sample distinct profiles per start with k-means++. Odd-numbered starts weight distant profiles more heavily."""
    centroids = np.empty((num_starts, 0, len(PROFILE_INDICATORS)))
    for cluster_no in range(num_clusters):
        uniform = (
            pmod(xxhash64(lit(seed), lit(cluster_no), "start", "entity"), 2**52) + 0.5
        ) / 2**52
        # Taking the maximum of weight / exponential variate samples a row with probability proportional to its weight.
        sampling_key = F.pow("cost", 1 + col("start") % 2) / -ln(uniform)
        sample = max_by("profile", when(col("cost") > 0, sampling_key))
        samples = sorted(
            _assign_clusters(profiles_df, centroids)
            .groupBy("start")
            .agg(sample.alias("pick"))
            .dropna()
            .collect()
        )
        if not samples:
            break
        centroids = np.concatenate(
            [centroids, [[profile] for _, profile in samples]], axis=1
        )
    return centroids


def _select_best_start(
    profiles_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a few Lloyd iterations for all starts and return the lowest-cost start's centroids and cluster means."""
    best = None
    for _ in range(_TRIAL_ITERATIONS):
        means = np.full_like(centroids, np.nan)
        costs = np.zeros(len(centroids))
        stats_df = (
            _assign_clusters(profiles_df, centroids)
            .groupBy("start", "cluster_no")
            .agg(_mean_profile(), F.sum("cost"))
        )
        for start, cluster_no, mean, cost in stats_df.collect():
            means[start, cluster_no] = mean
            costs[start] += cost
        # Drop starts with an empty cluster. This can't happen in the first iteration, as every centroid is a profile.
        is_valid = ~np.isnan(means).any(axis=(1, 2))
        if not is_valid.any():
            break
        # Starts that reach the same clustering differ in cost only by rounding error, so take the first one.
        best_idx = np.flatnonzero(
            is_valid & np.isclose(costs, costs[is_valid].min(), rtol=1e-9)
        )[0]
        best = (centroids[best_idx], means[best_idx])
        centroids = means[is_valid]
    return best


def _iterate_until_converged(
    profiles_df: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations until almost no entities would be reassigned, a scale-invariant stopping criterion."""
    next_centroids = means
    for _ in range(_MAX_PASSES):
        current_df = _assign_clusters(profiles_df, centroids[None]).select(
            "profile", col("cluster_no").alias("current")
        )
        num_moved = count_if(col("cluster_no") != col("current")).alias("moved")
        next_df = _assign_clusters(current_df, next_centroids[None])
        stats_df = next_df.groupBy("cluster_no").agg(
            _mean_profile().alias("mean"), num_moved, count("*").alias("size")
        )
        clusters = sorted(stats_df.collect())
        if next_centroids is means and sum(
            c.moved for c in clusters
        ) <= _CONVERGENCE_THRESHOLD * sum(c.size for c in clusters):
            return centroids, means
        if empty_clusters := set(range(len(centroids))) - {
            c.cluster_no for c in clusters
        }:
            # Reseed an empty cluster with the profile farthest from its assigned centroid.
            next_centroids = next_centroids.copy()
            next_centroids[min(empty_clusters)] = next_df.agg(
                F.max(struct("cost", "profile"))["profile"]
            ).first()[0]
        else:
            centroids = next_centroids
            means = np.array([c.mean for c in clusters])
            next_centroids = means
    raise RuntimeError(f"the clusters didn't settle in {_MAX_PASSES} passes")


def _mean_profile() -> Column:
    return array(*[avg(col("profile")[dim]) for dim in _PROFILE_DIMENSIONS])


def _assign_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return the nearest centroid (``cluster_no``) and squared distance (``cost``) for each entity and ``start``."""
    exploded_df = profiles_df.select(
        "*", posexplode(_array_literal(centroids)).alias("start", "centres")
    )
    costs = [
        _squared_distance(f"centres[{cluster_no}]")
        for cluster_no in range(centroids.shape[1])
    ] or [lit(1.0)]
    cost = array_min("costs")
    nearest = array_position("costs", cost).cast("int") - 1
    return exploded_df.withColumn("costs", array(*costs)).withColumns(
        {"cost": cost, "cluster_no": nearest}
    )


def _squared_distance(point: str) -> Column:
    return expr(
        " + ".join(
            f"pow(profile[{dim}] - {point}[{dim}], 2)" for dim in _PROFILE_DIMENSIONS
        )
    )


def _array_literal(values: np.ndarray) -> Column:
    """Encode a nested array as a single literal so that every iteration reuses the same generated code."""
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
