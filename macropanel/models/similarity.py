"""Nearest-neighbour search for similar economies, based on their long-run indicator profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan,
    avg,
    ceil,
    col,
    collect_set,
    conv,
    floor,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from macropanel.functions.stats import sum_columns, array_mean, varies_beyond_tolerance
from macropanel.operators.ordered import OrderedRows, total, exclusive_running_sum
from macropanel.operators.series import entity_arrays
from macropanel.panel import (
    ANALYSIS_YEARS,
    CREDIT,
    GROWTH,
    INFLATION,
    TRADE,
    UNEMPLOYMENT,
    YearWindow,
)
from macropanel.storage.scratch import materialize

PROFILE_INDICATORS = (INFLATION, GROWTH, CREDIT, TRADE, UNEMPLOYMENT)

_CURVE_BITS = 12


def build_profiles(
    observations: DataFrame, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Return each entity's five long-run indicator means, with their z-scores in the ``profile`` array.

    Entities missing any of the five are dropped. An indicator whose mean is constant across entities scores 0.
    """
    series = entity_arrays(observations, PROFILE_INDICATORS, years)
    means = materialize(
        series.select(
            "entity",
            *[array_mean(col(name)).alias(name) for name in PROFILE_INDICATORS]
        ),
        "means",
    ).dropna()
    stats = means.agg(
        *[
            struct(avg(name), when(varies_beyond_tolerance(name), stddev_pop(name)))
            for name in PROFILE_INDICATORS
        ]
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(PROFILE_INDICATORS, stats)
    ]
    return means.withColumn("profile", array(*z_scores))


def find_nearest_peers(
    profiles: DataFrame,
    num_peers: int = 5,
    num_curves: int = 6,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each entity's approximate nearest neighbours, with their exact ``distance`` and rank (``row_no``).

    Entities are sorted along a Z-order curve, which mostly preserves locality, then split into equal-sized blocks
    for a brute-force search. Several randomly rotated curves recover neighbours that a single curve separates.
    The cost is linear in the number of entities, and blocks stay balanced even if many profiles are identical.
    """
    if block_size < 2 * (num_peers + 1):
        raise ValueError(
            "even the smaller blocks must hold an entity and all its peers"
        )
    rng = np.random.default_rng(seed)
    z_indices = posexplode(array(*[_z_order(rng) for _ in range(num_curves)])).alias(
        "curve", "place"
    )
    curve_rows = OrderedRows.of(
        profiles.select("entity", "profile", z_indices), ["curve"], ["place", "entity"]
    )
    indexed = curve_rows.scan(
        position=exclusive_running_sum(lit(1)), length=total(lit(1))
    ).rows
    block_id = floor(col("position") / col("length") * ceil(col("length") / block_size))

    # Defined as a closure so that Spark serializes it by value and executors don't need this package.
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("entity")
        points = (
            block["profile"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        squared_distances = sum((coords[:, None] - coords) ** 2 for coords in points.T)
        np.fill_diagonal(squared_distances, np.inf)
        k = min(num_peers, len(block) - 1)
        entity_idx = np.arange(len(block)).repeat(k)
        peer_idx = np.argpartition(squared_distances, k)[:, :k].ravel()
        entities = block["entity"]
        distances = np.sqrt(squared_distances[entity_idx, peer_idx])
        return pa.table(
            {
                "entity": entities.take(entity_idx),
                "peer": entities.take(peer_idx),
                "distance": distances,
            }
        )

    candidates = (
        indexed.select("curve", block_id.alias("block"), "entity", "profile")
        .repartition("curve", "block")
        .groupBy("curve", "block")
        .applyInArrow(search_block, "entity string, peer string, distance double")
    )
    nearest = F.slice(sort_array(collect_set(struct("distance", "peer"))), 1, num_peers)
    ranked = (
        candidates.groupBy("entity")
        .agg(nearest.alias("nearest"))
        .select("entity", posexplode("nearest"))
    )
    return ranked.select(
        "entity", "col.peer", (col("pos") + 1).alias("row_no"), "col.distance"
    )


def _z_order(rng: np.random.Generator) -> Column:
    """Return the Z-order index of ``profile`` after a random rotation and shift."""
    num_dims = len(PROFILE_INDICATORS)
    rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
    axis_bits = []
    for axis, direction in enumerate(rotation.tolist()):
        projection = sum_columns(
            col("profile")[i] * weight for i, weight in enumerate(direction)
        )
        # The arctangent maps the unbounded axis onto the finite grid, including outliers.
        cell = floor(
            (atan(projection + rng.uniform(-1, 1)) / np.pi + 0.5) * (2**_CURVE_BITS - 1)
        )
        # Parsing the binary digits in base 2**num_dims spaces them out for interleaving with the other axes' bits.
        axis_bits.append(
            shiftleft(conv(F.bin(cell), 2**num_dims, 10).cast("bigint"), axis)
        )
    return sum_columns(axis_bits)
