"""Graph analyses of entities: area hierarchy rollups and duplicate series detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    forall,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from macropanel.operators.graph import (
    connected_components,
    find_cycle_nodes,
    roll_up_forest,
)
from macropanel.operators.series import observed, series_arrays
from macropanel.panel import ANALYSIS_YEARS, FX_RATE, INFLATION, YearWindow
from macropanel.storage.scratch import cached, materialize


def roll_up_hierarchy(
    entities: DataFrame, observations: DataFrame, year: int = ANALYSIS_YEARS.last
) -> DataFrame:
    """Compute each area's root and depth, and its subtree's size and population-weighted inflation in ``year``.

    An area is treated as a root if its parent is missing from ``entities`` or it is part of a cycle.
    """
    areas = entities.select(
        col("entity").alias("node"), col("parent_entity").alias("parent"), "population"
    )
    edges = areas.select("node", "parent").join(
        entities.select(col("entity").alias("parent")), "parent", "left_semi"
    )
    tree_edges = edges.join(find_cycle_nodes(edges), "node", "left_anti")

    rates = observed(observations, [INFLATION], YearWindow(year, year)).groupBy(
        col("entity").alias("node")
    )
    rate = col("rate")
    population = col("population").cast("double")
    weight = when(rate.isNotNull() & (population > 0), population)
    nodes = (
        areas.drop("parent")
        .join(tree_edges, "node", "left")
        .join(rates.agg(F.max("value").alias("rate")), "node", "left")
        .withColumns(
            {"weight": zeroifnull(weight), "weighted": zeroifnull(weight * rate)}
        )
        .withColumn("members", lit(1).cast("bigint"))
    )
    return roll_up_forest(nodes, ["members", "weight", "weighted"]).select(
        col("node").alias("entity"),
        col("root").alias("root_entity"),
        "depth",
        "members",
        try_divide("weighted", "weight").alias("weighted_inflation"),
    )


def find_duplicate_series_groups(
    observations: DataFrame, run_length: int = 6, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Find connected components of entities that share identical values for ``run_length`` consecutive years.

    Exchange rates are excluded because entities with a common currency legitimately share them. Entities with the
    same run are linked to the one with the smallest code, not pairwise, so the edge count is linear, not quadratic.
    """
    run_key = ["indicator", "start", "run"]
    slices = array(
        *[
            F.slice("by_year", start + 1, run_length)
            for start in range(len(years) - run_length + 1)
        ]
    )
    with cached(
        series_arrays(observations.where(col("indicator") != FX_RATE), years=years)
    ) as series:
        runs = series.select(
            "entity", "indicator", posexplode(slices).alias("start", "run")
        ).where(forall("run", lambda value: value.isNotNull()))
        run_counts = runs.groupBy(run_key).agg(
            F.min("entity").alias("a"), count("*").alias("holders")
        )
        duplicate_runs = materialize(run_counts.where("holders > 1"), "shared-runs")
        components = connected_components(
            runs.join(duplicate_runs, run_key).select("a", col("entity").alias("b"))
        )
    sizes = materialize(
        components.groupBy("component").agg(count("*").alias("group_size")),
        "group-sizes",
    )
    return components.join(sizes, "component").select(
        col("node").alias("entity"),
        col("component").alias("group_entity"),
        "group_size",
    )
