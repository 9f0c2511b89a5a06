"""Cross-sectional comparisons of entities by year. Grouping keys have low cardinality, so groups grow with the data."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from macropanel.analytics.register import GROUPINGS, with_entity_attributes
from macropanel.functions.stats import pearson
from macropanel.operators.ordered import (
    OrderedRows,
    earliest,
    previous_non_null,
    total,
    exclusive_running_sum,
)
from macropanel.operators.ranking import extremes
from macropanel.operators.series import explode_year_arrays, series_arrays
from macropanel.panel import ANALYSIS_YEARS, CELL_KEY, FX_RATE, YearWindow
from macropanel.storage.scratch import materialize


def get_comparable_measures(measures: Sequence[str]) -> list[str]:
    """Return the measures comparable across entities. Exchange rates are excluded because their currencies differ."""
    return [name for name in measures if name != FX_RATE]


def rank_top_and_bottom_entities(cells: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` entities per indicator and year, breaking ties by ascending entity code."""
    ranked = extremes(cells, ["year", "indicator"], "value", "entity", k)
    return ranked.select("indicator", "year", "category", "row_no", "entity", "value")


def regional_rollup(
    observations: DataFrame,
    entities: DataFrame,
    measures: Sequence[str],
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Compute unweighted and population-weighted means by region and income group, by region, and overall."""
    series = with_entity_attributes(
        series_arrays(observations, measures, years), entities, *GROUPINGS, "population"
    )
    weight = when(col("population") > 0, col("population").cast("double"))
    # Pre-aggregate at the finest grain and roll up from there, so the cells are aggregated only once.
    pre_aggregated = (
        explode_year_arrays(series, years)
        .groupBy("indicator", "year", *GROUPINGS)
        .agg(
            F.count("*").alias("cells"),
            F.sum("value").alias("plain"),
            F.sum(weight * col("value")).alias("weighted"),
            F.sum(weight).alias("weight"),
        )
    )
    grouping_sets = [["indicator", "year", *GROUPINGS[:depth]] for depth in (2, 1, 0)]
    grain = (
        when(grouping("region_name") == 1, "total")
        .when(grouping("income_group") == 1, "region")
        .otherwise("region_income")
    )
    means = pre_aggregated.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"),
        F.sum("cells").alias("entity_count"),
        (F.sum("plain") / F.sum("cells")).alias("mean_value"),
        (F.sum("weighted") / F.sum("weight")).alias("weighted_mean"),
    )
    return means.fillna("all", GROUPINGS).select(
        "indicator",
        "year",
        "grain",
        *GROUPINGS,
        "entity_count",
        "mean_value",
        "weighted_mean",
    )


def peer_ranks(
    observations: DataFrame,
    entities: DataFrame,
    measures: Sequence[str],
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Compute each cell's exact percent rank and peer median within its year, indicator and income group.

    Both are derived from row positions in value order, so a peer group never has to fit into a single task.
    """
    series = with_entity_attributes(
        series_arrays(observations, measures, years), entities, "income_group"
    )
    cells = explode_year_arrays(materialize(series, "series"), years)
    value = col("value")
    position = col("position")
    count = col("peer_count")
    indexed = OrderedRows.of(
        cells, ["year", "indicator", "income_group"], ["value", "entity"]
    ).scan(
        position=exclusive_running_sum(lit(1)),
        peer_count=total(lit(1)),
        previous_value=previous_non_null(value),
    )

    def value_at_midpoint(end_index: Column) -> Column:
        return when(position == shiftright(end_index, 1), value)

    tie_start = when(~value.eqNullSafe(col("previous_value")), position)
    ranked = indexed.scan(
        earlier_tie_start=previous_non_null(tie_start),
        lower=earliest(value_at_midpoint(count - 1)),
        upper=earliest(value_at_midpoint(count)),
    )
    return ranked.rows.select(
        *CELL_KEY,
        "income_group",
        value,
        count,
        zeroifnull(
            try_divide(coalesce(tie_start, "earlier_tie_start"), count - 1)
        ).alias("peer_rank"),
        ((col("lower") + col("upper")) / 2).alias("peer_median"),
    )


def correlation_matrix(wide_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the yearly Pearson correlation of each pair of measures, using the entities that have both values."""
    pairs = list(combinations(measures, 2))
    values = array(
        *[
            struct(col(x_col).alias("x"), col(y_col).alias("y"))
            for x_col, y_col in pairs
        ]
    )
    exploded = wide_df.select(
        "year", posexplode(values).alias("pair", "values")
    ).select("year", "pair", "values.*")
    correlations = (
        exploded.dropna()
        .groupBy("year", "pair")
        .agg(
            F.count("*").alias("pairs"),
            pearson(col("x"), col("y")).alias("correlation"),
        )
    )
    name_cols = [
        lit(list(names))[col("pair")].alias(f"indicator_{suffix}")
        for names, suffix in zip(zip(*pairs), "ab")
    ]
    return correlations.select("year", *name_cols, "pairs", "correlation")
