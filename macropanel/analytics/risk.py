"""Risk analyses on validated facts, which have at most one row per entity and year."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    product,
    row_number,
    when,
)

from macropanel.analytics.register import with_entity_attributes
from macropanel.functions.bands import (
    DEBT_DISTRESS,
    SHARP_DEPRECIATION,
    VERY_HIGH_INFLATION,
)
from macropanel.functions.stats import sum_columns, pearson
from macropanel.operators.ranking import by_year
from macropanel.panel import (
    ANALYSIS_YEARS,
    CREDIT,
    DEBT,
    FX_RATE,
    GROWTH,
    INFLATION,
    YearWindow,
)

_FX_CHANGE = "fx_yoy_change_pct"


def debt_transitions(facts: DataFrame) -> DataFrame:
    """Compute debt class transition counts and shares for consecutive calendar years, including self-transitions."""
    window = by_year()
    transitions = facts.select(
        "year",
        lag("year").over(window).alias("previous_year"),
        lag("debt_sustainability").over(window).alias("from_label"),
        col("debt_sustainability").alias("to_label"),
    ).where("year = previous_year + 1")
    counts = transitions.groupBy("year", "from_label", "to_label").agg(
        count("*").alias("transitions")
    )
    return counts.withColumn("share", _share("transitions", "year", "from_label"))


def band_shares(facts: DataFrame) -> DataFrame:
    """Compute the yearly distribution of entities by inflation band and debt class."""
    counts = facts.groupBy("year", "inflation_band", "debt_sustainability").agg(
        count("*").alias("entity_count")
    )
    return counts.withColumn("share", _share("entity_count", "year"))


def fx_inflation_correlation(facts: DataFrame) -> DataFrame:
    """Correlate each entity's exchange-rate change with inflation in the same year and the next available year."""
    fx_change = col(_FX_CHANGE)
    return (
        facts.withColumn("next_inflation", lead(INFLATION).over(by_year()))
        .groupBy("entity")
        .agg(
            count(fx_change).alias("pairs"),
            pearson(fx_change, col(INFLATION)).alias("corr_same"),
            pearson(fx_change, col("next_inflation")).alias("corr_next"),
        )
    )


def depreciation_event_study(
    facts: DataFrame, entities: DataFrame, max_offset: int = 3
) -> DataFrame:
    """Compute mean inflation and growth by income group, up to ``max_offset`` years around a sharp depreciation."""
    event_year = when(col(_FX_CHANGE) > SHARP_DEPRECIATION, col("year"))
    with_events = facts.withColumn(
        "events",
        collect_list(event_year).over(by_year().rangeBetween(-max_offset, max_offset)),
    )
    return (
        with_entity_attributes(with_events, entities, "income_group")
        .withColumn("event_year", explode("events"))
        .groupBy("income_group", (col("year") - col("event_year")).alias("year_offset"))
        .agg(
            count("*").alias("pairs"),
            avg(INFLATION).alias("mean_inflation"),
            avg(GROWTH).alias("mean_growth"),
        )
    )


def stress_watchlist(facts: DataFrame, min_signals: int = 2) -> DataFrame:
    """Return entity-years with at least ``min_signals`` stress signals.

    ``is_new`` is true unless the entity's previous row is also on the watchlist.
    """
    signals = {
        "high_inflation": col(INFLATION) > VERY_HIGH_INFLATION,
        "sharp_depreciation": col(_FX_CHANGE) > SHARP_DEPRECIATION,
        "debt_distress": col(DEBT) >= DEBT_DISTRESS,
    }
    on_watchlist = sum_columns(col(name).cast("int") for name in signals) >= min_signals
    return (
        facts.select(
            "entity",
            "year",
            *[signal.eqNullSafe(True).alias(name) for name, signal in signals.items()]
        )
        .withColumn("is_new", ~lag(on_watchlist, default=False).over(by_year()))
        .where(on_watchlist)
    )


def compound_indexes(facts: DataFrame) -> DataFrame:
    """Compute price, output, exchange-rate and dollar price indexes, rebased to 100 at each entity's first row."""
    window = by_year()
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def compound_rate(rate_col: str) -> Column:
        return product(
            when(col("is_base"), 100.0).otherwise(1 + col(rate_col) / 100)
        ).over(running_window)

    indexes = facts.withColumn("is_base", row_number().over(window) == 1).select(
        "entity",
        "year",
        compound_rate(INFLATION).alias("price_index"),
        compound_rate(GROWTH).alias("output_index"),
        (col(FX_RATE) / first(FX_RATE).over(running_window) * 100).alias("fx_index"),
    )
    return indexes.withColumn(
        "dollar_price_index", 100 * col("price_index") / col("fx_index")
    )


def credit_gap(
    facts: DataFrame, smoothing: float = 100, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Decompose private credit into a Hodrick-Prescott ``trend`` and a ``gap`` (credit minus trend).

    The trend is a weighted sum of the series, with weights that depend only on its length. They are precomputed for
    every length the window allows (300 rows for 24 years) and broadcast, which avoids a linear solve per entity.
    """
    unbounded_window = by_year().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    credit_df = facts.where(isnotnull(CREDIT) & years.covers()).select(
        "entity",
        "year",
        CREDIT,
        row_number().over(by_year()).alias("place"),
        count("*").over(unbounded_window).alias("length"),
        collect_list(CREDIT).over(unbounded_window).alias("series"),
    )
    weights = facts.sparkSession.createDataFrame(_trend_weights(len(years), smoothing))
    trend = sum_columns(
        coalesce(get("weights", i) * get("series", i), lit(0.0))
        for i in range(len(years))
    )
    return (
        credit_df.join(broadcast(weights), ["length", "place"])
        .select("entity", "year", CREDIT, trend.alias("trend"))
        .withColumn("gap", col(CREDIT) - col("trend"))
    )


def _trend_weights(max_length: int, smoothing: float) -> pa.Table:
    rows = []
    for length in range(1, max_length + 1):
        second_differences = np.diff(np.eye(length), n=2, axis=0)
        smoother = np.linalg.inv(
            np.eye(length) + smoothing * second_differences.T @ second_differences
        )
        rows += [
            {"length": length, "place": pos, "weights": row}
            for pos, row in enumerate(smoother.tolist(), 1)
        ]
    return pa.Table.from_pylist(rows)


def _share(count_col: str, *partition_cols: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))
