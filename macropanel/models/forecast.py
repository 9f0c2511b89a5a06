"""Inflation forecasts from a single model pooled across all entities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    element_at,
    explode,
    isnotnull,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
)

from macropanel.functions.stats import sorted_array_median
from macropanel.models.regression import fit_least_absolute
from macropanel.operators.series import series_arrays
from macropanel.panel import ANALYSIS_YEARS, INFLATION, YearWindow

_FEATURES = ("constant", "to_median", "to_recent_median")
_RECENT_VALUES = 3


def forecast_inflation(
    observations: DataFrame,
    as_of: int = 2020,
    horizon: int = 3,
    min_history: int = 5,
    first_year: int = ANALYSIS_YEARS.first,
) -> DataFrame:
    """Forecast the ``horizon`` years after ``as_of``, with the last observed value (``baseline``) and the ``actual``.

    Inflation tends to revert to an entity's typical level. For each forecast step, the model learns how far to adjust
    the last value towards the medians of the full history and of the last three values. It is trained on rolling
    forecast origins from every earlier year, using only targets dated no later than ``as_of``.
    """
    series_df = series_arrays(
        observations, [INFLATION], YearWindow(first_year, as_of + horizon)
    )

    def build_examples(origins: Column) -> DataFrame:
        history = col("known")
        latest = col("baseline")
        recent = F.slice(reverse(history), 1, _RECENT_VALUES)
        history_df = (
            series_df.withColumn("origin", origins)
            .withColumn(
                "known",
                array_compact(F.slice("by_year", 1, col("origin") - first_year + 1)),
            )
            .where(size(history) >= min_history)
            .withColumn("baseline", element_at(history, -1))
        )
        features = (
            lit(1.0),
            sorted_array_median(sort_array(history)) - latest,
            sorted_array_median(sort_array(recent)) - latest,
        )
        actuals = posexplode(
            F.slice("by_year", col("origin") - first_year + 2, horizon)
        ).alias("variant", "actual")
        return (
            history_df.withColumns(dict(zip(_FEATURES, features)))
            .select("entity", "origin", "baseline", *_FEATURES, actuals)
            .withColumns(
                {
                    "year": col("origin") + col("variant") + 1,
                    "target": col("actual") - latest,
                }
            )
        )

    examples_df = build_examples(explode(sequence(lit(first_year), lit(as_of))))
    model = fit_least_absolute(
        examples_df.where((col("year") <= as_of) & isnotnull("target")),
        _FEATURES,
        horizon,
    )
    forecast = col("baseline") + model.prediction()
    return build_examples(lit(as_of)).select(
        "entity", "year", forecast.alias("forecast"), "baseline", "actual"
    )
