"""Regression imputation of missing unemployment values, improving on a forward-fill baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from macropanel.functions.stats import sorted_array_median
from macropanel.models.regression import fit_least_absolute
from macropanel.operators.series import entity_arrays
from macropanel.panel import ANALYSIS_YEARS, GROWTH, UNEMPLOYMENT, YearWindow

_BETWEEN, _AFTER_LAST, _BEFORE_FIRST = range(3)
_MAX_GROWTH_SURPRISE = 10.0


def impute_unemployment(
    observations: DataFrame,
    held_out_years: Sequence[int] = (),
    min_values: int = 5,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Return an ``imputed`` value for each missing year, alongside the forward- or back-filled ``baseline``.

    The initial estimate is a linear interpolation between the nearest values. The model adjusts it using the distance
    to the entity's median and unusually weak or strong growth in that year and the next, as downturns raise
    unemployment. It is trained by predicting each observed value from the others. ``held_out_years`` are treated as
    missing, and their values are returned only as ``actual``, for evaluation.
    """
    examples_df = _build_imputation_examples(
        observations, held_out_years, min_values, years
    )
    features = {
        "to_median": col("usual_level") - col("guess"),
        "growth_now": _growth_surprise(col("slot")),
        "growth_next": _growth_surprise(col("slot") + 1),
    }
    examples_df = examples_df.withColumns(
        {**features, "target": col("value") - col("guess")}
    )
    model = fit_least_absolute(
        examples_df.where(isnotnull("value")), list(features), variants=3
    )
    return examples_df.where(isnull("value")).select(
        "entity",
        (col("slot") + years.first).alias("year"),
        (col("guess") + model.prediction()).alias("imputed"),
        "baseline",
        get(UNEMPLOYMENT, "slot").alias("actual"),
    )


def _build_imputation_examples(
    observations: DataFrame,
    held_out_years: Sequence[int],
    min_values: int,
    years: YearWindow,
) -> DataFrame:
    """Return one row per entity and year, with an initial estimate (``guess``) from its other unmasked values."""
    if min_values < 2:
        raise ValueError("predicting a value from the others takes at least two values")
    masked = transform(
        UNEMPLOYMENT,
        lambda value, i: when(~(i + years.first).isin(*held_out_years), value),
    )
    observed_idx = array_compact(
        transform("visible", lambda value, i: when(value.isNotNull(), i))
    )
    series_df = (
        entity_arrays(observations, [UNEMPLOYMENT, GROWTH], years)
        .withColumn("visible", masked)
        .withColumns(
            {
                "known": observed_idx,
                "usual_level": _median("visible"),
                "usual_growth": _median(GROWTH),
            }
        )
        .where(size("known") >= min_values)
    )
    year_idx = col("slot")
    left = col("left")
    right = col("right")
    cells_df = series_df.select(
        "*", posexplode("visible").alias("slot", "value")
    ).withColumns(
        {
            "left": array_max(F.filter("known", lambda i: i < year_idx)),
            "right": array_min(F.filter("known", lambda i: i > year_idx)),
        }
    )
    ffill = get("visible", left)
    bfill = get("visible", right)
    return cells_df.withColumns(
        {
            "baseline": coalesce(ffill, bfill),
            "guess": coalesce(
                ffill + (bfill - ffill) * (year_idx - left) / (right - left),
                ffill,
                bfill,
            ),
            "variant": when(right.isNull(), _AFTER_LAST)
            .when(left.isNull(), _BEFORE_FIRST)
            .otherwise(_BETWEEN),
        }
    )


def _median(column: str) -> Column:
    return sorted_array_median(sort_array(array_compact(column)))


def _growth_surprise(year_idx: Column) -> Column:
    surprise = zeroifnull(get(GROWTH, year_idx) - col("usual_growth"))
    return least(
        greatest(surprise, lit(-_MAX_GROWTH_SURPRISE)), lit(_MAX_GROWTH_SURPRISE)
    )
