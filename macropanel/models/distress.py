"""Early warning model for debt distress."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
)

from macropanel.functions.bands import DEBT_DISTRESS
from macropanel.functions.stats import sum_columns
from macropanel.operators.ranking import by_year
from macropanel.operators.series import build_series_cells
from macropanel.panel import ANALYSIS_YEARS, DEBT, SERIES_KEY, YearWindow
from macropanel.storage.scratch import cached

_RECENT_YEARS = 3
_HEADROOM_SCALE = 10


def debt_distress_risk(
    observations: DataFrame,
    train_end_year: int = 2016,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Predict the ``probability`` of distress next year for entities not in distress, alongside the actual outcome.

    A logistic regression is trained on years through ``train_end_year`` and scores the later years. Features measure
    how close debt is to the threshold now and over the previous three years, so a one-year dip doesn't mask the risk.
    """
    window = by_year(*SERIES_KEY)
    debt = col("value")
    trailing_window = window.rangeBetween(-_RECENT_YEARS, -1)
    features = [
        _threshold_proximity(debt),
        coalesce(
            lag(_threshold_proximity(debt)).over(window), _threshold_proximity(debt)
        ),
        coalesce(
            avg(_threshold_proximity(debt)).over(trailing_window),
            _threshold_proximity(debt),
        ),
        least(greatest(debt, avg(debt).over(trailing_window)), lit(DEBT_DISTRESS)),
    ]
    examples_df = (
        build_series_cells(observations, [DEBT], years)
        .select(
            "entity",
            "year",
            debt.alias(DEBT),
            (F.max(debt).over(window.rangeBetween(1, 1)) >= DEBT_DISTRESS).alias(
                "distress_next"
            ),
            array(*features).alias("features"),
        )
        .where((col(DEBT) < DEBT_DISTRESS) & isnotnull("distress_next"))
    )
    is_train = col("year") <= train_end_year
    return _fit_and_score(
        examples_df.where(is_train), examples_df.where(~is_train)
    ).select("entity", "year", DEBT, "probability", "distress_next")


def _threshold_proximity(debt: Column) -> Column:
    """Return 1 at or above the distress threshold, decaying exponentially towards 0 below it."""
    return exp(least(debt - DEBT_DISTRESS, lit(0.0)) / _HEADROOM_SCALE)


def _fit_and_score(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    label = col("distress_next").cast("double").alias("label")
    with cached(
        train_df.select(array_to_vector("features").alias("features"), label)
    ) as features_df:
        num_examples, num_positives = features_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            # Without both classes, fall back to the base rate, Laplace-smoothed to avoid probabilities of 0 or 1.
            return test_df.withColumn(
                "probability", lit((num_positives + 1) / (num_examples + 2))
            )
        # With so few features, Newton's method needs far fewer passes than a gradient method.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_examples, tol=1e-3
        ).fit(features_df)
    terms = [
        col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return test_df.withColumn(
        "probability", 1 / (1 + exp(-(sum_columns(terms) + model.intercept)))
    )
