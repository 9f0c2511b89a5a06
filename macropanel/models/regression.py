"""Least absolute deviations (LAD) regression, which is robust to outliers such as values off by a factor of ten."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from macropanel.functions.stats import sum_columns
from macropanel.storage.scratch import cached

# Residual floor per iteration, in percentage points: all smaller residuals get the same weight. Starting with a high
# floor speeds up convergence.
_SMALL_RESIDUALS = (5.0, 1.0, 0.2, 0.05)

# Rows with a feature beyond this many percentage points are downweighted proportionally to limit their leverage.
_LARGE_FEATURE = 10.0


@dataclass(frozen=True)
class LinearModels:
    """Linear models with one row of coefficients per value of the zero-based integer column ``variant``."""

    features: tuple[str, ...]
    coefficients: np.ndarray

    def prediction(self) -> Column:
        """Return the dot product of each row's features and its variant's coefficients."""
        weights = [
            lit(by_variant)[col("variant")]
            for by_variant in self.coefficients.T.tolist()
        ]
        return sum_columns(
            weight * col(name) for weight, name in zip(weights, self.features)
        )


def fit_least_absolute(
    df: DataFrame, features: Sequence[str], variants: int
) -> LinearModels:
    """Regress ``target`` on the features for all variants at once, using iteratively reweighted least squares.

    Each iteration is a single aggregation. Coefficients start at zero and stay zero for variants with no training
    rows, so ``target`` should be the residual from a reasonable initial estimate.
    """
    size = len(features)
    models = LinearModels(tuple(features), np.zeros((variants, size)))
    columns = [*features, "target"]
    products = [
        expr(f"sum(weight * {left} * {right})")
        for left, right in combinations_with_replacement(columns, 2)
    ]
    leverage = greatest(lit(1.0), *[F.abs(name) / _LARGE_FEATURE for name in features])
    with cached(
        df.select("variant", *[(col(name) / leverage).alias(name) for name in columns])
    ) as train_df:
        for residual_floor in _SMALL_RESIDUALS:
            weight = 1 / greatest(
                F.abs(col("target") - models.prediction()), lit(residual_floor)
            )
            coefficients = np.zeros((variants, size))
            for variant, *sums in (
                train_df.withColumn("weight", weight)
                .groupBy("variant")
                .agg(*products)
                .collect()
            ):
                moments = symmetric_matrix(sums, size + 1)
                coefficients[variant] = np.linalg.lstsq(
                    moments[:size, :size], moments[:size, size], rcond=1e-10
                )[0]
            models = LinearModels(models.features, coefficients)
    return models


def symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order and including the diagonal."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
