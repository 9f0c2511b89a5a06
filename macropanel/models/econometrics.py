"""Exact least-squares models: exchange-rate pass-through, two-way fixed effects and principal components."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    covar_pop,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    posexplode,
    size,
    try_divide,
    when,
    zip_with,
)

from macropanel.analytics.register import with_entity_attributes
from macropanel.functions.stats import (
    FLOAT_TOLERANCE,
    sum_columns,
    array_mean,
    varies_beyond_tolerance,
    varies,
)
from macropanel.models.regression import symmetric_matrix
from macropanel.operators.series import (
    explode_year_arrays,
    entity_arrays,
    series_arrays,
)
from macropanel.panel import ANALYSIS_YEARS, FX_RATE, GROWTH, INFLATION, YearWindow


def fx_pass_through(
    observations: DataFrame, entities: DataFrame, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Regress inflation on last year's inflation and this year's depreciation (in log points), per income group.

    With two regressors the fit has a closed form in the covariances, so it needs a single aggregation. The
    coefficients are null where the solution isn't unique.
    """
    # y is inflation, p is the previous year's inflation and d is depreciation.
    year_idx = col("slot")
    rate = get(FX_RATE, year_idx)
    previous_rate = get(FX_RATE, year_idx - 1)
    examples_df = (
        with_entity_attributes(
            entity_arrays(observations, [INFLATION, FX_RATE], years),
            entities,
            "income_group",
        )
        .select("*", posexplode(INFLATION).alias("slot", "y"))
        .select(
            "income_group",
            "y",
            get(INFLATION, year_idx - 1).alias("p"),
            when(
                (rate > 0) & (previous_rate > 0),
                100 * ln(try_divide(rate, previous_rate)),
            ).alias("d"),
        )
        .dropna()
    )
    pp, pd, dd, py, dy, yy = (
        covar_pop(*pair) for pair in ("pp", "pd", "dd", "py", "dy", "yy")
    )
    determinant = pp * dd - pd * pd
    is_full_rank = (
        (count("*") > 2)
        & varies("p")
        & varies_beyond_tolerance("d")
        & (determinant > FLOAT_TOLERANCE * pp * dd)
    )
    persistence = when(is_full_rank, (dd * py - pd * dy) / determinant)
    pass_through = when(is_full_rank, (pp * dy - pd * py) / determinant)
    return examples_df.groupBy("income_group").agg(
        count("*").alias("cases"),
        (avg("y") - persistence * avg("p") - pass_through * avg("d")).alias(
            "intercept"
        ),
        persistence.alias("persistence"),
        pass_through.alias("pass_through"),
        when(varies("y"), try_divide(persistence * py + pass_through * dy, yy)).alias(
            "r_squared"
        ),
    )


def entity_year_effects(
    observations: DataFrame, indicator: str = GROWTH, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Decompose each value into entity and year fixed effects and a residual, by least squares on an unbalanced panel.

    Given the year effects, an entity's effect is just a mean. Substituting it leaves one equation per year, regardless
    of the number of entities, so the solution is exact after a single aggregation and needs no iteration.
    """
    series_df = series_arrays(observations, [indicator], years)
    year_effects = lit(_solve_year_effects(series_df, years).tolist())
    year_adjusted = zip_with(
        "by_year", year_effects, lambda value, effect: value - effect
    )
    effects_df = explode_year_arrays(
        series_df.withColumn("entity_effect", array_mean(year_adjusted)), years
    ).select(
        "entity",
        "year",
        "value",
        "entity_effect",
        year_effects[col("year") - years.first].alias("year_effect"),
    )
    return effects_df.withColumn(
        "residual", col("value") - col("entity_effect") - col("year_effect")
    )


def principal_factors(
    wide_df: DataFrame, measures: Sequence[str], num_factors: int = 2
) -> DataFrame:
    """Score each complete row on the leading principal components of the standardised measures.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Constant measures contribute 0.
    """
    complete_df = wide_df.dropna(subset=list(measures))
    covariances = array(
        *[covar_pop(*pair) for pair in combinations_with_replacement(measures, 2)]
    )
    summary = complete_df.agg(
        array(*map(avg, measures)), array(*map(varies, measures)), covariances
    ).first()
    means, is_varying, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in summary
    )

    covariance = symmetric_matrix(upper_triangle, len(measures))
    scales = np.divide(
        1,
        np.sqrt(covariance.diagonal()),
        out=np.zeros(len(measures)),
        where=is_varying > 0,
    )
    components = np.linalg.eigh(covariance * np.outer(scales, scales)).eigenvectors.T[
        ::-1
    ][:num_factors]

    centred = [col(name) - mean for name, mean in zip(measures, means.tolist())]
    scores = []
    for factor_no, component in enumerate(components, 1):
        weights = component * np.sign(component[np.abs(component).argmax()]) * scales
        terms = [value * weight for value, weight in zip(centred, weights.tolist())]
        scores.append(sum_columns(terms).alias(f"factor_{factor_no}"))
    return complete_df.select("entity", "year", *scores)


def _solve_year_effects(series_df: DataFrame, years: YearWindow) -> np.ndarray:
    num_years = len(years)
    stats_df = series_df.withColumns(
        {"mean": array_mean(col("by_year")), "length": size(array_compact("by_year"))}
    )
    cells_df = stats_df.select("*", posexplode("by_year").alias("slot", "value")).where(
        isnotnull("value")
    )
    overlap_sums = [
        expr(f"sum(if(by_year[{i}] is null, 0, 1 / length))") for i in range(num_years)
    ]
    equations_df = cells_df.groupBy("slot").agg(
        F.sum(col("value") - col("mean")), *overlap_sums
    )

    overlap = np.zeros((num_years, num_years))
    rhs = np.zeros(num_years)
    for year_idx, demeaned_sum, *overlap_row in equations_df.collect():
        overlap[year_idx], rhs[year_idx] = overlap_row, demeaned_sum
    # The effects are identified only up to a constant per connected component of years. Adding a block of ones for
    # each component selects the solution whose effects sum to zero within it.
    connected = np.linalg.matrix_power(
        (overlap > 0) | np.eye(num_years, dtype=bool), num_years
    )
    return np.linalg.solve(
        np.diag(overlap.sum(axis=1)) - overlap + connected * max(overlap.max(), 1), rhs
    )
