"""Time-series analyses. Each series has at most one cell per year, so window partitions are always small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    min_by,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from macropanel.functions.bands import VERY_HIGH_INFLATION
from macropanel.functions.stats import array_mean, sorted_array_median
from macropanel.operators.ranking import by_year
from macropanel.operators.series import (
    explode_year_arrays,
    series_arrays,
    build_series_cells,
)
from macropanel.panel import (
    ANALYSIS_YEARS,
    CELL_KEY,
    FX_RATE,
    INFLATION,
    SERIES_KEY,
    YearWindow,
)
from macropanel.sources.catalog import Catalog

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826


def compute_coverage(
    observations: DataFrame,
    entities: DataFrame,
    catalog: Catalog,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Compute the coverage and longest gap within ``years`` for each expected series, including those with no data."""
    series = series_arrays(observations, catalog.measures, years)
    covered_years = array_compact(
        transform("by_year", lambda value, i: when(value.isNotNull(), i + years.first))
    )
    # Pad with sentinel years just outside the window so that leading and trailing gaps are counted.
    gaps = zip_with(
        array_append("covered", years.last + 1),
        array_prepend("covered", years.first - 1),
        lambda next_year, prev_year: next_year - prev_year - 1,
    )
    return (
        catalog.expected_series(entities)
        .join(series, list(SERIES_KEY), "left")
        .withColumn("covered", coalesce(covered_years, array()))
        .select(
            *SERIES_KEY,
            size("covered").alias("years_covered"),
            array_min("covered").alias("first_year"),
            array_max("covered").alias("last_year"),
            array_max(gaps).alias("longest_gap"),
        )
    )


def inflation_episodes(
    observations: DataFrame,
    threshold: float = VERY_HIGH_INFLATION,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Group consecutive years of inflation above ``threshold`` into episodes, with peak and cumulative inflation."""
    value = col("value")
    high_inflation = build_series_cells(
        observations.where(value > threshold), [INFLATION], years
    )
    episode_id = col("year") - row_number().over(by_year(*SERIES_KEY))
    return (
        high_inflation.withColumn("run", episode_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            count("*").cast("int").alias("years_count"),
            F.max(value).alias("peak_inflation"),
            min_by("year", struct(-value, "year")).alias("peak_year"),
            ((product(1 + value / 100) - 1) * 100).alias("price_rise_pct"),
        )
        .drop("indicator", "run")
    )


def rolling_stats(cells: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute the mean and sample standard deviation over a trailing window of ``window_size`` calendar years.

    Missing years reduce the number of rows in the window.
    """
    trailing_window = by_year(*SERIES_KEY).rangeBetween(1 - window_size, 0)
    return cells.select(
        *CELL_KEY,
        count("*").over(trailing_window).alias("years_count"),
        avg("value").over(trailing_window).alias("mean_value"),
        stddev_samp("value").over(trailing_window).alias("volatility"),
    )


def interpolate(cells: DataFrame) -> DataFrame:
    """Fill the interior gaps in each series by linear interpolation, adding a row per missing year."""
    window = by_year(*SERIES_KEY)
    segments = cells.select(
        *CELL_KEY,
        "value",
        coalesce(lead("year").over(window) - col("year"), lit(1)).alias("length"),
        (lead("value").over(window) - col("value")).alias("rise"),
    )
    step, value = col("step"), col("value")
    return segments.withColumn(
        "step", explode(sequence(lit(0), col("length") - 1))
    ).select(
        *SERIES_KEY,
        (col("year") + step).alias("year"),
        when(step == 0, value)
        .otherwise(value + col("rise") * step / col("length"))
        .alias("value"),
        (step > 0).alias("interpolated"),
    )


def detect_outliers(
    observations: DataFrame,
    min_cells: int = 8,
    max_score: float = 5,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Detect outliers in each series by robust z-score (median/MAD). Exchange rates are excluded because they trend."""
    median, mad = col("series_median"), col("mad")
    series = (
        series_arrays(observations.where(col("indicator") != FX_RATE), years=years)
        .withColumn("sorted", sort_array(array_compact("by_year")))
        .withColumn("series_median", sorted_array_median(col("sorted")))
    )
    deviations = sort_array(transform("sorted", lambda value: F.abs(value - median)))
    stats = struct(
        median,
        when(size("sorted") >= min_cells, sorted_array_median(deviations)).alias("mad"),
    )
    # The inline generator blocks predicate pushdown of the filters below, which would recompute the medians.
    with_stats = series.select(*SERIES_KEY, "by_year", inline(array(stats))).where(
        mad > 0
    )
    z_score = (col("value") - median) / (MAD_TO_STDDEV * mad)
    scored = explode_year_arrays(with_stats, years).select(
        *CELL_KEY, "value", median, mad, z_score.alias("score")
    )
    return scored.where(F.abs("score") > max_score)


def reconcile(
    observations: DataFrame, fallback: DataFrame, years: YearWindow = ANALYSIS_YEARS
) -> DataFrame:
    """Compare each fallback series with the source, reporting year overlap and absolute differences in shared years."""
    fallback_series = series_arrays(fallback, years=years).withColumnRenamed(
        "by_year", "stand_by"
    )
    joined = fallback_series.join(
        series_arrays(observations, years=years), list(SERIES_KEY), "left"
    ).withColumn(
        "gaps",
        array_compact(
            zip_with("stand_by", "by_year", lambda left, right: F.abs(left - right))
        ),
    )

    def count_non_null(array_col: str) -> Column:
        return zeroifnull(array_size(array_compact(array_col))).cast("bigint")

    overlap_count = count_non_null("gaps")
    return joined.select(
        *SERIES_KEY,
        overlap_count.alias("years_both"),
        (count_non_null("stand_by") - overlap_count).alias("years_fallback_only"),
        (count_non_null("by_year") - overlap_count).alias("years_source_only"),
        array_mean(col("gaps")).alias("mean_abs_diff"),
        array_max("gaps").alias("max_abs_diff"),
    )
