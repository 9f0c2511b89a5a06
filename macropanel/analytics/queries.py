"""Query entry points for the analyses. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.analytics import (
    cross_section,
    risk,
    sampling,
    sketches,
    structure,
    time_series,
)
from macropanel.operators.align import pivot
from macropanel.operators.series import observed, build_series_cells
from macropanel.panel import ANALYSIS_YEARS
from macropanel.plans.load import build_loaded_facts
from macropanel.sources.tables import InputTables
from macropanel.storage.scratch import allocate_scratch_folder
from macropanel.storage.store import Store


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each expected series' coverage and longest gap within the analysis window."""
    tables = InputTables(spark, data_dir)
    return time_series.compute_coverage(
        tables.read("observations"), tables.read("entities"), tables.catalog
    )


def inflation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive years of inflation above 20% into episodes."""
    return time_series.inflation_episodes(
        InputTables(spark, data_dir).read("observations")
    )


def rolling_five_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing five-year mean and volatility of each series."""
    return time_series.rolling_stats(
        build_series_cells(InputTables(spark, data_dir).read("observations"))
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the interior gaps in each series by linear interpolation."""
    return time_series.interpolate(
        build_series_cells(InputTables(spark, data_dir).read("observations"))
    )


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series, such as unit errors that pass the fixed range checks."""
    return time_series.detect_outliers(
        InputTables(spark, data_dir).read("observations")
    )


def reconcile_fallback_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manually maintained fallback series against the source."""
    tables = InputTables(spark, data_dir)
    return time_series.reconcile(
        tables.read("observations"), tables.read("fallback_series")
    )


def top_k_entities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five entities per catalog indicator and year."""
    tables = InputTables(spark, data_dir)
    return cross_section.rank_top_and_bottom_entities(
        build_series_cells(tables.read("observations"), tables.catalog.measures)
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly unweighted and population-weighted means by region and income group, by region, and overall."""
    tables = InputTables(spark, data_dir)
    measures = cross_section.get_comparable_measures(tables.catalog.measures)
    return cross_section.regional_rollup(
        tables.read("observations"), tables.read("entities"), measures
    )


def peer_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's percent rank within its year, indicator and income group."""
    tables = InputTables(spark, data_dir)
    measures = cross_section.get_comparable_measures(tables.catalog.measures)
    return cross_section.peer_ranks(
        tables.read("observations"), tables.read("entities"), measures
    )


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation across entities for each pair of catalog indicators."""
    tables = InputTables(spark, data_dir)
    measures = tables.catalog.measures
    wide_df = pivot(
        observed(tables.read("observations"), measures, ANALYSIS_YEARS), measures
    )
    return cross_section.correlation_matrix(wide_df, measures)


def debt_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between debt classes."""
    return risk.debt_transitions(build_loaded_facts(spark, data_dir))


def band_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly distribution of entities by inflation band and debt class."""
    return risk.band_shares(build_loaded_facts(spark, data_dir))


def fx_inflation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each entity's exchange-rate change with its same-period and next-period inflation."""
    return risk.fx_inflation_correlation(build_loaded_facts(spark, data_dir))


def depreciation_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean inflation and growth in the three years before and after sharp depreciations, by income group."""
    return risk.depreciation_event_study(
        build_loaded_facts(spark, data_dir),
        InputTables(spark, data_dir).read("entities"),
    )


def stress_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity-years with at least two of very high inflation, sharp depreciation and debt distress."""
    return risk.stress_watchlist(build_loaded_facts(spark, data_dir))


def compound_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound inflation and growth into indexes, and adjust the price index for the exchange rate."""
    return risk.compound_indexes(build_loaded_facts(spark, data_dir))


def credit_trend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose private credit into a smooth trend and a gap to identify credit booms."""
    return risk.credit_gap(build_loaded_facts(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest year's inflation through the area hierarchy, weighted by population."""
    tables = InputTables(spark, data_dir)
    return structure.roll_up_hierarchy(
        tables.read("entities"), tables.read("observations")
    )


def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities that publish duplicate series and so are not independent sources."""
    return structure.find_duplicate_series_groups(
        InputTables(spark, data_dir).read("observations")
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles per indicator and year."""
    return sketches.indicator_quantiles(
        InputTables(spark, data_dir).read("observations")
    )


def approx_distinct_revised_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of the revision feed and estimate distinct revised entities and cells from them alone."""
    monthly_sketches = sketches.monthly_revision_sketches(
        InputTables(spark, data_dir).read("indicator_revisions")
    )
    stored_sketches = Store.in_scratch(spark).replace(
        "revision_sketches", monthly_sketches
    )
    return sketches.distinct_revision_counts(stored_sketches)


def approx_most_revised_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently revised entities for each indicator."""
    return sketches.most_revised_entities(
        InputTables(spark, data_dir).read("indicator_revisions")
    )


def sample_entities_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the entities in each region and export their observations."""
    tables = InputTables(spark, data_dir)
    sampled_entities = sampling.sample_entities(tables.read("entities"))
    return sampling.export_sample(
        sampled_entities,
        tables.read("observations"),
        allocate_scratch_folder(spark, "sample"),
    )
