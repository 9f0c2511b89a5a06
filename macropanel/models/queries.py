"""Query entry points for the models. Each takes a SparkSession and the directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macropanel.analytics.cross_section import get_comparable_measures
from macropanel.models import econometrics, similarity
from macropanel.models.clustering import cluster_profiles
from macropanel.models.distress import debt_distress_risk
from macropanel.models.forecast import forecast_inflation
from macropanel.models.imputation import impute_unemployment
from macropanel.operators.align import pivot
from macropanel.operators.series import observed
from macropanel.panel import ANALYSIS_YEARS, INFLATION
from macropanel.sources.tables import InputTables

HELD_OUT_YEARS = (2004, 2010, 2016, 2022)


def growth_entity_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose growth into entity fixed effects, year fixed effects and residuals."""
    return econometrics.entity_year_effects(_observations(spark, data_dir))


def learn_fx_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate exchange-rate pass-through to inflation for each income group."""
    tables = InputTables(spark, data_dir)
    return econometrics.fx_pass_through(
        tables.read("observations"), tables.read("entities")
    )


def learn_macro_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two principal component scores per entity and year from all indicators except the exchange rate."""
    tables = InputTables(spark, data_dir)
    measures = get_comparable_measures(tables.catalog.measures)
    wide_df = pivot(
        observed(tables.read("observations"), measures, ANALYSIS_YEARS), measures
    )
    return econometrics.principal_factors(wide_df, measures)


def learn_inflation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2021-2023 inflation as of 2020, alongside the no-change baseline and the actual values."""
    return forecast_inflation(_observations(spark, data_dir))


def learn_debt_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """For 2017-2022, predict the probability that debt reaches 90% of GDP the next year, training on earlier years."""
    return debt_distress_risk(_observations(spark, data_dir))


def learn_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unemployment for every missing year and for four years held out for evaluation."""
    return impute_unemployment(_observations(spark, data_dir), HELD_OUT_YEARS)


def learn_entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into five clusters by economic profile."""
    clustered_df = cluster_profiles(
        similarity.build_profiles(_observations(spark, data_dir))
    )
    return clustered_df.select(
        "entity", col(INFLATION).alias("mean_inflation"), "cluster_no", "distance"
    )


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest neighbours by economic profile."""
    return similarity.find_nearest_peers(
        similarity.build_profiles(_observations(spark, data_dir))
    )


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("observations")
