"""Report and feed queries over the validated annual panel. Each takes a SparkSession and the input data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, from_json, json_object_keys

from macropanel.panel import DEBT
from macropanel.plans.load import build_loaded_facts
from macropanel.reports import feeds, standard
from macropanel.storage.scratch import allocate_scratch_folder
from macropanel.storage.warehouse import Warehouse, macro_summary, yearly_changes


def report_macro_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline measures and risk labels, ranked newest year first."""
    return standard.macro_summary(build_loaded_facts(spark, data_dir))


def report_decade_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average inflation, growth, exchange rate and debt by decade."""
    return standard.decade_averages(build_loaded_facts(spark, data_dir))


def report_high_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years with inflation above 20%, ranked highest first."""
    return standard.high_inflation(build_loaded_facts(spark, data_dir))


def report_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest ten yearly changes in inflation, growth and the exchange rate."""
    return standard.recent_changes(yearly_changes(build_loaded_facts(spark, data_dir)))


def report_debt_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year count, average growth and average inflation per debt class."""
    return standard.debt_breakdown(build_loaded_facts(spark, data_dir))


def report_fx_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation with the yearly exchange rate change and its FX regime."""
    return standard.fx_regime(build_loaded_facts(spark, data_dir))


def report_growth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top five and bottom five years by GDP growth."""
    return standard.growth_extremes(build_loaded_facts(spark, data_dir))


def report_credit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private credit with its yearly change and credit depth class."""
    return standard.credit_depth(build_loaded_facts(spark, data_dir))


def report_pack_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, publish all eight reports from it and return the manifest."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.load(build_loaded_facts(spark, data_dir))
    return standard.publish_pack(warehouse, allocate_scratch_folder(spark, "reports"))


def dashboard_debt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's chart series with a red, amber or green debt alert for each year."""
    return standard.chart_series(build_loaded_facts(spark, data_dir))


def feed_full_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per entity, with an array per fact column, and read them back."""
    return feeds.write_feed(
        feeds.full_columns(build_loaded_facts(spark, data_dir)),
        allocate_scratch_folder(spark, "full"),
    )


def feed_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary as JSON and read it back, with a flag showing the debt field is present even when null."""
    records = feeds.summary_records(macro_summary(build_loaded_facts(spark, data_dir)))
    output_dir = allocate_scratch_folder(spark, "summary")
    feeds.write_feed(records, output_dir)
    parsed_lines = spark.read.text(output_dir).select(
        from_json("value", records.schema).alias("record"),
        array_contains(json_object_keys("value"), DEBT).alias("has_debt_field"),
    )
    return parsed_lines.select("record.*", "has_debt_field")


def feed_changes_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each entity's latest 15 yearly changes as JSON records and read them back."""
    records = feeds.change_records(yearly_changes(build_loaded_facts(spark, data_dir)))
    return feeds.write_feed(records, allocate_scratch_folder(spark, "changes"))
