"""Standard reports over all entities. Grouping, ranking and row limits are applied per entity.

Ranked reports store their ordering in ``row_no`` to avoid a global sort.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, lag, lit

from macropanel.functions.bands import (
    CREDIT_DEPTHS,
    DEBT_ALERTS,
    FX_REGIMES,
    VERY_HIGH_INFLATION,
    decade,
)
from macropanel.functions.numbers import difference, exact_mean
from macropanel.operators.ranking import by_year, extremes, with_row_number, top_k
from macropanel.panel import CREDIT, DEBT, FX_RATE, GROWTH, INFLATION
from macropanel.storage.addresses import publish
from macropanel.storage.warehouse import CHANGES, FACTS, Warehouse


def macro_summary(facts: DataFrame) -> DataFrame:
    """Return headline measures and risk labels, ranked newest year first."""
    return with_row_number(facts, ["entity"], [desc("year")]).select(
        "entity",
        "year",
        "row_no",
        INFLATION,
        GROWTH,
        col(FX_RATE).alias("usd_rate"),
        col(DEBT).alias("govt_debt_pct_gdp"),
        "inflation_band",
        "debt_sustainability",
    )


def decade_averages(facts: DataFrame) -> DataFrame:
    """Compute average inflation, growth, exchange rate and debt by decade."""
    return facts.groupBy("entity", decade(col("year")).alias("decade")).agg(
        exact_mean(INFLATION).alias("avg_inflation"),
        exact_mean(GROWTH).alias("avg_gdp_growth"),
        exact_mean(FX_RATE).alias("avg_usd_rate"),
        exact_mean(DEBT, places=1).alias("avg_debt_pct_gdp"),
    )


def high_inflation(facts: DataFrame, above: float = VERY_HIGH_INFLATION) -> DataFrame:
    """Return the years with inflation strictly above the threshold, ranked highest first."""
    ranked = with_row_number(
        facts.where(col(INFLATION) > above), ["entity"], [desc(INFLATION), "year"]
    )
    return ranked.select(
        "entity",
        "year",
        "row_no",
        INFLATION,
        GROWTH,
        FX_RATE,
        col("real_gdp_proxy").alias("real_gdp_approx"),
    )


def recent_changes(changes: DataFrame, rows: int = 10) -> DataFrame:
    """Return each entity's latest yearly changes, ranked newest first."""
    return top_k(changes, ["entity"], [desc("year")], rows).select(
        "entity",
        "year",
        "row_no",
        INFLATION,
        col(f"{INFLATION}_yoy").alias("inflation_change"),
        GROWTH,
        col(f"{GROWTH}_yoy").alias("gdp_change"),
        FX_RATE,
        col(f"{FX_RATE}_yoy").alias("fx_change"),
    )


def debt_breakdown(facts: DataFrame) -> DataFrame:
    """Compute the year count, average growth and average inflation per debt class, ranked most frequent first."""
    debt_class_stats = facts.groupBy("entity", "debt_sustainability").agg(
        count("*").alias("years_count"),
        exact_mean(GROWTH).alias("avg_gdp_growth"),
        exact_mean(INFLATION).alias("avg_inflation"),
    )
    ranked = with_row_number(
        debt_class_stats, ["entity"], [desc("years_count"), "debt_sustainability"]
    )
    return ranked.select(
        "entity",
        "debt_sustainability",
        "row_no",
        "years_count",
        "avg_gdp_growth",
        "avg_inflation",
    )


def fx_regime(facts: DataFrame) -> DataFrame:
    """Return inflation with the yearly exchange rate change and its FX regime."""
    change_column = "fx_yoy_change_pct"
    non_null_changes = facts.where(isnotnull(change_column))
    return non_null_changes.select(
        "entity",
        "year",
        INFLATION,
        change_column,
        FX_REGIMES.label(change_column).alias("fx_regime"),
    )


def growth_extremes(facts: DataFrame, years: int = 5) -> DataFrame:
    """Return the top and bottom years by GDP growth, breaking ties by earliest year."""
    ranked = extremes(facts, ["entity"], GROWTH, "year", years)
    return ranked.select("entity", "category", "year", "row_no", GROWTH, INFLATION)


def credit_depth(facts: DataFrame) -> DataFrame:
    """Return private credit with its change from the previous row and its credit depth class."""
    return facts.select(
        "entity",
        "year",
        CREDIT,
        difference(col(CREDIT), lag(CREDIT).over(by_year())).alias("yoy_change"),
        CREDIT_DEPTHS.label(CREDIT).alias("credit_depth"),
    )


def chart_series(facts: DataFrame) -> DataFrame:
    """Return the dashboard's five measures with the debt alert colour for each year."""
    debt_alert = DEBT_ALERTS.label(DEBT).alias("debt_alert")
    return facts.select(
        "entity", "year", INFLATION, GROWTH, FX_RATE, CREDIT, DEBT, debt_alert
    )


# Report name -> (source warehouse table, builder function).
REPORTS = {
    "macro_summary": (FACTS, macro_summary),
    "decade_averages": (FACTS, decade_averages),
    "high_inflation": (FACTS, high_inflation),
    "recent_changes": (CHANGES, recent_changes),
    "debt_breakdown": (FACTS, debt_breakdown),
    "fx_regime": (FACTS, fx_regime),
    "growth_extremes": (FACTS, growth_extremes),
    "credit_depth": (FACTS, credit_depth),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from ``REPORTS`` against the warehouse tables."""
    table_name, build_report = REPORTS[name]
    return build_report(warehouse.table(table_name))


def sort_for_display(report: DataFrame) -> DataFrame:
    """Sort a report by entity, then by category (top before bottom) if present, then by rank or period."""
    category_order = [desc("category")] if "category" in report.columns else []
    sort_column = next(
        name for name in ("row_no", "year", "decade") if name in report.columns
    )
    return report.orderBy("entity", *category_order, sort_column)


def publish_pack(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Publish one load's reports as Parquet to ``output_dir/<name>`` and return row counts per report and entity."""
    spark = warehouse.spark
    tables = warehouse.tables()
    reports = {
        name: build_report(tables[table_name])
        for name, (table_name, build_report) in REPORTS.items()
    }
    publish(
        spark,
        {f"{output_dir}/{name}": df.write.parquet for name, df in reports.items()},
    )
    published_reports = [
        spark.read.schema(df.schema)
        .parquet(f"{output_dir}/{name}")
        .select(lit(name).alias("report_name"), "entity")
        for name, df in reports.items()
    ]
    return (
        reduce(DataFrame.union, published_reports)
        .groupBy("report_name", "entity")
        .agg(count("*").alias("row_count"))
    )
