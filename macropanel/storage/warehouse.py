"""The warehouse: a fact table and two narrower derived tables, always committed atomically."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
)

from macropanel.functions.numbers import change_kind, difference
from macropanel.operators.ranking import by_year
from macropanel.panel import CHANGE_MEASURES, HEADLINE_MEASURES, MEASURES
from macropanel.storage.scratch import materialize
from macropanel.storage.store import Draft, Store, run_in_parallel

FACTS = "macro_indicators"
SUMMARY = "macro_summary"
CHANGES = "yearly_changes"


def _double_columns_ddl(names, suffix: str = "") -> str:
    return ", ".join(f"{name}{suffix} double" for name in names)


SCHEMAS = {
    FACTS: (
        f"entity string, year int, {_double_columns_ddl(MEASURES)}, inflation_band string, fx_yoy_change_pct double, "
        "debt_sustainability string, real_gdp_proxy double, data_source string, loaded_at string"
    ),
    SUMMARY: (
        f"entity string, year int, {_double_columns_ddl(HEADLINE_MEASURES)}, inflation_band string, debt_sustainability string"
    ),
    CHANGES: f"entity string, year int, {_double_columns_ddl(CHANGE_MEASURES)}, {_double_columns_ddl(CHANGE_MEASURES, '_yoy')}",
}


def macro_summary(facts: DataFrame) -> DataFrame:
    """Select the four headline measures and the two risk labels."""
    return facts.select(
        "entity", "year", *HEADLINE_MEASURES, "inflation_band", "debt_sustainability"
    )


def yearly_changes(facts: DataFrame) -> DataFrame:
    """Return inflation, growth and the exchange rate, each with its difference from the entity's previous row."""
    window = by_year()
    yoy_columns = [
        difference(col(name), lag(name).over(window)).alias(f"{name}_yoy")
        for name in CHANGE_MEASURES
    ]
    return facts.select("entity", "year", *CHANGE_MEASURES, *yoy_columns)


DERIVED_TABLES = {SUMMARY: macro_summary, CHANGES: yearly_changes}


def build_warehouse_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the three warehouse tables from validated fact rows, keyed by table name."""
    return {
        FACTS: facts,
        **{name: derive(facts) for name, derive in DERIVED_TABLES.items()},
    }


def find_restated_figures(
    before_df: DataFrame, after_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the cells that differ between two fact table versions, including through gap filling or entity removal."""
    old_df, new_df = (
        facts.select("entity", "year", struct(*measures).alias(side))
        for side, facts in (("old", before_df), ("new", after_df))
    )
    value_pairs = [
        struct(
            lit(name),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in measures
    ]
    return (
        old_df.join(new_df, ["entity", "year"], "full")
        .where(~equal_null("old", "new"))
        .select(
            "entity",
            "year",
            inline(array(*value_pairs)).alias("indicator", "old_value", "new_value"),
        )
        .withColumn("change", change_kind(col("old_value"), col("new_value")))
        .where(isnotnull("change"))
    )


class Warehouse(Store):
    """A store for the three warehouse tables. ``on_written`` is called with each table's name once it is written."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_written: Callable[[str], None] = lambda table: None,
    ):
        super().__init__(spark, root)
        self._on_written = on_written

    def tables(self) -> dict[str, DataFrame]:
        """Read all three tables from one snapshot. Before the first load they are empty, with their full schema."""
        snapshot = self.snapshot()
        return {name: snapshot.read(name, schema) for name, schema in SCHEMAS.items()}

    def table(self, name: str) -> DataFrame:
        """Read one of the three warehouse tables by name."""
        return self.read(name, SCHEMAS[name])

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query with the three tables and any load logs registered as temporary views.

        Existing temporary views with the same names are renamed for the duration of the call and then restored.
        """
        snapshot = self.snapshot()
        existing_views = {
            view.viewName
            for view in self.spark.sql("SHOW VIEWS").where("isTemporary").collect()
        }
        with ExitStack() as stack:
            for name in {*SCHEMAS, *snapshot.tables}:
                if name in existing_views:
                    backup_name = f"{name}_{uuid.uuid4().hex}"
                    self.spark.sql(f"ALTER VIEW {name} RENAME TO {backup_name}")
                    stack.callback(
                        self.spark.sql, f"ALTER VIEW {backup_name} RENAME TO {name}"
                    )
                snapshot.read(name, SCHEMAS.get(name)).createOrReplaceTempView(name)
                stack.callback(self.spark.catalog.dropTempView, name)
            return self.spark.sql(query)

    def load(self, facts: DataFrame) -> None:
        """Overwrite all three tables from validated fact rows."""
        with self.change() as draft:
            self.write_tables(draft, facts)

    def write_tables(
        self, draft: Draft, facts: DataFrame, key: Sequence[str] = ()
    ) -> None:
        """Overwrite the three tables in ``draft``. If ``key`` is given, bucket them for incremental updates."""

        def write(name: str, df: DataFrame) -> DataFrame:
            written_df = draft.replace(name, df, key)
            self._on_written(name)
            return written_df

        stored_df = write(FACTS, facts)
        run_in_parallel(
            self.spark,
            *[
                partial(write, name, derive(stored_df))
                for name, derive in DERIVED_TABLES.items()
            ],
        )

    def update_tables(
        self, draft: Draft, facts: DataFrame, entities: DataFrame
    ) -> None:
        """Replace the rows of ``entities`` in all three tables in ``draft`` with rows built from ``facts``.

        ``entities`` must be materialized.
        """

        def write(name: str, df: DataFrame) -> None:
            draft.replace_groups(name, df, entities)
            self._on_written(name)

        run_in_parallel(
            self.spark,
            *[
                partial(write, *table)
                for table in build_warehouse_tables(materialize(facts, "facts")).items()
            ],
        )
