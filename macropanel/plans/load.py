"""Full loads that build the warehouse tables from API responses or raw wide-format rows.

A run's tables and logs are committed atomically. An interrupted run publishes nothing and can safely be
restarted.
"""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from macropanel.operators.fill import build_entity_histories
from macropanel.operators.ordered import OrderedRows
from macropanel.operators.quality import counted_checks
from macropanel.operators.sizing import with_min_parallelism
from macropanel.panel import DEFAULT_SPEC, PanelSpec
from macropanel.plans import run_record
from macropanel.plans.extract import Extraction, extract
from macropanel.plans.gate import Gate, LoadResult, validate, write_run
from macropanel.plans.lineage import LINEAGE, figure_lineage
from macropanel.plans.transform import (
    clean,
    fact_columns,
    infer_measures,
    transform,
    build_validated_facts,
)
from macropanel.sources.catalog import Catalog
from macropanel.sources.tables import InputTables
from macropanel.storage.scratch import cached
from macropanel.storage.store import Draft
from macropanel.storage.warehouse import FACTS, Warehouse

SKIP_LOG = "skipped_series"
AUDIT_LOG = "run_audit"
METRIC_LOG = "run_metrics"


@dataclass(frozen=True)
class LoadInputs:
    """The inputs to a load from landed responses."""

    responses: DataFrame
    catalog: Catalog
    fallback: DataFrame
    debt_lookup: DataFrame

    @classmethod
    def of(cls, tables: InputTables) -> "LoadInputs":
        responses = tables.read("api_responses")
        return cls(
            responses,
            tables.catalog,
            tables.read("fallback_series"),
            tables.read("debt_lookup"),
        )


def run_etl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    run_at: datetime | None = None,
    gate: Gate = Gate.DROP_FAILED,
) -> LoadResult:
    """Run a full load from the input tables in ``data_dir`` into ``warehouse_dir``."""
    return load_responses(
        LoadInputs.of(InputTables(spark, data_dir)),
        Warehouse(spark, warehouse_dir),
        run_at,
        gate,
    )


def build_loaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that loading ``annual_panel`` would store, as a lazy plan for downstream reports."""
    tables = InputTables(spark, data_dir)
    return build_validated_facts(
        tables.read("annual_panel"), tables.read("debt_lookup")
    )


def load_responses(
    inputs: LoadInputs,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    gate: Gate = Gate.DROP_FAILED,
    spec: PanelSpec = DEFAULT_SPEC,
    trace: bool = False,
) -> LoadResult:
    """Extract, transform, validate and load the catalog's measures, logging skipped series, an audit and metrics.

    If ``trace`` is set, also write the lineage table. Once that table exists, later response loads keep it up to date.
    """
    run_at = run_at or datetime.now(UTC)
    spec = replace(spec, measures=inputs.catalog.measures)
    extraction = extract(inputs.responses, inputs.catalog, inputs.fallback)
    wide_df = extraction.counted_rows().repartition("entity")
    yearly_rows = OrderedRows.bounded(
        wide_df.where(spec.years.covers()), ["entity"], ["year"]
    )
    with (
        with_min_parallelism(warehouse.spark, extraction.tasks),
        cached(wide_df),
        cached(transform(yearly_rows, inputs.debt_lookup, spec, run_at)) as facts,
        warehouse.change() as draft,
    ):
        result = validate(facts, draft, run_at, gate, spec, counted_checks(spec.years))
        loads = [_prepare_table_load(result, facts, warehouse, draft, spec)]
        if trace or LINEAGE in draft.tables:
            valid_values = result.passing(extraction.values)
            lineage = figure_lineage(
                result.passing(facts),
                valid_values,
                inputs.debt_lookup,
                spec,
                extraction.tasks,
            )
            loads.append(
                partial(
                    draft.replace,
                    LINEAGE,
                    result.with_kept_rows(lineage, draft, LINEAGE),
                )
            )
        sources = extraction.series.drop("skip_reason"), inputs.fallback.select(
            "entity"
        )
        with cached(
            run_record.compute_entity_totals(wide_df, result.checks, spec, *sources)
        ) as totals:
            audit = run_record.build_audit(totals, result.loaded)
            metrics = run_record.metrics(totals)
            logs = {
                SKIP_LOG: extraction.skipped_series,
                AUDIT_LOG: audit,
                METRIC_LOG: metrics,
            }
            write_run(result, draft, *loads, logs=logs)
    return replace(
        result,
        build_facts=partial(
            _expand_fact_rows, extraction, yearly_rows, inputs.debt_lookup, spec, run_at
        ),
    )


def load_panel(
    panel: DataFrame,
    debt_lookup: DataFrame | None,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    gate: Gate = Gate.DROP_FAILED,
    spec: PanelSpec = DEFAULT_SPEC,
) -> LoadResult:
    """Transform, validate and load a wide-format panel, and log metrics. Measures are inferred from numeric columns."""
    run_at = run_at or datetime.now(UTC)
    spec = replace(spec, measures=infer_measures(panel))
    with (
        cached(
            transform(build_entity_histories(panel, spec), debt_lookup, spec, run_at)
        ) as facts,
        warehouse.change() as draft,
    ):
        result = validate(facts, draft, run_at, gate, spec)
        wide_df = panel.withColumns({"origin": lit("panel"), "copies": lit(1.0)})
        logs = {
            METRIC_LOG: run_record.metrics(
                run_record.compute_entity_totals(wide_df, result.checks, spec)
            )
        }
        write_run(
            result,
            draft,
            _prepare_table_load(result, facts, warehouse, draft, spec),
            logs=logs,
        )
    return result


def _prepare_table_load(
    result: LoadResult,
    facts: DataFrame,
    warehouse: Warehouse,
    draft: Draft,
    spec: PanelSpec,
) -> partial:
    """Return a callable that overwrites the three warehouse tables from valid facts and rows the gate retains."""
    valid_facts = result.passing(facts).select(fact_columns(spec))
    return partial(
        warehouse.write_tables, draft, result.with_kept_rows(valid_facts, draft, FACTS)
    )


def _expand_fact_rows(
    extraction: Extraction,
    years: OrderedRows,
    debt_lookup: DataFrame,
    spec: PanelSpec,
    run_at: datetime,
) -> DataFrame:
    """Expand duplicate years into one fact row per value combination, filling gaps as they were for validation."""
    fill_values = clean(years, spec.measures).select(
        "entity", "year", struct(*spec.measures).alias("filler")
    )
    fill_exprs = {name: coalesce(name, col("filler")[name]) for name in spec.measures}
    filled_df = (
        extraction.wide_rows()
        .join(fill_values, ["entity", "year"])
        .withColumns(fill_exprs)
        .drop("filler")
    )
    histories = build_entity_histories(
        filled_df.withColumn("row_id", xxhash64(*spec.measures)), spec
    )
    return transform(histories, debt_lookup, spec, run_at).select(fact_columns(spec))
