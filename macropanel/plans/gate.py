"""Data quality gate: validate fact rows, apply the gate policy, write to the warehouse and log the results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array

from macropanel.operators.quality import (
    QualityCheck,
    all_passed,
    check_results,
    standard_checks,
)
from macropanel.panel import PanelSpec
from macropanel.plans.transform import fact_columns
from macropanel.storage.store import Draft, run_in_parallel
from macropanel.storage.warehouse import Warehouse

RUN_LOG = "load_runs"
CHECK_LOG = "check_results"

_logger = logging.getLogger(__name__)


class Gate(Enum):
    """How a load handles entities that fail a quality check."""

    DROP_FAILED = "drop-failed"
    """Skip failed entities and delete their existing rows."""

    KEEP_LAST_GOOD = "keep-last-good"
    """Retain the existing rows of entities that failed or are absent from the run."""

    ALL_OR_NOTHING = "all-or-nothing"
    """Block the whole load if any entity fails, leaving the tables unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a run. ``loaded`` is false if the gate blocked it."""

    run_no: int
    run_at: datetime
    gate: Gate
    loaded: bool
    checks: DataFrame
    build_facts: Callable[[], DataFrame]

    @cached_property
    def facts(self) -> DataFrame:
        """The run's fact rows, including those of rejected entities. Built lazily on first access."""
        return self.build_facts()

    @property
    def rejected(self) -> DataFrame:
        """The entities that failed validation, each with the names of its ``failed_checks``."""
        failures = self.checks.where(~col("passed"))
        return failures.groupBy("entity").agg(
            sort_array(collect_list("check_name")).alias("failed_checks")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of rejected entities from ``df``."""
        return df.join(self.checks.where(~col("passed")), "entity", "left_anti")

    def with_kept_rows(
        self, new_rows: DataFrame, draft: Draft, table: str
    ) -> DataFrame:
        """Union ``new_rows`` with the existing rows of ``table`` that the gate policy retains.

        Retained rows are aligned to the schema of ``new_rows``, with nulls in any added columns.
        """
        if self.gate is not Gate.KEEP_LAST_GOOD or table not in draft.tables:
            return new_rows
        # Avoid a broadcast join: check results grow with the input and are much larger in memory than on disk.
        retained_rows = draft.read(table).join(
            self.checks.where("entity_passed").hint("merge"), "entity", "left_anti"
        )
        return new_rows.unionByName(retained_rows, allowMissingColumns=True).select(
            new_rows.columns
        )


def validate(
    facts: DataFrame,
    draft: Draft,
    run_at: datetime,
    gate: Gate,
    spec: PanelSpec,
    suite: Sequence[QualityCheck] | None = None,
) -> LoadResult:
    """Run and log the checks in ``suite``, which defaults to the standard checks."""
    results = check_results(facts, suite or standard_checks(spec.years))
    checks = draft.append(CHECK_LOG, _with_run_metadata(results, draft.version, run_at))
    should_load = gate is not Gate.ALL_OR_NOTHING or all_passed(checks)
    if not should_load:
        _logger.warning(
            "Run %d of %s is blocked by failed checks.", draft.version, draft.root
        )
    return LoadResult(
        draft.version,
        run_at,
        gate,
        should_load,
        checks,
        lambda: facts.select(fact_columns(spec)),
    )


def write_run(
    result: LoadResult,
    draft: Draft,
    *loads: Callable[[], object],
    logs: Mapping[str, DataFrame] | None = None
) -> None:
    """Write the run's logs and execute ``loads`` in parallel. If the gate blocked the run, write only the logs."""
    writes = list(loads) if result.loaded else []
    run_log = draft.spark.sql(
        "SELECT ? AS gate, ? AS loaded", [result.gate.value, result.loaded]
    )
    for name, log in {RUN_LOG: run_log, **(logs or {})}.items():
        writes.append(
            partial(
                draft.append,
                name,
                _with_run_metadata(log, result.run_no, result.run_at),
            )
        )
    run_in_parallel(draft.spark, *writes)


def get_last_loaded_runs(warehouse: Warehouse) -> DataFrame:
    """Return the ``run_no`` of the latest run that loaded each entity."""
    passed_checks = warehouse.read(CHECK_LOG).where("entity_passed")
    loaded_runs = warehouse.read(RUN_LOG).where("loaded")
    return (
        passed_checks.join(loaded_runs, "run_no", "left_semi")
        .groupBy("entity")
        .agg(F.max("run_no").alias("run_no"))
    )


def _with_run_metadata(log: DataFrame, run_no: int, run_at: datetime) -> DataFrame:
    return log.withColumns({"run_no": lit(run_no), "run_at": lit(run_at)})
