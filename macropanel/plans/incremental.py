"""Incremental warehouse refresh from the revision feed. Only changed entities are rebuilt and rewritten.

The warehouse also stores the source cells of its facts, so an entity can be rebuilt without replaying the feed.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macropanel.operators.align import pivot
from macropanel.operators.ordered import OrderedRows
from macropanel.operators.series import observed
from macropanel.panel import CELL_KEY, DEFAULT_SPEC, PanelSpec
from macropanel.plans.gate import Gate, LoadResult, validate, write_run
from macropanel.plans.transform import fact_columns, transform
from macropanel.revisions.cells import CELLS, merge_into, revised_cells
from macropanel.storage.scratch import cached, scratch_scope
from macropanel.storage.store import Draft
from macropanel.storage.warehouse import FACTS, Warehouse, find_restated_figures

REBUILT_ENTITIES = "rebuilt_entities"


def run_initial_load(
    observations: DataFrame,
    revisions: DataFrame,
    debt_lookup: DataFrame,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> LoadResult:
    """Overwrite the warehouse from a bulk extract and the revisions received so far."""
    with warehouse.change() as draft:
        cells = draft.replace(
            CELLS,
            revised_cells(
                _filter_in_scope(observations, spec), _filter_in_scope(revisions, spec)
            ),
            CELL_KEY,
        )
        return _load_cells(
            cells,
            debt_lookup,
            draft,
            run_at,
            spec,
            partial(warehouse.write_tables, key=["entity"]),
        )


def apply_revisions(
    revisions: DataFrame,
    debt_lookup: DataFrame,
    warehouse: Warehouse,
    run_at: datetime | None = None,
    spec: PanelSpec = DEFAULT_SPEC,
) -> LoadResult:
    """Merge the revisions, then rebuild and validate the changed entities. The result covers only those entities.

    A rebuilt entity that fails a check is deleted from the three warehouse tables. Only buckets containing changed
    entities are read and rewritten.
    """
    with scratch_scope(), warehouse.change() as draft:
        changed_entities = draft.replace(
            REBUILT_ENTITIES,
            merge_into(draft, _filter_in_scope(revisions, spec))
            .select("entity")
            .distinct(),
        )
        cells = draft.read_matching(CELLS, changed_entities)
        debt = debt_lookup.join(changed_entities, "entity", "left_semi")
        return _load_cells(
            cells,
            debt,
            draft,
            run_at,
            spec,
            partial(warehouse.update_tables, entities=changed_entities),
        )


def can_refresh(warehouse: Warehouse, spec: PanelSpec = DEFAULT_SPEC) -> bool:
    """Return whether the warehouse stores cells for exactly these measures. If not, use ``run_initial_load``."""
    return CELLS in warehouse.snapshot().tables and warehouse.table(
        FACTS
    ).columns == fact_columns(spec)


def get_last_refresh_restatements(
    warehouse: Warehouse, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the figures that ``apply_revisions`` just added, removed or changed, comparing only rebuilt entities."""
    current = warehouse.snapshot()
    snapshots = (warehouse.snapshot(current.version - 1), current)
    return find_restated_figures(
        *[
            snapshot.read_matching(FACTS, current.read(REBUILT_ENTITIES))
            for snapshot in snapshots
        ],
        spec.measures
    )


def _filter_in_scope(df: DataFrame, spec: PanelSpec) -> DataFrame:
    return df.where(col("indicator").isin(*spec.measures) & spec.years.covers())


def _load_cells(
    cells: DataFrame,
    debt_lookup: DataFrame,
    draft: Draft,
    run_at: datetime | None,
    spec: PanelSpec,
    write_tables: Callable[[Draft, DataFrame], None],
) -> LoadResult:
    run_at = run_at or datetime.now(UTC)
    # Stored cells are unique, so every entity is small and the pivot and all window functions can share one shuffle.
    wide_df = pivot(observed(cells).repartition("entity"), spec.measures)
    with cached(
        transform(
            OrderedRows.bounded(wide_df, ["entity"], ["year"]),
            debt_lookup,
            spec,
            run_at,
        )
    ) as facts:
        result = validate(facts, draft, run_at, Gate.DROP_FAILED, spec)
        write_run(
            result,
            draft,
            partial(
                write_tables, draft, result.passing(facts).select(fact_columns(spec))
            ),
        )
    return result
