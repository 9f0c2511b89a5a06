"""Maintain the cells table (one row per entity, indicator and year) by upserting revisions.

A withdrawn cell is kept as a tombstone with a null value, so a late-arriving older revision cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from macropanel.functions.numbers import nan_to_null
from macropanel.operators.ranking import latest, filter_newer_than_stored
from macropanel.operators.series import observed
from macropanel.panel import CELL_KEY
from macropanel.storage.scratch import scratch_scope, materialize
from macropanel.storage.store import Draft, Store

CELLS = "cells"
PUBLICATION_ORDER = ("published_at", "revision_id")


def select_revision_values(revisions: DataFrame) -> DataFrame:
    """Select the cell key, value and version columns, normalizing ``value`` to null for withdrawals."""
    return revisions.select(
        *CELL_KEY, nan_to_null("value").alias("value"), "revision_id", "published_at"
    )


def last_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest published revision for each cell. Duplicate deliveries do not affect the result."""
    return latest(select_revision_values(revisions), CELL_KEY, PUBLICATION_ORDER)


def build_extracted_cells(observations: DataFrame) -> DataFrame:
    """Build unrevised cells from a bulk extract, keeping the maximum value for duplicate keys."""
    return _with_null_revision_columns(
        observed(observations).groupBy(*CELL_KEY).agg(F.max("value").alias("value"))
    )


def revised_cells(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions to a bulk extract in a single shuffle. Any revision supersedes the extracted row."""
    candidates = _with_null_revision_columns(observed(observations)).unionByName(
        select_revision_values(revisions)
    )
    return latest(candidates, CELL_KEY, [*PUBLICATION_ORDER, "value"])


def merge_into(draft: Draft, revisions: DataFrame) -> DataFrame:
    """Upsert each cell's latest revision unless the stored one is at least as recent, and return the upserted rows."""
    incoming_revisions = materialize(last_revisions(revisions), "arrivals")
    stored_revisions = draft.read_matching(
        CELLS, incoming_revisions.select(*CELL_KEY)
    ).where(isnotnull("revision_id"))
    return draft.upsert(
        CELLS,
        filter_newer_than_stored(
            incoming_revisions, stored_revisions, CELL_KEY, PUBLICATION_ORDER
        ),
        CELL_KEY,
    )


def merge_batch(store: Store, revisions: DataFrame) -> None:
    """Insert, update and soft-delete stored cells. The merge is idempotent and independent of batch order."""
    with scratch_scope(), store.change() as draft:
        merge_into(draft, revisions)


def current_cells(store: Store) -> DataFrame:
    """Return the stored cells, excluding tombstones (null values)."""
    return store.read(CELLS).where(isnotnull("value"))


def _with_null_revision_columns(cells: DataFrame) -> DataFrame:
    null_literal = lit(None)
    return cells.select(
        *CELL_KEY,
        "value",
        null_literal.cast("bigint").alias("revision_id"),
        null_literal.cast("timestamp").alias("published_at")
    )
