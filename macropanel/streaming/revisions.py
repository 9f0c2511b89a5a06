"""Streaming jobs for the revision feed, which contains duplicates and rows that arrive months late.

Where a late row affects adjacent rows, as with sessions, alerts and differences, the job stores a compact summary of
the feed and recomputes the output table only for the groups affected by each micro-batch.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
)

from macropanel.analytics.register import with_entity_attributes
from macropanel.functions.bands import DEBT_CLASSES
from macropanel.functions.instants import to_micros, micros_between, utc_date
from macropanel.functions.numbers import has_value, nan_to_null, round2
from macropanel.operators.align import pivot
from macropanel.operators.ordered import OrderedRows, previous_non_null
from macropanel.operators.quality import out_of_range
from macropanel.operators.series import observed
from macropanel.panel import ANALYSIS_YEARS, CELL_KEY, CHANGE_MEASURES, DEBT, YearWindow
from macropanel.plans.transform import clean
from macropanel.revisions.cells import CELLS, PUBLICATION_ORDER, last_revisions
from macropanel.sources.catalog import Catalog
from macropanel.storage.scratch import cached, materialize
from macropanel.storage.store import Draft, Store
from macropanel.storage.warehouse import CHANGES, yearly_changes
from macropanel.streaming.runner import StreamJob

ACCEPTED = "accepted_revisions"
QUARANTINED = "quarantined_revisions"
DAILY_ACTIVITY = "daily_activity"
BAND_ALERTS = "band_change_alerts"
SESSIONS = "release_sessions"

_ID_BLOCK = "id_block"


def current_values(revisions: DataFrame) -> StreamJob:
    """Upsert each cell's latest published revision. ``cells.current_cells`` reads them, excluding withdrawals."""
    return StreamJob(
        last_revisions(revisions),
        lambda draft, batch_df: draft.upsert(CELLS, batch_df, CELL_KEY),
    )


def quality_routing(
    revisions: DataFrame, catalog: Catalog, years: YearWindow = ANALYSIS_YEARS
) -> StreamJob:
    """Deduplicate revisions and append each, with its validation ``outcome``, to the accepted or quarantine table."""
    outcome = (
        when(~col("indicator").isin(*catalog.measures), "unknown_indicator")
        .when(~years.covers(), "outside_window")
        .when(~has_value(), "withdrawal")
        .when(out_of_range(col("indicator"), round2(col("value"))), "out_of_range")
        .otherwise("ok")
    )
    is_accepted = col("outcome").isin("ok", "withdrawal")

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            draft.append(ACCEPTED, batch_df.where(is_accepted))
            draft.append(QUARANTINED, batch_df.where(~is_accepted))

    return StreamJob(
        _deduplicate_revisions(revisions).withColumn("outcome", outcome), process_batch
    )


def routed_revisions(store: Store) -> DataFrame:
    """Union both ``quality_routing`` tables from one snapshot, with an ``accepted`` flag marking the source table."""
    snapshot = store.snapshot()
    accepted_df = snapshot.read(ACCEPTED).withColumn("accepted", lit(True))
    quarantined_df = snapshot.read(QUARANTINED).withColumn("accepted", lit(False))
    return accepted_df.union(quarantined_df).select(
        "revision_id", "entity", "outcome", "accepted"
    )


def daily_activity(
    revisions: DataFrame,
    entities: DataFrame,
    late_after: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Maintain counts of revisions, withdrawals, late arrivals and entities by publication date and region.

    The stream aggregates by date and entity, so the distinct entity count is exact.
    """
    count_exprs = {
        "revisions": _count_distinct_revisions(lit(True)),
        "withdrawals": _count_distinct_revisions(~has_value()),
        "late_revisions": _count_distinct_revisions(
            micros_between("published_at", "received_at") > to_micros(late_after)
        ),
    }
    key = ["published_on", "entity", _ID_BLOCK]
    blocks_df = revisions.groupBy(
        utc_date("published_at").alias("published_on"), "entity", _id_block()
    ).agg(*[expr.alias(name) for name, expr in count_exprs.items()])

    def aggregate_by_region(stored_blocks_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
        entity_days_df = stored_blocks_df.groupBy("published_on", "entity").agg(
            *sum_exprs
        )
        grouped = with_entity_attributes(
            entity_days_df, entities, "region_name"
        ).groupBy("published_on", "region_name")
        return grouped.agg(*sum_exprs, count("*").alias("entity_count"))

    return StreamJob(
        blocks_df,
        _make_upsert_and_refresh_writer(
            "entity_days", key, DAILY_ACTIVITY, ["published_on"], aggregate_by_region
        ),
    )


def band_change_alerts(revisions: DataFrame) -> StreamJob:
    """Maintain alerts for revisions whose debt class differs from the previous one for the same entity and year."""
    cell_key = ["entity", "year"]
    labelled_df = revisions.where(col("indicator") == DEBT).select(
        "revision_id",
        *cell_key,
        "published_at",
        DEBT_CLASSES.label(round2(nan_to_null("value"))).alias("to_label")
    )

    def detect_band_changes(history_df: DataFrame) -> DataFrame:
        timeline = OrderedRows.of(history_df, cell_key, PUBLICATION_ORDER).scan(
            from_label=previous_non_null(col("to_label"))
        )
        transitions_df = timeline.rows.where("from_label != to_label")
        return transitions_df.select(
            "revision_id", *cell_key, "published_at", "from_label", "to_label"
        )

    process_batch = _make_upsert_and_refresh_writer(
        "debt_labels",
        [*cell_key, "revision_id"],
        BAND_ALERTS,
        cell_key,
        detect_band_changes,
    )
    return StreamJob(
        labelled_df, lambda draft, batch_df: process_batch(draft, batch_df.distinct())
    )


def release_sessions(
    revisions: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize each entity's revisions, starting a new session after a gap longer than ``max_gap``.

    The stream pre-aggregates into time slots of that length. A slot can't span two sessions, so sessions are built by
    merging slots, and even a heavily skewed entity has a slot count bounded by the time range.
    """
    gap_micros = to_micros(max_gap)
    slot = floor(unix_micros("published_at") / gap_micros).alias("slot")
    blocks_df = revisions.groupBy("entity", slot, _id_block()).agg(
        F.min("published_at").alias("started_at"),
        F.max("published_at").alias("ended_at"),
        _count_distinct_revisions(lit(True)).alias("revisions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    merge_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("revisions").alias("revisions"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]

    def sessionize(stored_blocks_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("entity").orderBy("slot")
        return (
            stored_blocks_df.groupBy("entity", "slot")
            .agg(*merge_exprs)
            .withColumn(
                "after_pause",
                micros_between(lag("ended_at").over(window), "started_at") > gap_micros,
            )
            .withColumn("session", count_if("after_pause").over(window))
            .groupBy("entity", "session")
            .agg(*merge_exprs)
            .drop("session")
        )

    return StreamJob(
        blocks_df,
        _make_upsert_and_refresh_writer(
            "release_slots",
            ["entity", "slot", _ID_BLOCK],
            SESSIONS,
            ["entity"],
            sessionize,
        ),
    )


def refresh_yearly_changes(
    revisions: DataFrame, years: YearWindow = ANALYSIS_YEARS
) -> StreamJob:
    """Incrementally refresh the yearly changes table.

    One revision can change gap-filled values and two differences, so each affected entity is recomputed in full.
    """
    cells_df = last_revisions(
        revisions.where(col("indicator").isin(*CHANGE_MEASURES) & years.covers())
    )

    def compute_changes(stored_cells_df: DataFrame) -> DataFrame:
        history = OrderedRows.bounded(
            pivot(observed(stored_cells_df), CHANGE_MEASURES), ["entity"], ["year"]
        )
        return yearly_changes(clean(history, CHANGE_MEASURES))

    return StreamJob(
        cells_df,
        _make_upsert_and_refresh_writer(
            CELLS, CELL_KEY, CHANGES, ["entity"], compute_changes
        ),
    )


def _id_block() -> Column:
    """Return the index of the block of 64 consecutive revision IDs that a row belongs to."""
    return shiftright("revision_id", 6).alias(_ID_BLOCK)


def _count_distinct_revisions(condition: Column) -> Column:
    """Return an aggregate that counts the distinct revisions matching ``condition`` within one ``_id_block``.

    Each revision sets one bit in a bitmap, so duplicates collapse before the shuffle and need no deduplication state.
    """
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("revision_id", 64).cast("int")
    )
    return bit_count(bit_or(when(condition, bitmask).otherwise(0)))


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate revisions by ``revision_id``.

    The stateful operator shuffles all duplicates of an ID to one task, so each Arrow batch is deduplicated first.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids, return_index=True)[1]] = True
        return pa.array(is_first)

    prefiltered_df = revisions.where(
        arrow_udf(is_first_in_batch, "boolean").asNondeterministic()("revision_id")
    )
    return prefiltered_df.dropDuplicates(["revision_id"])


def _make_upsert_and_refresh_writer(
    summary_table: str,
    key: Sequence[str],
    target_table: str,
    group_key: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
) -> Callable[[Draft, DataFrame], None]:
    """Build a batch writer that upserts into ``summary_table``, then refreshes the affected groups of ``target_table``.

    ``key`` and ``group_key`` start with the same column, so only the affected buckets of both tables are read.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        upserted_df = draft.upsert(summary_table, batch_df, key)
        if target_table not in draft.tables:
            draft.replace(target_table, derive(upserted_df), group_key)
            return
        affected_keys_df = materialize(
            upserted_df.select(*group_key).distinct(), "touched"
        )
        draft.replace_groups(
            target_table,
            derive(draft.read_matching(summary_table, affected_keys_df)),
            affected_keys_df,
        )

    return process_batch
