"""Data vintages: version history per cell, point-in-time panel snapshots and revision statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from macropanel.functions.instants import utc_midnight
from macropanel.functions.numbers import difference, has_value, nan_to_null, round2
from macropanel.operators.ordered import OrderedRows, next_value, previous_non_null
from macropanel.panel import (
    ANALYSIS_YEARS,
    CELL_KEY,
    GROWTH,
    HEADLINE_MEASURES,
    INFLATION,
    YearWindow,
)
from macropanel.revisions.cells import PUBLICATION_ORDER, select_revision_values


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each cell, with one row per version and its validity interval.

    A republished value or a duplicate revision extends the existing version. A withdrawal is a version with a null
    value.
    """
    timeline = OrderedRows.of(
        select_revision_values(revisions),
        CELL_KEY,
        PUBLICATION_ORDER,
        ignores_copies=True,
    )
    # Wrap the value in a struct to distinguish a withdrawal (null value) from no previous revision (null struct).
    value_struct = struct("value")
    changes = timeline.scan(before=previous_non_null(value_struct)).where(
        ~value_struct.eqNullSafe(col("before"))
    )
    return changes.scan(valid_to=next_value(col("published_at"))).rows.select(
        "revision_id",
        *CELL_KEY,
        "value",
        col("published_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def panel_as_of(
    revisions: DataFrame,
    dates: Sequence[date],
    measures: Sequence[str] = HEADLINE_MEASURES,
    years: YearWindow = ANALYSIS_YEARS,
) -> DataFrame:
    """Return a snapshot of the wide panel as of the start (UTC) of each date.

    The cutoff applies to ``received_at``, not ``published_at``. All snapshots are computed in a single aggregation,
    without duplicating the revisions per date or joining them to the dates.
    """
    relevant = revisions.where(
        col("indicator").isin(*measures)
        & years.covers()
        & (col("received_at") < utc_midnight(max(dates)))
    )
    value = nan_to_null("value")
    sort_key = struct(*PUBLICATION_ORDER)
    snapshots = []
    for as_of_date in dates:
        is_known = col("received_at") < utc_midnight(as_of_date)
        values = [
            max_by(value, when(is_known & (col("indicator") == name), sort_key)).alias(
                name
            )
            for name in measures
        ]
        snapshots.append(struct(lit(as_of_date).alias("as_of"), *values))
    panel = relevant.groupBy("entity", "year").agg(array(*snapshots).alias("snapshots"))
    return (
        panel.select("entity", "year", inline("snapshots"))
        .where(coalesce(*measures).isNotNull())
        .select("as_of", "entity", "year", *measures)
    )


def revision_sizes(revisions: DataFrame) -> DataFrame:
    """Count revised cells per indicator and year, and summarize the direction and size of first-to-last changes."""
    sort_key = struct(*PUBLICATION_ORDER)
    cell_stats = (
        select_revision_values(revisions.where(has_value()))
        .distinct()
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("revisions"),
            (max_by("value", sort_key) - min_by("value", sort_key)).alias("drift"),
        )
    )
    abs_drift = when(col("revisions") > 1, F.abs("drift"))
    return cell_stats.groupBy("indicator", "year").agg(
        count("*").alias("cells"),
        F.sum("revisions").alias("revisions"),
        count(abs_drift).alias("revised_cells"),
        count_if(col("drift") > 0).alias("raised_cells"),
        count_if(col("drift") < 0).alias("lowered_cells"),
        avg(abs_drift).alias("mean_abs_drift"),
        F.max(abs_drift).alias("max_abs_drift"),
    )


def real_growth_releases(revisions: DataFrame) -> DataFrame:
    """Return each growth release minus the same year's inflation value as of its publication time.

    The as-of join is a single ordered scan over both indicators' revisions, which avoids generating candidate pairs.
    """
    is_growth = col("indicator") == GROWTH
    is_inflation = col("indicator") == INFLATION
    releases = select_revision_values(
        revisions.where(is_inflation | (is_growth & has_value()))
    )
    # Sort inflation first on timestamp ties, so a growth release matches inflation published at the same time.
    timeline = OrderedRows.of(
        releases.withColumn("is_growth", is_growth).drop("indicator"),
        ["entity", "year"],
        ["published_at", "is_growth", "revision_id"],
        ignores_copies=True,
    )
    with_inflation = timeline.scan(
        inflation=previous_non_null(
            when(~col("is_growth"), struct("revision_id", "value"))
        ),
        previous_id=previous_non_null(col("revision_id")),
    )
    is_first_occurrence = ~equal_null("revision_id", "previous_id")
    return with_inflation.rows.where(col("is_growth") & is_first_occurrence).select(
        "revision_id",
        "entity",
        "year",
        "published_at",
        col("inflation.revision_id").alias("inflation_revision_id"),
        difference(round2(col("value")), round2(col("inflation.value"))).alias(
            "real_gdp_proxy"
        ),
    )
