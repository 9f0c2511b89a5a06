"""Lineage for loaded figures, so a suspect value can be traced back to its API response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from macropanel.operators.series import observed
from macropanel.panel import DEBT, SERIES_KEY, PanelSpec

LINEAGE = "figure_lineage"


def figure_lineage(
    facts: DataFrame,
    values: DataFrame,
    debt_lookup: DataFrame,
    spec: PanelSpec,
    num_partitions: int,
) -> DataFrame:
    """Return one row per fact row and measure, with its ``source``, source year, raw value and response metadata.

    ``source`` is ``api``, ``fallback``, ``lookup`` or, for a null figure, ``none``. ``facts`` and the extracted
    ``values`` must contain only entities that passed validation, so cells are unique and a series' sources fit in one
    row. Both join sides are co-partitioned into ``num_partitions``, so each task sorts only its own partition of each.
    """
    lookup_values = observed(debt_lookup).withColumns(
        {"indicator": lit(DEBT), "origin": lit("lookup")}
    )
    candidates = values.unionByName(lookup_values, allowMissingColumns=True).where(
        spec.years.covers()
    )
    candidate_struct = struct("year", "origin", "value", "response_id", "fetched_at")
    is_lookup = col("origin") == "lookup"
    partitioned_candidates = candidates.repartition(num_partitions, *SERIES_KEY)
    candidates_by_series = partitioned_candidates.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(when(~is_lookup, candidate_struct))).alias("given"),
        collect_list(when(is_lookup, candidate_struct)).alias("looked_up"),
    )
    # Match the transform's precedence: observed or forward-filled value, then backward fill, then the debt lookup.
    source = expr(
        """coalesce(try_element_at(filter(given, offer -> offer.year <= year), -1), get(given, 0),
                    get(filter(looked_up, offer -> offer.year = year), 0))"""
    )
    figures = facts.unpivot(
        ["entity", "year"], list(spec.measures), "indicator", "value"
    )
    return (
        figures.repartition(num_partitions, *SERIES_KEY)
        .join(candidates_by_series, list(SERIES_KEY), "left")
        .withColumn("offer", source)
        .select(
            *figures.columns,
            coalesce("offer.origin", lit("none")).alias("source"),
            col("offer.year").alias("source_year"),
            col("offer.value").alias("raw_value"),
            "offer.response_id",
            "offer.fetched_at",
        )
    )
