"""Extract phase: parse landed API responses into the values to load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from macropanel.operators.align import align_counted, align_outer
from macropanel.operators.quality import out_of_range_conditions
from macropanel.operators.series import observed, with_fallback
from macropanel.operators.sizing import with_min_parallelism, estimate_task_count
from macropanel.panel import SERIES_KEY
from macropanel.sources.catalog import Catalog
from macropanel.sources.envelope import (
    FETCH_ORDER,
    PAGE_KEY,
    get_latest_pages,
    parse_responses,
)
from macropanel.storage.scratch import materialize

_WIDE_KEYS = ("entity", "year", "origin")
_FULL_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class Extraction:
    """The result of the extract phase.

    ``values`` holds long-format rows with an ``origin`` of ``api`` or ``fallback``; API rows also have ``response_id``
    and ``fetched_at``. ``series`` has one row per requested series, with its ``value_count`` and, if it yielded no
    values, a ``skip_reason``. ``tasks`` is the number of partitions needed for each to fit in a task's memory.
    """

    values: DataFrame
    series: DataFrame
    measures: tuple[str, ...]
    tasks: int

    @property
    def skipped_series(self) -> DataFrame:
        return self.series.where(isnotnull("skip_reason")).select(
            *SERIES_KEY, "skip_reason"
        )

    def wide_rows(self) -> DataFrame:
        """Pivot to one column per measure and one row per year, or per value combination for duplicate years."""
        return align_outer(self.values, self.measures, _WIDE_KEYS)

    def counted_rows(self) -> DataFrame:
        """Return one row per year, with total and out-of-range counts of the ``wide_rows`` it represents."""
        return align_counted(
            self.values, self.measures, out_of_range_conditions(), _WIDE_KEYS
        )


def extract(responses: DataFrame, catalog: Catalog, fallback: DataFrame) -> Extraction:
    """Extract the values of each catalog series, using the latest response for each page.

    A series with any invalid page is skipped, because a partial series would be filled as if it had gaps. The entity's
    other series are unaffected. Entities with no usable series use fallback values. Bodies are parsed once, eagerly.
    """
    named_responses = catalog.name_series(responses)
    parsed = parse_responses(named_responses)
    latest_pages = get_latest_pages(
        parsed.select(
            *PAGE_KEY,
            *FETCH_ORDER,
            "indicator",
            "problem",
            "values.year",
            "values.value"
        )
    )
    # The value count is unknown before parsing, so size these two steps by the input partition count.
    with with_min_parallelism(
        responses.sparkSession, named_responses.rdd.getNumPartitions()
    ):
        pages = materialize(
            latest_pages.withColumn("value_count", size("value")).drop("code"), "pages"
        )
        series = materialize(_summarize_series_outcomes(pages), "series")
    # Avoid a broadcast join: the series table grows with the input and is much larger in memory than on disk.
    usable_series = series.where(isnull("skip_reason")).hint("merge")
    fallback_values = observed(fallback, catalog.measures)
    num_partitions = _estimate_extract_task_count(series, fallback_values)
    # Co-locate an entity's series before exploding so alignment reduces them map-side. Adding page limits skew.
    partitioned_pages = pages.join(
        usable_series, list(SERIES_KEY), "left_semi"
    ).repartition(num_partitions, "entity", "page")
    api_values = partitioned_pages.select(
        *SERIES_KEY, *FETCH_ORDER, inline(arrays_zip("year", "value"))
    )
    values = with_fallback(
        api_values,
        fallback_values,
        source_origin="api",
        covered=usable_series,
        source_columns=FETCH_ORDER,
    )
    return Extraction(values, series, catalog.measures, num_partitions)


def _summarize_series_outcomes(pages: DataFrame) -> DataFrame:
    problem = F.min("problem")
    value_count = F.sum("value_count")
    return pages.groupBy(*SERIES_KEY).agg(
        when(problem.isNull(), value_count).otherwise(0).alias("value_count"),
        coalesce(problem, when(value_count == 0, "no values")).alias("skip_reason"),
    )


def _estimate_extract_task_count(series: DataFrame, fallback_values: DataFrame) -> int:
    """Estimate tasks from the number of API and fallback values. A skipped series counts as one, for its log row."""
    counts = series.select(greatest("value_count", lit(1)).alias("values")).union(
        fallback_values.select(lit(1))
    )
    (total_values,) = counts.agg(zeroifnull(F.sum("values"))).first()
    return estimate_task_count(
        series.sparkSession, total_values / _FULL_GROUPS_PER_TASK
    )
