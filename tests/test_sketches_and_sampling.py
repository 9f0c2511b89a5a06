"""Tests for sketch accuracy against exact results, and for stratified sampling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from macropanel.analytics import queries, sampling, sketches
from macropanel.sources.tables import InputTables
from tests.support import NEW_YEAR, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "hostile_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_sql(
        """SELECT indicator, year, list(value ORDER BY value) FROM observations
           WHERE NOT isnan(value) AND year BETWEEN 2000 AND 2023 GROUP BY ALL""",
        folder,
    )
    groups = {
        (indicator, year): np.array(values)
        for indicator, year, values in collect_sorted_rows(exact)
    }
    result = collect_sorted_rows(queries.approx_indicator_quantiles(spark, folder))
    assert len(result) == len(groups)
    for indicator, year, count, *estimates in result:
        values = groups[indicator, year]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        """SELECT indicator, coalesce(month, 'all'), count(DISTINCT entity), count(DISTINCT (entity, year))
           FROM (SELECT *, strftime(make_timestamp(epoch_us(published_at)), '%Y-%m') AS month FROM indicator_revisions)
           GROUP BY indicator, ROLLUP (month)""",
        folder,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_distinct_revised_cells(spark, folder)
        )
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in collect_sorted_rows(exact)
    }


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_dir):
    revisions = InputTables(spark, large_dir).read("indicator_revisions")
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            sketches.distinct_revision_counts(sketches.monthly_revision_sketches(df))
        )
        for df in (
            revisions.coalesce(1),
            revisions.union(revisions).repartition(7, "value"),
        )
    )
    assert baseline_counts == counts_with_duplicates


def test_most_revised_entities_reports_only_heavy_hitters(spark, folder):
    exact = run_sql(
        """SELECT indicator, entity, count(*), sum(count(*)) OVER (PARTITION BY indicator)::BIGINT
           FROM indicator_revisions GROUP BY indicator, entity""",
        folder,
    )
    expected = {row[:2]: row[2:] for row in collect_sorted_rows(exact)}
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_most_revised_entities(spark, folder)
        )
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.002 * total
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert expected[key][1] == total and expected[key][0] >= 0.001 * total >= abs(
            estimate - expected[key][0]
        )


def test_heavy_hitters_are_detected_beyond_sketch_capacity(spark):
    row_id = col("id")
    entity = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 1500 < 5, "edge")
        .when(row_id % 1500 == 7, "light")
    )
    revisions = spark.range(600_000).select(
        lit("x").alias("indicator"),
        entity.otherwise(row_id.cast("string")).alias("entity"),
    )
    reported = dict(
        collect_sorted_rows(
            sketches.most_revised_entities(revisions), "entity", "estimated_rows"
        )
    )
    assert reported == pytest.approx({"hot": 200_000, "edge": 1200}, abs=600)


def test_distinct_counts_stay_accurate_at_high_cardinality(spark):
    revisions = spark.range(600_000).select(
        lit("x").alias("indicator"),
        floor(col("id") / 3).cast("string").alias("entity"),
        (col("id") % 3).alias("year"),
        lit(NEW_YEAR).alias("published_at"),
    )
    for _, _, *counts in collect_sorted_rows(
        sketches.distinct_revision_counts(sketches.monthly_revision_sketches(revisions))
    ):
        assert counts == pytest.approx([200_000, 600_000], rel=0.03)


def test_stratified_sample_takes_ten_percent_per_region_with_full_histories(
    spark, folder
):
    entities = run_sql(
        """SELECT entity, coalesce(region_name, 'unknown') AS region, count(*) OVER (PARTITION BY region),
                  (SELECT count(*) FROM observations WHERE entity = entities.entity)
           FROM entities""",
        folder,
    )
    sample = queries.sample_entities_by_region(spark, folder)
    sampled_rows = collect_sorted_rows(
        sample, "entity", "region_name", "region_size", "observation_rows"
    )
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        collect_sorted_rows(entities)
    )
    per_region = collect_sorted_rows(
        sample.groupBy("region_name").agg(F.count("*"), F.round(F.sum("weight"), 6))
    )
    assert set(per_region) == {
        (region, math.ceil(size / 10), size)
        for _, region, size, _ in collect_sorted_rows(entities)
    }


def test_sample_depends_only_on_seed(spark, large_dir, request):
    entities = InputTables(spark, large_dir).read("entities")
    sampled_rows = collect_sorted_rows(sampling.sample_entities(entities))
    request.getfixturevalue("tiny_groups")
    assert (
        collect_sorted_rows(
            sampling.sample_entities(entities.repartition(5, "population"))
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sampling.sample_entities(entities, seed=1)) != sampled_rows
    )
