"""Edge-case tests for rounding, band labels and date functions."""

from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from macropanel.functions import bands
from macropanel.functions.instants import utc_date, utc_month, format_utc_timestamp
from macropanel.functions.numbers import exact_mean, percent_change, round2
from macropanel.functions.stats import pearson
from macropanel.panel import PanelSpec, YearWindow
from macropanel.sources.catalog import MAX_MEASURES, Catalog
from tests.support import CATALOG, make_df


def evaluate(spark, expression, values, dtype="double"):
    return [
        row[0]
        for row in make_df(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_round2_matches_numpy_for_three_decimal_inputs(spark):
    rounded = (
        spark.range(-50_000, 50_001)
        .select(round2(col("id") / 1000))
        .toArrow()[0]
        .to_numpy()
    )
    np.testing.assert_array_equal(
        rounded, np.round(np.arange(-50_000, 50_001) / 1000, 2)
    )
    assert not np.signbit(rounded[rounded == 0]).any()


@pytest.mark.parametrize(
    ("values", "places", "mean"),
    [
        ([2.97, 2.98], 2, 2.98),
        ([-2.97, -2.98, None], 2, -2.98),
        ([1.0, 1.01], 2, 1.01),
        ([72.3, 72.4], 1, 72.4),
        ([0.04, 0.05], 1, 0.0),
        ([None], 2, None),
    ],
)
def test_exact_mean_rounds_ties_away_from_zero(spark, values, places, mean):
    assert evaluate(spark, exact_mean("x", places), values) == [mean]


def test_percent_change_is_null_when_previous_value_is_zero_or_null(spark):
    assert evaluate(spark, percent_change(lit(2.1), col("x")), [2, 0, None]) == [
        5.0,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("classifier", "first_words"),
    [
        (
            bands.INFLATION_BANDS,
            {
                None: "nan",
                5: "Low",
                5.01: "Moderate",
                10: "Moderate",
                20: "High",
                20.01: "Very",
            },
        ),
        (
            bands.DEBT_CLASSES,
            {
                None: "Unknown",
                59.99: "Sustainable",
                60: "Warning",
                89.99: "Warning",
                90: "Distress",
            },
        ),
        (
            bands.FX_REGIMES,
            {
                15.01: "Sharp",
                15: "Moderate",
                5: "Stable/Mild",
                0: "Stable/Mild",
                -0.01: "Appreciation",
            },
        ),
        (
            bands.CREDIT_DEPTHS,
            {None: "Shallow", 15: "Shallow", 20: "Moderate", 20.01: "Deep"},
        ),
        (bands.DEBT_ALERTS, {None: "green", 60: "green", 90: "amber", 90.01: "red"}),
    ],
)
def test_labels_at_band_boundaries(spark, classifier, first_words):
    labels = evaluate(spark, classifier.label("x"), first_words)
    assert [label.split()[0] for label in labels] == list(first_words.values())


def test_out_of_range_years_default_to_current_decade(spark):
    labels = evaluate(
        spark, bands.decade(col("x")), [1999, 2000, 2009, 2010, 2020], "int"
    )
    assert labels == ["2020s", "2000s", "2000s", "2010s", "2020s"]


@pytest.mark.parametrize(
    ("values", "expected"), [([1, 2, 4], -1), ([1, 2, None], None), ([0.1] * 7, None)]
)
def test_correlation_requires_three_pairs_and_nonzero_variance(spark, values, expected):
    assert evaluate(spark, pearson(col("x"), -col("x")), values) == [
        pytest.approx(expected)
    ]


def test_calendar_fields_are_in_utc(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_date("x"), timestamps, "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc_month("x"), timestamps, "timestamp") == [
        "2025-01",
        "1969-12",
    ]
    assert (
        format_utc_timestamp(
            datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
        )
        == "2024-12-31 23:00:00"
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: YearWindow(2001, 2000),
        lambda: PanelSpec(measures=("inflation_pct",)),
        lambda: CATALOG.extended("C.1", "new_name"),
        lambda: CATALOG.extended("NEW", "Inflation_Pct"),
        lambda: CATALOG.extended("NEW", "not.a column"),
    ],
)
def test_invalid_config_raises_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_oversized_catalog_raises_instead_of_truncating(spark):
    rows = [(f"C{i}", f"m{i}", i, "") for i in range(MAX_MEASURES + 5)]
    with pytest.raises(ValueError, match="at most"):
        Catalog.from_table(make_df(spark, "indicator_catalog", rows))
