"""Test the models against NumPy reference implementations and check their accuracy on held-out years."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, transform, when

from macropanel.analytics.queries import credit_trend_gap
from macropanel.functions.sql import cells
from macropanel.models import queries
from macropanel.models.clustering import cluster_profiles
from macropanel.models.distress import debt_distress_risk
from macropanel.models.econometrics import entity_year_effects, fx_pass_through
from macropanel.models.forecast import forecast_inflation
from macropanel.models.imputation import impute_unemployment
from macropanel.models.similarity import (
    PROFILE_INDICATORS,
    find_nearest_peers,
    build_profiles,
)
from macropanel.panel import (
    CREDIT,
    DEBT,
    FX_RATE,
    GROWTH,
    INFLATION,
    MEASURES,
    UNEMPLOYMENT,
)
from macropanel.reports.sql import CREDIT_DEPTH
from macropanel.sources.tables import InputTables
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

YEARS = range(2000, 2024)


@pytest.fixture(params=["data_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def cell_table(folder):
    return run_sql(f"FROM {cells()}", folder).to_pandas()


def pivot_indicator(folder, indicator):
    table = cell_table(folder).query("indicator == @indicator")
    return table.pivot(index="entity", columns="year", values="value").reindex(
        columns=YEARS
    )


def standardise(table):
    return (table - table.mean()) / table.std(ddof=0)


def profile_table(folder):
    means = cell_table(folder).pivot_table(
        index="entity", columns="indicator", values="value"
    )
    return means[list(PROFILE_INDICATORS)].dropna()


def profile_rows(points):
    return [
        (entity, 2010, name, value)
        for entity, point in points.items()
        for name, value in zip(PROFILE_INDICATORS, point)
    ]


def error_ratio(predictions, column):
    scored = predictions.dropna(subset="actual")
    assert len(scored) >= 400
    return (scored[column] - scored.actual).abs().mean() / (
        scored.baseline - scored.actual
    ).abs().mean()


def with_changed_values(observations, condition):
    return observations.withColumn(
        "value", when(condition, col("value") * 0.5).otherwise(col("value"))
    )


@pytest.mark.parametrize(
    "query",
    [
        credit_trend_gap,
        queries.growth_entity_year_effects,
        queries.learn_fx_pass_through,
        queries.learn_macro_factors,
        queries.learn_inflation_forecast,
        queries.learn_debt_distress,
        queries.learn_gap_imputation,
        queries.learn_entity_clusters,
        queries.approx_nearest_peers,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_credit_trend_minimises_the_smoothing_objective(spark, folder):
    result = credit_trend_gap(spark, folder)
    expected = run_sql(f"FROM ({CREDIT_DEPTH}) WHERE {CREDIT} IS NOT NULL", folder)
    assert collect_sorted_rows(result, "entity", "year", CREDIT) == collect_sorted_rows(
        expected, "entity", "year", CREDIT
    )
    for _, series in result.toPandas().sort_values("year").groupby("entity"):
        identity = np.eye(len(series))
        penalty = 10 * (identity[2:] - 2 * identity[1:-1] + identity[:-2])
        trend = np.linalg.lstsq(
            np.vstack([identity, penalty]),
            np.r_[series[CREDIT], np.zeros(len(penalty))],
        )[0]
        np.testing.assert_allclose(series.trend, trend, atol=1e-8)
        np.testing.assert_allclose(series.gap, series[CREDIT] - trend, atol=1e-8)


def test_fixed_effects_match_dummy_variable_regression(spark, folder):
    result = queries.growth_entity_year_effects(spark, folder).toPandas()
    assert (
        result.set_index(["entity", "year"]).value.to_dict()
        == pivot_indicator(folder, GROWTH).stack().to_dict()
    )
    design = np.hstack(
        [pd.get_dummies(result.entity), pd.get_dummies(result.year)]
    ).astype(float)
    fitted = design @ np.linalg.lstsq(design, result.value)[0]
    np.testing.assert_allclose(
        result.entity_effect + result.year_effect, fitted, atol=1e-8
    )
    np.testing.assert_allclose(result.residual, result.value - fitted, atol=1e-8)
    assert result.groupby("year").year_effect.first().sum() == pytest.approx(
        0, abs=1e-9
    )


def test_year_effects_sum_to_zero_per_connected_component(spark):
    values = [("a", 2000, 1), ("a", 2001, 3), ("b", 2001, 0), ("b", 2002, 2)]
    values += [("c", 2010, 5), ("c", 2011, 9), ("d", 2020, 4)]
    observations = make_df(
        spark,
        "observations",
        [(entity, year, GROWTH, value) for entity, year, value in values],
    )
    effects = dict(
        collect_sorted_rows(entity_year_effects(observations), "year", "year_effect")
    )
    assert effects == pytest.approx(
        {2000: -2, 2001: 0, 2002: 2, 2010: -2, 2011: 2, 2020: 0}, abs=1e-9
    )


def test_pass_through_matches_ordinary_least_squares(spark, folder):
    inflation = pivot_indicator(folder, INFLATION)
    rate = pivot_indicator(folder, FX_RATE)
    depreciation = 100 * np.log(rate.where(rate > 0)).diff(axis=1)
    columns = {
        "y": inflation.stack(),
        "p": inflation.shift(axis=1).stack(),
        "d": depreciation.stack(),
    }
    samples = pd.DataFrame(columns).dropna().reset_index()
    income_groups = (
        run_sql("FROM entities", folder).to_pandas().set_index("entity").income_group
    )
    result = (
        queries.learn_fx_pass_through(spark, folder)
        .toPandas()
        .set_index("income_group")
    )
    groups = samples.groupby(samples.entity.map(income_groups).fillna("unknown"))
    assert result.cases.to_dict() == groups.size().to_dict()
    for name, group in groups:
        design = np.c_[np.ones(len(group)), group.p, group.d]
        coefs, _, rank, _ = np.linalg.lstsq(design, group.y)
        expected = (
            [*coefs, 1 - np.var(group.y - design @ coefs) / np.var(group.y)]
            if rank == 3
            else [np.nan] * 4
        )
        np.testing.assert_allclose(
            result.loc[name].iloc[1:], expected, rtol=1e-8, atol=1e-11
        )


@pytest.mark.parametrize(
    ("inflation", "rates", "expected"),
    [
        ([1, 5, 2], [1, 3, 2], [None] * 4),
        ([1, 5, 2, 7, 3], [1, 1.1, 1.21, 1.331, 1.4641], [None] * 4),
        ([0.1, 0.1, 0.1, 0.1, 3], [1, 3, 2, 7, 4], [None] * 4),
        ([1, 2, 3, 1, 9], [1, 2, 8, 64, 128], [None] * 4),
        ([9, 4, 4, 4, 4], [1, 3, 2, 7, 4], [4.0, 0.0, 0.0, None]),
    ],
    ids=["two cases", "steady slide", "constant past", "collinear", "constant outcome"],
)
def test_pass_through_returns_null_for_undefined_estimates(
    spark, inflation, rates, expected
):
    rows = [("a", year, INFLATION, value) for year, value in zip(YEARS, inflation)]
    rows += [("a", year, FX_RATE, value) for year, value in zip(YEARS, rates)]
    result = fx_pass_through(
        make_df(spark, "observations", rows), make_df(spark, "entities", [])
    )
    assert_same_rows(
        collect_sorted_rows(result), [("unknown", len(rates) - 1, *expected)]
    )


def test_factors_match_singular_value_decomposition(spark, folder):
    wide = cell_table(folder).pivot(
        index=["entity", "year"], columns="indicator", values="value"
    )
    z_scores = standardise(
        wide[[name for name in MEASURES if name != FX_RATE]].dropna()
    )
    result = (
        queries.learn_macro_factors(spark, folder)
        .toPandas()
        .set_index(["entity", "year"])
    )
    assert len(result) == len(z_scores)
    for column, loadings in zip(
        result, np.linalg.svd(z_scores, full_matrices=False).Vh
    ):
        expected = z_scores @ (loadings * np.sign(loadings[np.abs(loadings).argmax()]))
        np.testing.assert_allclose(
            result[column].loc[z_scores.index], expected, atol=1e-8
        )


def test_forecast_covers_each_entity_with_enough_history(spark, folder):
    inflation = pivot_indicator(folder, INFLATION)
    inflation = inflation[inflation.loc[:, :2020].count(axis=1) >= 5]
    result = (
        queries.learn_inflation_forecast(spark, folder)
        .toPandas()
        .pivot(index="entity", columns="year")
    )
    assert list(result.index) == list(inflation.index)
    assert np.isfinite(result.forecast).all(axis=None)
    np.testing.assert_array_equal(result.actual, inflation[[2021, 2022, 2023]])
    np.testing.assert_array_equal(result.baseline, inflation.ffill(axis=1)[[2020] * 3])


def test_forecast_does_not_leak_future_values(spark, data_dir):
    observations = InputTables(spark, data_dir).read("observations")
    perturbed = with_changed_values(observations, col("year") > 2020)
    results = [
        collect_sorted_rows(forecast_inflation(df), "entity", "year", "forecast")
        for df in (observations, perturbed)
    ]
    assert_same_rows(*results)


def test_imputation_covers_every_gap(spark, folder):
    actuals = pivot_indicator(folder, UNEMPLOYMENT)
    train = actuals.drop(columns=list(queries.HELD_OUT_YEARS)).reindex(columns=YEARS)
    train = train[train.count(axis=1) >= 5]
    result = (
        queries.learn_gap_imputation(spark, folder)
        .toPandas()
        .set_index(["entity", "year"])
    )
    assert result.index.is_unique and np.isfinite(result.imputed).all()
    assert (
        result.baseline.to_dict()
        == train.ffill(axis=1).bfill(axis=1).where(train.isna()).stack().to_dict()
    )
    assert (
        result.actual.dropna().to_dict()
        == actuals.loc[train.index].where(train.isna()).stack().to_dict()
    )


def test_imputation_does_not_leak_held_out_values(spark, data_dir):
    observations = InputTables(spark, data_dir).read("observations")
    is_held_out = (col("indicator") == UNEMPLOYMENT) & col("year").isin(
        *queries.HELD_OUT_YEARS
    )
    results = [
        collect_sorted_rows(
            impute_unemployment(df, queries.HELD_OUT_YEARS), "entity", "year", "imputed"
        )
        for df in (observations, with_changed_values(observations, is_held_out))
    ]
    assert_same_rows(*results)


def test_imputation_without_held_out_years_fills_only_gaps(spark):
    rows = [("a", year, UNEMPLOYMENT, 7.0) for year in YEARS if year != 2005]
    assert collect_sorted_rows(
        impute_unemployment(make_df(spark, "observations", rows))
    ) == [("a", 2005, 7.0, 7.0, None)]


@pytest.mark.parametrize("size", ["data_dir", "large_dir"])
def test_models_beat_their_baselines_on_held_out_years(spark, request, size):
    folder = request.getfixturevalue(size)
    assert (
        error_ratio(
            queries.learn_inflation_forecast(spark, folder).toPandas(), "forecast"
        )
        < 0.87
    )
    assert (
        error_ratio(queries.learn_gap_imputation(spark, folder).toPandas(), "imputed")
        < 0.75
    )

    risk = queries.learn_debt_distress(spark, folder).toPandas()
    positive_probs = risk.probability[risk.distress_next].to_numpy()
    negative_probs = risk.probability[~risk.distress_next].to_numpy()
    assert (positive_probs[:, None] > negative_probs).mean() > (
        0.9 if len(positive_probs) >= 100 else 0.8
    )
    assert risk.probability.mean() == pytest.approx(risk.distress_next.mean(), abs=0.01)


def test_extreme_outlier_does_not_degrade_accuracy_for_other_entities(spark, data_dir):
    outlier_rows = [
        ("wild", year, name, 1e15 if year == 2007 else 5.0)
        for year in YEARS
        for name in (INFLATION, UNEMPLOYMENT)
    ]
    observations = (
        InputTables(spark, data_dir)
        .read("observations")
        .union(make_df(spark, "observations", outlier_rows))
    )
    is_other_entity = col("entity") != "wild"
    assert (
        error_ratio(
            forecast_inflation(observations).where(is_other_entity).toPandas(),
            "forecast",
        )
        < 0.87
    )
    imputed = impute_unemployment(observations, queries.HELD_OUT_YEARS)
    assert error_ratio(imputed.where(is_other_entity).toPandas(), "imputed") < 0.75


def test_distress_scores_every_held_out_sample(spark, folder):
    debt = pivot_indicator(folder, DEBT)
    labels = debt.shift(-1, axis=1).where(debt < 90).loc[:, 2017:].stack() >= 90
    result = (
        queries.learn_debt_distress(spark, folder)
        .toPandas()
        .set_index(["entity", "year"])
    )
    assert result.index.is_unique and result.distress_next.to_dict() == labels.to_dict()
    assert result.probability.between(0, 1).all()


def test_distress_does_not_leak_future_values(spark, data_dir):
    observations = InputTables(spark, data_dir).read("observations")
    results = [
        debt_distress_risk(df)
        .where("year <= 2019")
        .orderBy("entity", "year")
        .toPandas()
        .probability
        for df in (observations, with_changed_values(observations, col("year") > 2019))
    ]
    np.testing.assert_allclose(*results, rtol=1e-6)


def test_distress_without_positive_labels_returns_low_base_rate(spark):
    result = debt_distress_risk(
        make_df(spark, "observations", [("a", year, DEBT, 50.0) for year in YEARS])
    )
    assert collect_sorted_rows(result, "year", "probability") == [
        (year, 1 / 19) for year in range(2017, 2023)
    ]


def test_clusters_are_a_fixed_point_of_k_means(spark, folder):
    means = profile_table(folder)
    result = (
        queries.learn_entity_clusters(spark, folder)
        .toPandas()
        .set_index("entity")
        .sort_index()
    )
    assert list(result.index) == list(means.index) and set(result.cluster_no) == set(
        range(5)
    )
    points = standardise(means)
    distances = np.linalg.norm(
        points.to_numpy()[:, None]
        - points.groupby(result.cluster_no).mean().to_numpy(),
        axis=2,
    )
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_no], atol=1e-9
    )
    np.testing.assert_allclose(result.mean_inflation, means[INFLATION])
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.99


@pytest.mark.parametrize(("seed", "outlier"), [(2, 1e3), (0, 1e5), (1, 1e5)])
def test_clustering_converges_when_outlier_shrinks_standardised_distances(
    spark, seed, outlier
):
    points = np.random.default_rng(seed).normal(size=(2000, 5))
    points[0] = outlier
    rows = profile_rows({f"{i:04}": point for i, point in enumerate(points)})
    result = cluster_profiles(
        build_profiles(make_df(spark, "observations", rows))
    ).toPandas()
    z_scores = np.stack(result.profile)
    centroids = np.stack(
        [z_scores[result.cluster_no == i].mean(axis=0) for i in range(5)]
    )
    assert (
        np.linalg.norm(z_scores[:, None] - centroids, axis=2).argmin(axis=1)
        == result.cluster_no
    ).mean() >= 0.998


def test_clustering_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr("macropanel.models.clustering._MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="settle"):
        queries.learn_entity_clusters(spark, data_dir)


def test_clustering_separates_single_outlier_from_four_dense_clusters(spark):
    rng = np.random.default_rng(0)
    points = {
        f"{label}-{n}": 6 * np.eye(5)[label] + rng.normal(size=5) / 2
        for label in range(4)
        for n in range(50)
    }
    points["4-0"] = 60 * np.eye(5)[4]
    result = cluster_profiles(
        build_profiles(make_df(spark, "observations", profile_rows(points)))
    )
    assert (
        len(
            {
                (entity[0], cluster_no)
                for entity, cluster_no in collect_sorted_rows(
                    result, "entity", "cluster_no"
                )
            }
        )
        == 5
    )


def test_clusters_do_not_depend_on_partitioning(spark, data_dir):
    observations = InputTables(spark, data_dir).read("observations")
    expected, actual = (
        collect_sorted_rows(
            cluster_profiles(build_profiles(df)), "entity", "cluster_no"
        )
        for df in (observations, observations.repartition(5, "year"))
    )
    assert expected == actual


def test_means_differing_only_by_rounding_error_are_treated_as_constant(spark):
    rows = [
        (f"e{length}", year, name, 0.1)
        for length in range(1, 9)
        for year in YEARS[:length]
        for name in PROFILE_INDICATORS
    ]
    assert (
        collect_sorted_rows(
            build_profiles(make_df(spark, "observations", rows)), "profile"
        )
        == [([0.0] * 5,)] * 8
    )


def test_clusters_do_not_depend_on_rounding_noise(spark, large_dir):
    profiles = build_profiles(InputTables(spark, large_dir).read("observations"))
    noisy = profiles.withColumn(
        "profile", transform("profile", lambda score: score + 1e-14)
    )
    expected, actual = (
        collect_sorted_rows(cluster_profiles(df), "entity", "cluster_no")
        for df in (profiles, noisy)
    )
    assert expected == actual


@pytest.mark.parametrize("kinds", [1, 2, 5, 6])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, kinds):
    points = {f"e{i}": [10 ** min(i, kinds - 1), 1, 1, 1, 1] for i in range(60)}
    result = cluster_profiles(
        build_profiles(make_df(spark, "observations", profile_rows(points)))
    )
    assert len({row.cluster_no for row in result.collect()}) == min(kinds, 5)


@pytest.mark.parametrize("size", ["hostile_dir", "large_dir"])
def test_approximate_nearest_peers_have_high_recall(spark, request, tiny_groups, size):
    points = standardise(profile_table(request.getfixturevalue(size)))
    result = queries.approx_nearest_peers(
        spark, request.getfixturevalue(size)
    ).toPandas()
    result = result.sort_values(["entity", "distance", "peer"])
    assert list(result.row_no) == [1, 2, 3, 4, 5] * len(points)
    assert (
        not result.duplicated(["entity", "peer"]).any()
        and (result.entity != result.peer).all()
    )

    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    entity_idx = points.index.get_indexer(result.entity)
    peer_idx = points.index.get_indexer(result.peer)
    np.testing.assert_allclose(
        result.distance, distances[entity_idx, peer_idx], atol=1e-9
    )
    assert (result.distance <= np.sort(distances)[entity_idx, 5] + 1e-9).mean() > 0.97


@pytest.mark.parametrize(("entities", "peers_each"), [(1, 0), (3, 2), (100, 5)])
def test_identical_profiles_still_get_distinct_peers(spark, entities, peers_each):
    rows = profile_rows({f"e{i}": [0.1] * 5 for i in range(entities)})
    pairs = collect_sorted_rows(
        find_nearest_peers(
            build_profiles(make_df(spark, "observations", rows)), block_size=12
        )
    )
    assert (
        len({(entity, peer) for entity, peer, *_ in pairs if entity != peer})
        == len(pairs)
        == entities * peers_each
    )
    assert all(math.isclose(distance, 0) for *_, distance in pairs)
