"""Tests of the statistical models against NumPy reference solutions and holdout data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from beatmart.learning import forecast, outcomes, queries
from beatmart.operators.columns import literal_frame
from beatmart.operators.kmeans import with_clusters
from beatmart.operators.regression import (
    ConvergenceError,
    fit_logistic,
    poisson_expectation,
)
from beatmart.plans.dimensions import BANDS
from beatmart.plans.staging import type_searches
from beatmart.sources.tables import DataFolder
from tests.builders import frame, read_rows, make_search
from tests.support import assert_same_rows, sorted_rows, sql_rows


def fit_logistic_newton(design, labels, weights) -> np.ndarray:
    """Fit logistic coefficients with a unit L2 penalty. The first is the unpenalised intercept."""
    ridge = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        coefs += np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - ridge @ coefs
        )
    return coefs


def index_by_area(df: pd.DataFrame) -> pd.DataFrame:
    return df.set_index("lsoa_code").sort_index()


def comparable_areas(data_dir: str) -> pd.DataFrame:
    areas = pd.DataFrame(sql_rows("area_profile", data_dir)).dropna(
        subset=["rate", "imd_decile"]
    )
    return index_by_area(areas)


def test_adjusted_odds_match_penalised_reference_fit(spark, any_data):
    factors = outcomes.ARREST_FACTORS
    rows = [
        row
        for row in sql_rows("stg_stop_search", any_data)
        if row["involved_person"]
        and row["ode"] is not None
        and (row["outcome"] or "").strip(" ")
    ]
    arrested = [row["outcome"] == "Arrest" for row in rows]
    levels = Counter((factor, row[factor]) for row in rows for factor in factors)
    arrests = Counter(
        (f, row[f]) for row in rows if row["outcome"] == "Arrest" for f in factors
    )
    by_frequency = sorted(
        levels, key=lambda key: (-levels[key], key[1] is None, key[1] or "")
    )
    baselines = dict(reversed(by_frequency)) | {"ode": "White"}
    terms = [(factor, level) for factor, level in levels if level != baselines[factor]]
    design = np.array(
        [[1.0, *(row[factor] == level for factor, level in terms)] for row in rows]
    )
    odds = dict(
        zip(terms, np.exp(fit_logistic_newton(design, np.array(arrested), 1.0)[1:]))
    )

    actual = {
        row[:2]: row[2:]
        for row in sorted_rows(queries.adjusted_arrest_odds(spark, any_data))
    }
    assert actual == {
        level: (count, arrests[level], pytest.approx(odds.get(level, 1.0), rel=1e-7))
        for level, count in levels.items()
    }


@pytest.mark.parametrize(
    ("endings", "odds"),
    [(["Arrest", "Arrest"], None), (["Arrest", "Caution", "Caution"], 1.0)],
)
def test_adjusted_odds_with_constant_features(spark, endings, odds):
    searches = type_searches(
        frame(spark, "searches_raw", [make_search(outcome=e) for e in endings])
    )
    assert_same_rows(
        outcomes.adjusted_arrest_odds(searches).select("odds_ratio"), [(odds,)] * 4
    )


def test_logistic_fit_above_newton_term_limit_reaches_same_optimum(spark):
    cells = [([], 40, 10), (["a"], 30, 20), (["a", "b"], 5, 0)]
    df = literal_frame(
        spark, cells, "terms array<string>, size long, events long"
    ).coalesce(1)
    model = fit_logistic(df, newton_terms=2)
    expected = fit_logistic_newton(
        np.tri(3), np.array([1 / 4, 2 / 3, 0]), np.array([40, 30, 5])
    )
    actual = [model.intercept, model.effects["a"], model.effects["b"]]
    np.testing.assert_allclose(actual, expected, atol=1e-7)


@pytest.mark.parametrize("newton_terms", [2, 100])
def test_unconverged_logistic_fit_raises(spark, newton_terms):
    cells = [(["a"], 10, 1), (["b"], 10, 9), (["a", "b"], 10, 9)]
    df = literal_frame(
        spark, cells, "terms array<string>, size long, events long"
    ).coalesce(1)
    with pytest.raises(ConvergenceError):
        fit_logistic(df, newton_terms=newton_terms, steps=0)


def test_unconverged_poisson_fit_raises(spark):
    rows = [(0.0, 1, 10), (1.0, 90, 10), (2.0, 4, 10)]
    df = literal_frame(spark, rows, "x double, events long, size long").coalesce(1)
    with pytest.raises(ConvergenceError):
        poisson_expectation(df, ["x"], steps=1)


def test_find_rate_model_beats_per_object_baseline_on_holdout(spark, data):
    totals, finds = Counter(), Counter()
    for row in sql_rows("stg_stop_search", data):
        if row["search_date"] and row["outcome_linked_to_object"] is not None:
            key = row["search_date"] < datetime(2025, 7, 1), row["search_object"]
            totals[key] += 1
            finds[key] += row["outcome_linked_to_object"]
    cells = queries.find_rate_model(spark, data).toPandas()
    baseline = np.array(
        [(finds[True, o] + 1) / (totals[True, o] + 2) for o in cells.search_object]
    )

    def log_loss(probs) -> float:
        misses = cells.searches - cells.finds
        return -(cells.finds * np.log(probs) + misses * np.log(1 - probs)).sum()

    assert cells.searches.sum() == sum(
        n for (is_train, _), n in totals.items() if not is_train
    )
    assert log_loss(cells.probability) < log_loss(baseline)


def test_holdout_labels_do_not_leak_into_find_rate_model(spark, awkward_data):
    searches = type_searches(DataFolder(spark, awkward_data)["searches_raw"])
    label = col("outcome_linked_to_object")
    is_holdout = col("search_date") >= "2025-07-01"
    flipped = searches.withColumn("outcome_linked_to_object", label != is_holdout)
    expected, actual = (
        outcomes.find_rate_model(df).drop("finds") for df in (searches, flipped)
    )
    assert_same_rows(expected, actual)
    untrained = outcomes.find_rate_model(searches.where(is_holdout))
    assert_same_rows(untrained.select("probability").distinct(), [(0.5,)])


def test_expected_searches_maximise_poisson_likelihood(spark, any_data):
    areas = comparable_areas(any_data)
    young_pop = Counter()
    for row in read_rows(any_data, "census_raw"):
        if row["ethnic_group"] is not None and row["age_band"] == "18-24":
            young_pop[row["lsoa21cd"]] += row["residents"] or 0
    fitted = index_by_area(queries.area_volume_model(spark, any_data).toPandas())
    assert fitted.searches.to_dict() == areas.searches.to_dict()
    np.testing.assert_allclose(
        fitted.young_share, areas.index.map(young_pop) / areas.population
    )

    # At the maximum, log rates are linear in the features and residuals are orthogonal to them.
    design = np.column_stack(
        [np.ones(len(areas)), areas.imd_decile, fitted.young_share]
    )
    log_rate = np.log(fitted.expected / areas.population)
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_rate)[0], log_rate, atol=1e-9
    )
    np.testing.assert_allclose(
        design.T @ fitted.expected, design.T @ fitted.searches, rtol=1e-8
    )


@pytest.mark.parametrize(
    ("events", "expected"),
    [
        ((1, 2, 4), [1.0, 2.0, 4.0]),
        ((0, 6, 0), [2.0] * 3),
        ((0, 0, 5), [None] * 3),
        ((0, 0, 0), [None] * 3),
        ((7,), [7.0]),
    ],
)
def test_poisson_regression_finds_mle_when_it_exists(spark, events, expected):
    rows = [(x, 2 * x, 0.7, count, 10) for x, count in enumerate(events)]
    schema = "x double, doubled double, constant double, events long, size long"
    df = literal_frame(spark, rows, schema).coalesce(1)
    fitted = df.select(poisson_expectation(df, ["x", "doubled", "constant"]))
    assert [row[0] for row in fitted.collect()] == pytest.approx(expected, abs=1e-9)


def test_area_clusters_have_lower_inertia_than_single_feature_bins(spark, data):
    areas = comparable_areas(data)
    census = pd.DataFrame(sql_rows("fact_demographics", data))
    band_totals = (
        census[census.sde_id.between(*ids)].groupby("lsoa_code").pop_count.sum()
        for ids in BANDS.values()
    )
    shares = [
        band.reindex(areas.index, fill_value=0) / areas.population
        for band in band_totals
    ]
    points = np.column_stack([areas.imd_decile, np.log1p(areas.rate), *shares])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    actual = index_by_area(queries.area_typology(spark, data).toPandas())
    labels = actual.area_kind.to_numpy()
    assert list(actual.index) == list(areas.index) and set(labels) == set(range(1, 7))
    assert list(actual.kind_areas) == list(np.bincount(labels)[labels])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, 7)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.95
    for feature in points.T:
        bins = np.array_split(points[feature.argsort()], 6)
        baseline_inertia = sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in bins
        )
        assert ((points - centroids[labels - 1]) ** 2).sum() <= baseline_inertia


@pytest.mark.parametrize(("distinct", "used"), [(1, 1), (4, 4), (6, 6), (9, 6)])
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, distinct, used):
    points = [(0.1, 0.7)] * 100 + [(float(n), 0.7) for n in range(1, distinct)]
    df = literal_frame(spark, points, "x double, y double").coalesce(1)
    clusters = with_clusters(df, ["x", "y"], 6).select("cluster").distinct()
    assert sorted_rows(clusters) == [(n,) for n in range(1, used + 1)]


def test_forecasts_beat_mean_baseline_without_data_leakage(spark, data):
    loads = defaultdict(Counter)
    for row in read_rows(data, "searches_raw"):
        if row["force_name"] is not None:
            loads[row["force_name"], row["batch_month"]][row["loaded_at"]] += 1
    volumes = {
        force_month: counts[max(counts)] for force_month, counts in loads.items()
    }
    history = defaultdict(list)
    for (force, month), volume in volumes.items():
        if "2024-01" <= month <= "2025-07":
            history[force].append(volume)

    result = queries.force_volume_forecast(spark, data)
    expected = [
        (
            force,
            month,
            volumes.get((force, month)),
            sum(train_volumes) / len(train_volumes),
        )
        for force, train_volumes in history.items()
        for month in ("2025-08", "2025-09", "2025-10")
    ]
    assert_same_rows(result.drop("forecast"), expected)
    holdout = result.dropna().toPandas()
    assert (holdout.forecast - holdout.actual).abs().sum() < (
        holdout.baseline - holdout.actual
    ).abs().sum()
    train_df = DataFolder(spark, data)["searches_raw"].where("batch_month <= '2025-07'")
    assert_same_rows(
        forecast.force_volume_forecast(train_df).drop("actual"), result.drop("actual")
    )


def test_forecast_learns_seasonality_from_one_year(spark):
    volumes = [
        round(200 * np.exp(0.25 * np.sin(month * np.pi / 6))) for month in range(1, 13)
    ]
    rows = [
        make_search(batch_month=f"2024-{n + 1:02d}")
        for n in range(12)
        for _ in range(volumes[n])
    ]
    result = forecast.force_volume_forecast(
        frame(spark, "searches_raw", rows), training_months=12
    )
    assert [row[-1] for row in sorted_rows(result)] == pytest.approx(
        volumes[:3], rel=0.03
    )
