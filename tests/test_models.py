"""Tests that ML models report observed values exactly, beat simple baselines on holdout data and avoid data leakage."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import item, line
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql
from tillhouse.definitions import sql_definition
from tillhouse.plans.models.categories import (
    item_category_imputation,
    predict_categories,
)
from tillhouse.plans.models.forecast import store_demand_forecast
from tillhouse.plans.models.recommendations import item_recommendations
from tillhouse.plans.models.retention import customer_return_prediction
from tillhouse.plans.models.segments import FEATURES, customer_segments
from tillhouse.session import map_concurrently

# Maps each model to the SQL definition of its observed (non-predicted) output columns.
FACTS = {
    store_demand_forecast: "forecast_actuals",
    customer_return_prediction: "customer_return_outcomes",
    customer_segments: "customer_features",
    item_category_imputation: "known_categories",
    item_recommendations: "recommendation_places",
}


@pytest.fixture(scope="module")
def layers(locations, data_dir) -> dict[str, str]:
    return {
        "large": str(data_dir / "sf0.1"),
        "awkward": locations["awkward"],
        "empty": locations["empty"],
    }


@pytest.fixture(scope="module")
def result_of(spark, layers):
    """Train the models concurrently and yield a function that returns the result for a model and raw layer."""
    with ThreadPoolExecutor(len(FACTS)) as pool:
        futures = {
            (model, layer): pool.submit(
                lambda model_fn, location: model_fn(spark, location).toArrow(),
                model,
                layers[layer],
            )
            for layer in layers
            for model in FACTS
        }
        yield lambda model, layer: futures[model, layer].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("model", FACTS)
@pytest.mark.parametrize("layer", ["large", "awkward", "empty"])
def test_observed_columns_match_sql_and_predictions_are_finite(
    result_of, layers, layer, model
):
    result = result_of(model, layer)
    expected = run_sql(layers[layer], sql_definition(FACTS[model]))
    assert_same_rows(result.select(expected.column_names), expected)
    predictions = result.drop_columns(expected.column_names).to_pandas()
    assert predictions.notna().all(axis=None)
    assert np.isfinite(predictions.select_dtypes("number")).all(axis=None)


def test_forecast_beats_the_flat_baseline(result_of):
    forecast = result_of(store_demand_forecast, "large").to_pandas()
    squared_errors = (
        forecast[["forecast_quantity", "baseline_quantity"]]
        .sub(forecast.actual_quantity, axis=0)
        .pow(2)
        .sum()
    )
    assert (forecast.forecast_quantity >= 0).all()
    assert squared_errors.forecast_quantity < squared_errors.baseline_quantity


def test_return_prediction_meets_auc_and_brier_score_thresholds(result_of):
    customers = result_of(customer_return_prediction, "large").to_pandas()
    labels = customers.came_back
    positive_count = customers.came_back.sum()
    auc = (customers.probability.rank()[labels].mean() - (positive_count + 1) / 2) / (
        ~labels
    ).sum()
    assert customers.probability.between(0, 1).all()
    assert auc >= 0.78
    assert (customers.probability - labels).pow(2).mean() < labels.var(ddof=0)


def test_segments_are_compact(result_of):
    customers = result_of(customer_segments, "large").to_pandas()
    scaled_features = customers[list(FEATURES)] / customers[list(FEATURES)].std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert squared_distances[customers.index, customers.segment].mean() <= 0.4 * len(
        FEATURES
    )


def test_category_imputation_meets_holdout_accuracy_threshold(result_of):
    products = result_of(item_category_imputation, "large").to_pandas()
    train, test = (products[products.split == split] for split in ("train", "test"))
    assert products.known_category.isna().equals(products.split == "unlabelled")
    assert set(products.predicted_category) <= set(train.known_category)
    assert 0.15 <= len(test) / (len(test) + len(train)) <= 0.25
    assert (test.predicted_category == test.known_category).mean() >= 0.75


def test_category_prediction_uses_last_token_of_long_description(make_raw):
    keywords = {"home": "kettle", "music": "violin"}
    items = [
        item(n, category=c, i_item_id=f"{c}{n}", i_item_desc=f"fine {keywords[c]}")
        for n in range(9)
        for c in keywords
    ]
    items += [
        item(99, category=None, i_item_id=c, i_item_desc="fine " * 5000 + keywords[c])
        for c in keywords
    ]
    predictions_df = predict_categories(make_raw(item=items).items).where(
        "split = 'unlabelled'"
    )
    assert to_sorted_rows(predictions_df, "i_item_id", "predicted_category") == [
        ("home", "home"),
        ("music", "music"),
    ]


def purchases(location: str) -> tuple[set, set]:
    """Return the sets of (customer, item) pairs for the training period and the holdout period."""
    rows = list(
        map(
            dict.values, run_sql(location, sql_definition("item_purchases")).to_pylist()
        )
    )
    return {(c, i) for c, i, is_train in rows if is_train}, {
        (c, i) for c, i, is_train in rows if not is_train
    }


@pytest.mark.parametrize("layer", ["large", "awkward"])
def test_recommendations_exclude_past_purchases_and_are_ranked_by_score(
    result_of, layers, layer
):
    recommendations = (
        result_of(item_recommendations, layer)
        .to_pandas()
        .sort_values(["ss_customer_sk", "place"])
    )
    train_pairs, holdout_pairs = purchases(layers[layer])
    recommended_pairs = list(
        zip(recommendations.ss_customer_sk, recommendations.ss_item_sk)
    )
    assert len(set(recommended_pairs) - train_pairs) == len(recommended_pairs)
    assert set(recommendations.ss_item_sk) <= {item_key for _, item_key in train_pairs}
    assert list(recommendations.bought_later) == [
        pair in holdout_pairs for pair in recommended_pairs
    ]
    assert recommendations.groupby("ss_customer_sk").score.is_monotonic_decreasing.all()


def test_recommendations_beat_the_popularity_baseline(result_of, layers):
    train_pairs, holdout_pairs = purchases(layers["large"])
    buyer_counts = pd.Series([item_key for _, item_key in train_pairs]).value_counts()
    items_by_popularity = sorted(
        buyer_counts.index, key=lambda item_key: (-buyer_counts[item_key], item_key)
    )
    baseline_hits = 0
    for buyer in {buyer for buyer, _ in train_pairs} & {
        buyer for buyer, _ in holdout_pairs
    }:
        unseen_pairs = (
            (buyer, candidate)
            for candidate in items_by_popularity
            if (buyer, candidate) not in train_pairs
        )
        baseline_hits += sum(
            pair in holdout_pairs for _, pair in zip(range(10), unseen_pairs)
        )
    assert (
        result_of(item_recommendations, "large").to_pandas().bought_later.sum()
        > baseline_hits
    )


@pytest.mark.parametrize(
    ("model", "held_back_days", "outcome"),
    [
        (store_demand_forecast, 28, "actual_quantity"),
        (customer_return_prediction, 90, "came_back"),
        (item_recommendations, 90, "bought_later"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, make_raw, model, held_back_days, outcome
):
    def make_sales(seed: int, days: range) -> list[dict]:
        rng = Random(seed)
        visits = [(sale_day, rng.randrange(40), rng.randrange(3)) for sale_day in days]
        return [
            line(sale_day, rng.randrange(30), customer_key, store_key, sale_day)
            for sale_day, customer_key, store_key in visits
            for _ in range(3)
        ]

    holdout_sets = [
        make_sales(seed, range(500, 500 + held_back_days)) for seed in (1, 2)
    ]
    raw_layers = [
        make_raw(store_sales=make_sales(0, range(500)) + holdout)
        for holdout in holdout_sets
    ]
    first, second = map_concurrently(
        spark,
        lambda raw: model(spark, raw.location).drop(outcome).toArrow(),
        raw_layers,
    )
    assert first.num_rows > 0
    assert_same_rows(first, second)
