"""Tests for the models on holdout data and on very small datasets."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from changewake.landing import read_events
from changewake.models import propensity, queries, recommendations, segments
from changewake.models.queries import MARCH_HORIZON
from changewake.plans.summaries import report_model_quality
from changewake.warehouse.tables import MODEL_REPORTS
from tests.building import make_event, make_events_df
from tests.comparing import collect_sorted_rows

MODELS = [propensity.predict_churn, propensity.predict_purchase]


@pytest.fixture(scope="module")
def events(spark, medium_data):
    return read_events(spark, medium_data)


@pytest.mark.parametrize("predict", MODELS)
def test_propensity_meets_holdout_auc_threshold_without_leakage(events, predict):
    forecast = predict(events, MARCH_HORIZON)
    rows = collect_sorted_rows(forecast.predictions)
    positives, negatives = (
        [p for _, p, label in rows if label == target] for target in (True, False)
    )
    auc = np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])
    assert auc >= 0.70
    assert forecast.quality["area_under_roc"] == pytest.approx(auc)
    assert [row[:1] for row in rows] == collect_sorted_rows(
        MARCH_HORIZON.past(events).select("user_id").distinct()
    )

    train_only_forecast = predict(
        events.filter("event_date < '2024-03-01'"), MARCH_HORIZON
    )
    assert [
        row[:2] for row in collect_sorted_rows(train_only_forecast.predictions)
    ] == [row[:2] for row in rows]


@pytest.mark.parametrize(
    ("predict", "outcomes"),
    [
        (propensity.predict_churn, [False, False, True]),
        (propensity.predict_purchase, [True, False, False]),
    ],
)
@pytest.mark.parametrize("first_visit", ["2024-02-29T23:59:59.999", "2024-01-01"])
def test_propensity_returns_probabilities_with_few_users(
    spark, predict, outcomes, first_visit
):
    rows = [make_event(user_id, "click", first_visit) for user_id in (1, 2, 3)]
    rows += [
        make_event(1, "purchase", "2024-02-10"),
        make_event(1, "purchase", "2024-03-01"),
    ]
    rows += [
        make_event(2, "Purchase", "2024-03-31T23:59"),
        make_event(3, "purchase", "2024-04-01"),
    ]
    rows += [make_event(4, "click", "2023-12-31"), make_event(5, "click", None)]
    rows += [make_event(6, "click", "2024-03-05")]
    predictions = collect_sorted_rows(
        predict(make_events_df(spark, rows), MARCH_HORIZON).predictions
    )
    assert [(user_id, label) for user_id, _, label in predictions] == list(
        zip((1, 2, 3), outcomes)
    )
    assert all(0 <= probability <= 1 for _, probability, _ in predictions)


def test_segments_explain_most_of_the_variance(spark, medium_data):
    rows = np.array(collect_sorted_rows(queries.user_segments(spark, medium_data)))
    counts, labels = rows[:, 1:-1], rows[:, -1]
    features = np.log1p(counts)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    within_cluster_sse = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert set(labels) == set(range(5))
    assert within_cluster_sse <= 0.35 * (features**2).sum()
    assert len({tuple(row[1:]) for row in rows}) == len({tuple(row) for row in counts})


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(spark):
    identical_user_events = [
        make_event(user_id, "click", "2024-01-01") for user_id in range(3)
    ]
    assert (
        collect_sorted_rows(
            segments.user_segments(make_events_df(spark, identical_user_events)),
            "segment",
        )
        == [(0,)] * 3
    )
    active_user_events = [
        make_event(3, "search", "2024-01-01"),
        make_event(3, "purchase", None),
    ]
    assert collect_sorted_rows(
        segments.user_segments(
            make_events_df(spark, identical_user_events + active_user_events)
        )
    )[2:] == [
        (2, 1, 1, 0, 0, 0, 0),
        (3, 2, 2, 1, 0, 1, 1),
    ]


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    events, small_keys_get_hot
):
    train_df = recommendations.get_interactions(MARCH_HORIZON.past(events))
    holdout_pairs = set(
        collect_sorted_rows(
            recommendations.get_interactions(MARCH_HORIZON.future(events))
        )
    )
    products_by_user = defaultdict(set)
    for user_id, product in collect_sorted_rows(train_df):
        products_by_user[user_id].add(product)
    cluster_rows = collect_sorted_rows(
        recommendations.cluster_products(train_df), "product_id", "users", "taste"
    )
    user_counts = {product: count for product, count, _ in cluster_rows}
    clusters = {product: cluster_id for product, _, cluster_id in cluster_rows}
    cluster_totals = Counter(
        clusters[product]
        for products in products_by_user.values()
        for product in products
    )

    expected, baseline = [], []
    for user_id, seen_products in sorted(products_by_user.items()):
        affinity = Counter(
            clusters[product]
            for product in seen_products
            if clusters[product] is not None
        )
        by_popularity = sorted(
            user_counts.keys() - seen_products, key=lambda p: (-user_counts[p], p)
        )
        scores = {
            p: affinity[clusters[p]] * user_counts[p] / cluster_totals[clusters[p]]
            for p in by_popularity
        }
        by_score = sorted(by_popularity, key=scores.get, reverse=True)
        expected += [
            (user_id, rank, product) for rank, product in enumerate(by_score[:10], 1)
        ]
        baseline += [(user_id, product) for product in by_popularity[:10]]

    forecast = recommendations.recommend_products(events, MARCH_HORIZON)
    hits = sum((user_id, product) in holdout_pairs for user_id, _, product in expected)
    assert collect_sorted_rows(forecast.predictions) == expected
    assert forecast.quality == {
        "hits": hits,
        "popularity_hits": len(holdout_pairs.intersection(baseline)),
    }
    assert hits >= 1.5 * forecast.quality["popularity_hits"]


def test_recommends_all_unseen_products_from_small_catalog(spark):
    interactions = [(1, "a"), (1, "it's"), (1, "c"), (2, "a"), (2, ""), (3, None)]
    rows = [
        make_event(user_id, "click", "2024-01-05", product_id=product_id)
        for user_id, product_id in interactions
    ]
    rows += [make_event(2, "click", "2024-03-05", product_id="new")]
    forecast = recommendations.recommend_products(
        make_events_df(spark, rows), MARCH_HORIZON
    )
    assert collect_sorted_rows(forecast.predictions) == [(2, 1, "c"), (2, 2, "it's")]


def test_model_metrics_are_written_to_warehouse(warehouse):
    report_model_quality(warehouse, "churn", {"users": 3, "area_under_roc": None})
    stored_rows = collect_sorted_rows(
        warehouse[MODEL_REPORTS].read(), "model", "metric", "value"
    )
    assert stored_rows == [("churn", "area_under_roc", None), ("churn", "users", 3.0)]
