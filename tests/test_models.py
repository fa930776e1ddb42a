"""Tests for model accuracy on the holdout period and for data leakage from that period."""

from __future__ import annotations

import datetime
import logging
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import cast_decimals_to_double
from orderloom.models import (
    customer_outlook,
    demand,
    recommendations,
    return_risk,
    segments,
)
from orderloom.models.holdout import (
    HoldoutSplit,
    get_model_dir,
    score_with_saved_model,
    train_and_score,
)
from orderloom.runtime.scratch import create_local_df
from orderloom.sources.warehouse import Warehouse
from tests.support import get_data_dir, local_path, collect_rows, materialize_silver


@pytest.fixture(scope="module")
def silver(spark) -> DataFrame:
    return materialize_silver(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def odd_silver(spark, odd_shop) -> DataFrame:
    return materialize_silver(spark, odd_shop)


def frame(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(cast_decimals_to_double(df).collect(), columns=df.columns)


def read_model_metrics(warehouse: Warehouse, model_name: str) -> dict[str, float]:
    return dict(collect_rows(warehouse.read(f"{model_name}_quality")))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_return_risk_meets_auc_and_calibration_thresholds(silver, warehouse, caplog):
    with caplog.at_level(logging.INFO, "orderloom"):
        scored = frame(return_risk.score_recent_orders(silver, warehouse))
    auc = area_under_roc(scored.is_returned, scored.return_risk)
    assert scored.order_id.is_unique and auc >= 0.62
    assert abs(scored.return_risk.mean() - scored.is_returned.mean()) <= 0.03
    assert read_model_metrics(warehouse, "return_risk")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    assert (
        local_path(get_model_dir(warehouse, "return_risk")).is_dir()
        and "quality of return_risk" in caplog.text
    )


def test_churn_risk_meets_auc_threshold(silver, warehouse):
    scored = frame(customer_outlook.churn_risk(silver, warehouse))
    assert (
        scored.customer_id.is_unique
        and area_under_roc(scored.churned, scored.churn_risk) >= 0.75
    )


def test_spend_forecast_tracks_actual_ranking_and_total(silver, warehouse):
    spend = frame(customer_outlook.spend_forecast(silver, warehouse))
    assert spend.predicted_spend.rank().corr(spend.actual_spend.rank()) >= 0.3
    assert 0.5 <= spend.predicted_spend.sum() / spend.actual_spend.sum() <= 2


def test_demand_forecast_outperforms_mean_baseline(silver, warehouse):
    daily = frame(demand.forecast_and_test(silver, warehouse))
    train = frame(HoldoutSplit.of(silver.select("category", "order_date"), 28).past)
    train_days = (daily.forecast_date.min() - train.order_date.min()).days
    means = daily.category.map(Counter(train.category)) / train_days
    assert len(daily) == 28 * len(set(train.category))
    assert (daily.predicted_orders - daily.actual_orders).abs().sum() <= 0.9 * (
        means - daily.actual_orders
    ).abs().sum()


def test_recommendations_exclude_purchased_products_and_outperform_popularity_baseline(
    silver, warehouse
):
    split = HoldoutSplit.of(silver, 90)
    purchased = defaultdict(set)
    recs = defaultdict(list)
    for customer, product in collect_rows(split.past, *recommendations.PURCHASE_KEY):
        purchased[customer].add(product)
    for customer, rank, product, score in sorted(
        collect_rows(recommendations.recommend_and_test(silver, warehouse))
    ):
        assert rank == len(recs[customer]) + 1 and product not in purchased[customer]
        assert all(score <= previous_score for _, previous_score in recs[customer])
        recs[customer].append((product, score))
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    assert all(
        len(dict(recs[c])) == min(5, len(buyer_counts) - len(products))
        for c, products in purchased.items()
    )

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    holdout = collect_rows(split.future, *recommendations.PURCHASE_KEY)
    hits = {
        customer for customer, product in holdout if product in dict(recs[customer])
    }
    baseline_hits = {
        c
        for c, product in holdout
        if c in purchased
        and product in [p for p in best_sellers if p not in purchased[c]][:5]
    }
    assert (
        read_model_metrics(warehouse, "recommendations")["hits"]
        == len(hits)
        > len(baseline_hits)
    )


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    catalogue = [f"p{i:04d}" for i in range(2 * recommendations.RANK_BLOCK_SIZE + 10)]
    purchased = {"guest": catalogue[:-2], "reseller": catalogue}
    day = datetime.date(2024, 1, 1)
    rows = [
        (f"{buyer}-{product}", day, buyer, product)
        for buyer in purchased
        for product in purchased[buyer]
    ]
    orders = create_local_df(
        spark,
        rows,
        "order_id string, order_date date, customer_id string, product_id string",
    )
    recommended = collect_rows(
        recommendations.recommend(orders), *recommendations.PURCHASE_KEY
    )
    assert sorted(recommended) == [("guest", product) for product in catalogue[-2:]]


def test_clustering_has_low_inertia_and_assigns_nearest_centroid(silver, warehouse):
    customers = frame(segments.cluster_customers(silver, warehouse))
    log_rfm = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.cluster_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        squared_distances[customers.index, customers.cluster_no].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.cluster_no).mean() >= 0.95
    assert dict(
        collect_rows(warehouse.read(segments.CENTROIDS_TABLE), "cluster_no", "size")
    ) == Counter(customers.cluster_no)


@pytest.mark.parametrize("spends", [[5], [5, 5], [5, 900, 5]])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, warehouse, spends):
    rows = [
        (f"o{n}", f"c{n}", datetime.date(2024, 1, 1), spend)
        for n, spend in enumerate(spends)
    ]
    orders = create_local_df(
        spark,
        rows,
        "order_id string, customer_id string, order_date date, order_revenue int",
    )
    assignments = set(
        collect_rows(
            segments.cluster_customers(orders, warehouse), "monetary", "cluster_no"
        )
    )
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(spends))
    )


@pytest.mark.parametrize(
    ("model", "days", "key", "score"),
    [
        (return_risk.score_recent_orders, 60, ["order_id"], "return_risk"),
        (customer_outlook.churn_risk, 40, ["customer_id"], "churn_risk"),
        (customer_outlook.spend_forecast, 40, ["customer_id"], "predicted_spend"),
        (
            demand.forecast_and_test,
            28,
            ["category", "forecast_date"],
            "predicted_orders",
        ),
        (
            recommendations.recommend_and_test,
            90,
            ["customer_id", "rank_no", "product_id"],
            "score",
        ),
    ],
)
def test_edge_case_orders_get_finite_scores_without_holdout_leakage(
    odd_silver, warehouse, model, days, key, score
):
    is_holdout = F.col("order_date") > HoldoutSplit.of(odd_silver, days).cutoff
    overrides = {
        "is_returned": True,
        "customer_id": "c7",
        "product_id": "p9",
        "order_revenue": 1,
    }
    perturbed_df = odd_silver.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )

    def compute_scores(orders: DataFrame) -> dict[tuple, float]:
        return {
            row[:-1]: row[-1]
            for row in collect_rows(model(orders, warehouse, days), *key, score)
        }

    original_scores = compute_scores(odd_silver)
    perturbed_scores = compute_scores(perturbed_df)
    assert len(set(original_scores.values())) > 1 and all(
        0 <= value < np.inf for value in original_scores.values()
    )
    assert perturbed_scores == pytest.approx(original_scores, rel=1e-6)


def test_model_is_saved_with_insufficient_training_data(spark, warehouse):
    train_df = create_local_df(spark, [(1.0, 1), (0.0, 5)], "label double, weight int")
    train_and_score(train_df, train_df, warehouse, "risk")
    assert collect_rows(score_with_saved_model(spark.range(1), warehouse, "risk")) == [
        (0, 0.25)
    ]
