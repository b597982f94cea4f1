"""Evaluate each model on held-out data and check that this data does not leak into training."""

from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import avg, col, when

from spokehouse.models import queries, recommendations
from spokehouse.models.bookings import cancellation_model, room_price_model
from spokehouse.models.forecast import occupancy_forecast
from spokehouse.models.lapse import customer_lapse_model
from spokehouse.models.recommendations import product_recommendations
from spokehouse.models.segments import customer_segments
from spokehouse.sources.datasets import Shop, read_bookings, read_shop
from spokehouse.sql_definitions import load_sql_definition
from tests.builders import make_booking, make_order_line, order, rows, values
from tests.comparison import assert_same_rows, connect_duckdb

CUTOFF_DATE = "2018-06-30"


@pytest.fixture(scope="module")
def sample(samples):
    return f"{samples}/sf0.01"


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def filter_to_cutoff(shop: Shop) -> Shop:
    return Shop.of(
        orders=shop.orders.filter(col("order_date") <= CUTOFF_DATE),
        order_items=shop.lines,
    )


def mask_future_values(bookings, column: str):
    return bookings.withColumn(column, when(col("arrival_year") <= 2017, col(column)))


def test_cancellation_model_meets_auc_target_without_leakage(spark, sample, tmp_path):
    bookings = read_bookings(spark, sample)
    scores = cancellation_model(bookings, str(tmp_path)).toPandas()
    assert len(scores) == bookings.filter("arrival_year >= 2018").count()
    labelled = scores[scores.status.isin(["Canceled", "Not_Canceled"])]
    is_cancelled = labelled.status == "Canceled"
    assert auc(is_cancelled, labelled.p_cancel) >= 0.73
    assert labelled.p_cancel.mean() == pytest.approx(is_cancelled.mean(), abs=0.04)

    saved_metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert saved_metrics.auc == pytest.approx(
        auc(is_cancelled, labelled.p_cancel), abs=1e-12
    )
    assert LogisticRegressionModel.load(f"{tmp_path}/model").coefficients.numNonzeros()
    masked_scores = cancellation_model(
        mask_future_values(bookings, "status"), str(tmp_path)
    )
    assert values(masked_scores, "p_cancel") == pytest.approx(sorted(scores.p_cancel))


def test_room_price_model_beats_mean_baseline_without_leakage(spark, sample, tmp_path):
    bookings = read_bookings(spark, sample)
    scores = room_price_model(bookings, str(tmp_path)).toPandas()
    train_mean = float(
        bookings.filter("arrival_year <= 2017").agg(avg("avg_room_price")).first()[0]
    )
    prices = scores.avg_room_price.astype(float)
    assert ((prices - scores.predicted_price) ** 2).mean() <= (
        (prices - train_mean) ** 2
    ).mean() / 4

    masked_scores = room_price_model(
        mask_future_values(bookings, "avg_room_price"), str(tmp_path)
    )
    assert values(masked_scores, "predicted_price") == pytest.approx(
        sorted(scores.predicted_price)
    )


def test_lapse_model_meets_auc_target_without_leakage(spark, sample, tmp_path):
    shop = read_shop(spark, sample)
    scores = customer_lapse_model(shop, str(tmp_path)).toPandas()
    expected_labels = connect_duckdb(sample).sql(f"""
        select customer_id, max(order_date) <= '{CUTOFF_DATE}' from shop_orders
        where order_status = 'Approved' and customer_id is not null and year(order_date) <= 2018
        group by customer_id having min(order_date) <= '{CUTOFF_DATE}'
        """)
    assert dict(zip(scores.customer_id, scores.lapsed)) == dict(
        expected_labels.fetchall()
    )
    assert auc(scores.lapsed, scores.p_lapse) >= 0.78

    pre_cutoff_scores = customer_lapse_model(filter_to_cutoff(shop), str(tmp_path))
    assert values(pre_cutoff_scores, "p_lapse") == pytest.approx(sorted(scores.p_lapse))


def test_customer_segments_form_compact_rfm_clusters(spark, sample, tmp_path):
    segments_df = customer_segments(read_shop(spark, sample), str(tmp_path))
    expected = connect_duckdb(sample).sql(load_sql_definition("rfm_figures")).fetchall()
    assert_same_rows(segments_df.drop("segment_no").collect(), expected)

    matrix = np.array(segments_df.drop("customer_id").collect(), dtype=float)
    log_features = np.log1p(matrix[:, :3].clip(0))
    labels = matrix[:, 3].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.38 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.9

    saved_centroids = np.array(
        sorted(spark.read.parquet(f"{tmp_path}/centres").collect())
    )
    assert saved_centroids[:, 1].tolist() == np.bincount(labels).tolist()
    assert saved_centroids[:, 2:5] == pytest.approx(centroids)


def test_identical_customers_get_same_segment(build, tmp_path):
    shop = build.shop(
        orders=[order(n, n) for n in range(3)],
        lines=[make_order_line(n) for n in range(3)],
    )
    assert values(customer_segments(shop, str(tmp_path)), "segment_no") == [0, 0, 0]


def test_forecast_meets_error_target_without_leakage(spark, samples, tmp_path):
    bookings = read_bookings(spark, f"{samples}/sf0.1")
    forecast = occupancy_forecast(bookings, str(tmp_path)).toPandas()
    assert len(forecast) == 92
    assert (
        forecast.forecast_guests - forecast.total_guests
    ).abs().sum() <= 0.1 * forecast.total_guests.sum()

    train_df = bookings.filter(
        "arrival_year < 2018 or arrival_year = 2018 and arrival_month < 10"
    )
    train_only_forecast = occupancy_forecast(train_df, str(tmp_path))
    assert values(train_only_forecast, "forecast_guests") == pytest.approx(
        sorted(forecast.forecast_guests)
    )


@pytest.mark.parametrize("nights", [1, 900])
def test_forecast_is_flat_for_constant_occupancy(build, tmp_path, nights):
    forecast = occupancy_forecast(
        build.bookings([make_booking("2017-01-01", nights)]), str(tmp_path)
    )
    assert values(forecast, "forecast_guests") == pytest.approx([2] * 92)


@pytest.mark.parametrize(("status", "expected"), [("Canceled", 1), ("Not_Canceled", 0)])
def test_models_train_on_single_booking(build, tmp_path, status, expected):
    bookings = build.bookings(
        [make_booking("2017-05-05", status=status), {"arrival_year": 2019}]
    )
    assert values(cancellation_model(bookings, str(tmp_path)), "p_cancel") == [expected]
    assert values(room_price_model(bookings, str(tmp_path)), "predicted_price") == [100]


def split_purchases_at_cutoff(export_path: str) -> tuple[dict[int, set], set]:
    """Return products per customer up to the cutoff, and (customer, product) pairs after it."""
    purchases = connect_duckdb(export_path).sql(f"""
        select customer_id, product_id, order_date <= '{CUTOFF_DATE}' from ({load_sql_definition("sold_lines")})
        where order_status = 'Approved'
            and customer_id is not null and product_id is not null and order_date is not null
        """)
    history, holdout = defaultdict(set), set()
    for customer_id, product_id, is_history in purchases.fetchall():
        if is_history:
            history[customer_id].add(product_id)
        else:
            holdout.add((customer_id, product_id))
    return history, holdout


def validate_and_collect_offers(result, history: dict[int, set]) -> set:
    catalogue = set().union(*history.values())
    offers = defaultdict(list)
    for customer_id, *offer in sorted(rows(result)):
        offers[customer_id].append(offer)
    assert set(offers) <= set(history)
    for customer_id, purchased in history.items():
        ranks, products, scores = [
            [offer[i] for offer in offers[customer_id]] for i in range(3)
        ]
        assert ranks == list(range(1, min(10, len(catalogue - purchased)) + 1))
        assert len(set(products) & (catalogue - purchased)) == len(ranks)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {
        (customer_id, offer[1])
        for customer_id in offers
        for offer in offers[customer_id]
    }


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, sample, tmp_path
):
    shop, (history, holdout) = read_shop(spark, sample), split_purchases_at_cutoff(
        sample
    )
    offers = validate_and_collect_offers(
        product_recommendations(shop, str(tmp_path)), history
    )

    buyer_counts = Counter(
        product_id for purchased in history.values() for product_id in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline = {
        (c, p)
        for c in history
        for p in [p for p in popular if p not in history[c]][:10]
    }
    hits = {"model": len(offers & holdout), "baseline": len(baseline & holdout)}
    assert hits["model"] >= 1.05 * hits["baseline"] >= 300
    assert dict(rows(spark.read.parquet(f"{tmp_path}/hits"))) == hits

    pre_cutoff_result = product_recommendations(filter_to_cutoff(shop), str(tmp_path))
    assert validate_and_collect_offers(pre_cutoff_result, history) == offers


def test_every_purchase_affects_customer_scores(build, tmp_path):
    def get_scores(purchased: list[int]) -> dict[int, float]:
        # Two customer groups buy products 0-9 and 10-19 respectively; customer 99 buys `purchased`.
        pairs = [
            (c, c % 2 * 10 + (c // 2 + n) % 10) for c in range(40) for n in range(5)
        ]
        pairs += [(99, product_id) for product_id in purchased]
        orders = [order(c, c) for c in {c for c, _ in pairs}]
        shop = build.shop(
            orders=orders, lines=[make_order_line(c, product_id=p) for c, p in pairs]
        )
        result = product_recommendations(
            shop, str(tmp_path), k=3, n_groups=4, n_passes=3
        )
        return dict(rows(result.filter("customer_id = 99"), "product_id", "score"))

    scores_3, scores_4, scores_10 = (
        get_scores([0, 1, 2, *range(10, end)]) for end in (10, 11, 17)
    )
    assert max(scores_3) < 10 <= min(scores_10) and max(scores_4.values()) != max(
        scores_3.values()
    )


def test_full_list_join_runs_only_when_top_candidates_are_exhausted(
    build, tmp_path, monkeypatch
):
    pairs = [(c, (c + n * n) % 20) for c in range(30) for n in range(c % 6 + 1)]
    pairs += [
        (c, product_id) for c, end in [(98, 19), (99, 20)] for product_id in range(end)
    ]
    orders = [order(c, c) for c in {c for c, _ in pairs}]
    shop = build.shop(
        orders=orders, lines=[make_order_line(c, product_id=p) for c, p in pairs]
    )
    list_heads_spy = Mock(wraps=recommendations.list_heads)
    monkeypatch.setattr(recommendations, "list_heads", list_heads_spy)

    def collect_offers() -> list[tuple]:
        result = product_recommendations(
            shop, str(tmp_path), k=3, n_groups=2, n_passes=1
        )
        return sorted(rows(result))

    fast_path_offers = collect_offers()
    assert len(fast_path_offers) == 30 * 3 + 1 and not list_heads_spy.called
    monkeypatch.setattr(recommendations, "HEAD_MARGIN", 1)
    assert collect_offers() == fast_path_offers and list_heads_spy.called


def test_recommendations_for_customer_who_bought_most_products(
    spark, awkward_export, without_broadcasts
):
    history, _ = split_purchases_at_cutoff(awkward_export)
    assert validate_and_collect_offers(
        queries.product_recommendations(spark, awkward_export), history
    )


@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (queries.cancellation_model, 1),
        (queries.room_price_model, float("inf")),
        (queries.occupancy_forecast, float("inf")),
        (queries.customer_lapse_model, 1),
        (queries.customer_segments, 4),
        (queries.product_recommendations, float("inf")),
    ],
)
@pytest.mark.parametrize("export", ["awkward_export", "empty_export"])
def test_predictions_stay_in_range_on_edge_case_input(
    request, spark, query, highest, export
):
    predictions = [
        row[-1] for row in query(spark, request.getfixturevalue(export)).collect()
    ]
    assert all(
        np.isfinite(prediction) and 0 <= prediction <= highest
        for prediction in predictions
    )
    assert predictions or export == "empty_export"
