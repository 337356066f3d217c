"""Tests for ML predictions against held-out outcomes and on degenerate training data."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_landing
from tests.helpers import (
    assert_tables_equal,
    parse_ts,
    get_data_dir,
    make_load,
    make_order,
    rows,
    run_queries_concurrently,
    write_extract,
)
from tillhouse.cli import QUERIES
from tillhouse.learning import classifier
from tillhouse.models.feeds import ORDERS
from tillhouse.queries import predictions
from tillhouse.queries.relations import open_source

# The SQL relation that defines each query's ground truth (all result columns except the last).
GROUND_TRUTH_RELATIONS = {
    "predict_repurchase": "repurchase_outcomes",
    "predict_cancellation": "cancellation_outcomes",
    "predict_stockout": "stockout_outcomes",
    "forecast_daily_revenue": "forecast_actuals",
    "nowcast_late_orders": "nowcast_actuals",
    "customer_segments": "buyer_measures",
}
ML_QUERIES = {name: QUERIES[name] for name in GROUND_TRUTH_RELATIONS}


@pytest.fixture(scope="module")
def held_out(spark):
    futures = run_queries_concurrently(ML_QUERIES, spark, get_data_dir("sf0.1"))
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def on_awkward(spark, awkward):
    return run_queries_concurrently(ML_QUERIES, spark, awkward)


@pytest.mark.parametrize(
    ("name", "outcome", "least_area"),
    [
        ("predict_repurchase", "repurchased", 0.75),
        ("predict_cancellation", "cancelled", 0.62),
        ("predict_stockout", "ran_out", 0.7),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    held_out, name, outcome, least_area
):
    scored = held_out(name)
    labels = scored[outcome]
    positives = labels.sum()
    negatives = (~labels).sum()
    mann_whitney_u = (
        scored.probability.rank()[labels].sum() - positives * (positives + 1) / 2
    )
    assert mann_whitney_u / (positives * negatives) >= least_area
    assert abs(scored.probability.mean() - labels.mean()) <= 0.1


def test_forecast_wape_is_at_most_20_percent(held_out):
    forecast = held_out("forecast_daily_revenue")
    actual = forecast.actual_revenue.astype(float)
    assert (forecast.forecast_revenue - actual).abs().sum() <= 0.2 * actual.sum()


def test_nowcast_halves_error_of_known_orders_baseline(held_out):
    nowcast = held_out("nowcast_late_orders")
    assert (nowcast.estimated_orders >= nowcast.known_orders).all()
    error = (nowcast.estimated_orders - nowcast.final_orders).abs().sum()
    assert error <= 0.5 * (nowcast.final_orders - nowcast.known_orders).sum()


def test_predicts_weekly_seasonality_exactly_despite_late_rows_and_outlier(
    spark, tmp_path
):
    landing = []
    for day in (
        parse_ts("06-14") - timedelta(days=days_ago) for days_ago in range(140)
    ):
        order_count = 20 if day == parse_ts("05-05") else 4 if day.weekday() == 5 else 2
        for i in range(order_count):
            record = make_order(f"{day}-{i}", "c", 10, "placed", f"{day:%m-%d}")
            landing += make_load(f"{day + timedelta(days=i % 2 * 2):%m-%d}", record)
    source = write_extract(tmp_path, orders=landing)
    for query in (predictions.forecast_daily_revenue, predictions.nowcast_late_orders):
        for *_, actual, predicted in rows(query(spark, source)):
            assert predicted == pytest.approx(float(actual))


def test_segment_clusters_are_compact_and_converged(held_out):
    customers = held_out("customer_segments")
    log_rfm = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = pd.DataFrame(
        {
            i: ((features - centroid) ** 2).sum(axis=1)
            for i, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assigned_sq_distances = sq_distances.to_numpy()[
        np.arange(len(customers)), customers.segment
    ]
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()
    assert (sq_distances.idxmin(axis=1) == customers.segment).mean() >= 0.95


@pytest.mark.parametrize(
    "cents",
    [
        [*range(10_000, 10_150), *range(500_000, 500_050)],
        [100] * 3,
        [100, 100, 200],
        [1, 2, 3],
    ],
    ids=["two tight groups", "one point", "two points", "three points"],
)
def test_segmentation_labels_every_customer_using_max_possible_clusters(
    spark, tmp_path, cents
):
    orders = [
        make_order(f"o{i}", f"c{i}", amount / 100, "placed", "05-01")
        for i, amount in enumerate(cents)
    ]
    source = write_extract(tmp_path, orders=make_load("05-01", *orders))
    labels = [
        label
        for (label,) in rows(QUERIES["customer_segments"](spark, source), "segment")
    ]
    assert len(labels) == len(cents)
    assert set(labels) == set(range(min(len(set(cents)), 4)))


def test_forecast_uses_old_history_but_ignores_outlier_dates(spark, tmp_path):
    days = (
        f"{parse_ts('01-05') + timedelta(days=offset):%m-%d}" for offset in range(28)
    )
    landing = [
        row
        for day in days
        for row in make_load(day, *[make_order(day, "c", 10, "placed", day)] * 5)
    ]
    outliers = (
        {"amount": 9000, "order_time": f"{year}-01-01"} for year in range(1970, 2000)
    )
    source = write_extract(tmp_path, orders=landing + make_load("01-05", *outliers))
    forecast = predictions.forecast_daily_revenue(spark, source)
    assert rows(forecast, "forecast_revenue") == [(50,)] * 14


def test_future_outcomes_do_not_leak_into_cancellation_probabilities(
    spark, awkward, on_awkward, tmp_path
):
    baseline = on_awkward["predict_cancellation"].result()
    order_ids = rows(open_source(spark, awkward).staged(ORDERS), "order_id")
    cancelled = [
        make_order(order_id, "c", 1, "cancelled", "06-30")
        for (order_id,) in set(order_ids)
    ]
    landing = generate_edge_case_landing(seed=1)["orders"] + make_load(
        "07-30", *cancelled
    )
    rescored = predictions.predict_cancellation(
        spark, write_extract(tmp_path, orders=landing)
    )
    assert set(rows(rescored, "cancelled")) == {(True,)}
    assert_tables_equal(
        *(result.select(["order_id", "probability"]) for result in (rescored, baseline))
    )


def test_ml_queries_handle_empty_history(spark, tmp_path):
    for future in run_queries_concurrently(
        ML_QUERIES, spark, write_extract(tmp_path)
    ).values():
        assert all(row[-1] == 0 for row in rows(future.result()))


def test_future_rows_do_not_leak_into_predictions(spark, on_awkward, tmp_path):
    before_cutoff = {
        feed: [row for row in landing if row[2] < parse_ts("06-01")]
        for feed, landing in generate_edge_case_landing(seed=1).items()
    }
    names = GROUND_TRUTH_RELATIONS.keys() - {
        "predict_cancellation",
        "customer_segments",
    }
    futures = run_queries_concurrently(
        {n: ML_QUERIES[n] for n in names},
        spark,
        write_extract(tmp_path, **before_cutoff),
    )
    for name in names:
        full_result = on_awkward[name].result()
        cutoff_result = futures[name].result()
        key_and_estimate = [
            cutoff_result.column_names[0],
            cutoff_result.column_names[-1],
        ]
        assert_tables_equal(
            full_result.select(key_and_estimate), cutoff_result.select(key_and_estimate)
        )


def test_saved_model_is_reused_without_refitting(spark, tmp_path):
    training_df = spark.range(40).selectExpr("id", "id >= 20 AS high", "id < 20 AS low")
    features = [training_df["id"]]
    model_path = str(tmp_path / "model")
    for label_col in ("high", "low"):
        classifier.fit_unless_saved(training_df, features, label_col, model_path)
    probabilities = [
        row[-1] for row in rows(classifier.score(training_df, features, model_path))
    ]
    assert (
        probabilities == sorted(probabilities)
        and probabilities[0] < 0.5 < probabilities[-1]
    )
