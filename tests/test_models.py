from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cabstand.models import (
    anomalies,
    clusters,
    durations,
    forecast,
    queries,
    tariffs,
    tips,
)
from cabstand.schema import PICKUP
from tests.builders import (
    TUESDAY_NOON,
    trip,
    valid_frame,
    write_data_folder,
    zones_frame,
)
from tests.comparison import run_reference_query, collect_sorted_rows


def valid_table(data_dir: str) -> pd.DataFrame:
    return run_reference_query("trips/valid_trips", data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None, :] - centroids[None, :, :], axis=2)


def test_tariffs_match_least_squares_fit(spark, data_dir):
    groups = valid_table(data_dir).fillna({"ratecodeid": -1}).groupby("ratecodeid")
    fits = {
        fit.ratecodeid or -1: fit
        for fit in queries.fare_model(spark, data_dir).collect()
    }
    assert set(fits) == {code for code, group in groups if len(group) >= 50}
    for code, fit in fits.items():
        group = groups.get_group(code)
        features = np.c_[
            np.ones(len(group)), group.trip_distance, group.trip_duration_min
        ]
        coefficients, *_ = np.linalg.lstsq(features, group.fare_amount)
        assert (fit.base_fare, fit.per_mile, fit.per_minute) == pytest.approx(
            coefficients, abs=1e-6
        )
        expected_rmse = np.sqrt(
            np.mean((features @ coefficients - group.fare_amount) ** 2)
        )
        assert fit.rmse == pytest.approx(expected_rmse, abs=1e-6)


def test_tariff_fit_handles_constant_and_collinear_features(spark):
    collinear_trips = [
        trip(ratecodeid=2, trip_distance=n / 10, seconds=n * 30, fare_amount=3 + n / 4)
        for n in range(1, 51)
    ]
    fits = tariffs.fit_tariffs(valid_frame(spark, [trip()] * 50 + collinear_trips))
    actual = collect_sorted_rows(
        fits, "ratecodeid", "base_fare", "per_mile", "per_minute", "rmse"
    )
    assert np.allclose(actual, [(1, 18, 0, 0, 0), (2, 3, 2.5, 0, 0)], atol=1e-6)


def test_detects_tariff_change_date_despite_outliers_and_distance_drift(spark):
    rng, trips = random.Random(4), []
    for day, code in [(day, code) for day in range(30) for code in (1, 2)] * 15:
        miles = rng.uniform(1, 4) * (2 if day >= 20 and code == 2 else 1)
        multiplier = rng.uniform(0.98, 1.02) * (1.1 if day >= 12 and code == 1 else 1)
        fare = (3 + 2 * miles) * multiplier * (3 if rng.random() < 0.01 else 1)
        pickup = TUESDAY_NOON + timedelta(days=day)
        seconds = rng.randrange(600, 900)
        trips.append(
            trip(
                pickup, seconds, ratecodeid=code, trip_distance=miles, fare_amount=fare
            )
        )
    (change,) = tariffs.tariff_changes(valid_frame(spark, trips)).collect()
    assert (change.ratecodeid, change.changed_on) == (1, date(2023, 3, 19))
    assert change.price_ratio == pytest.approx(1.1, abs=0.01)


def test_detects_large_and_repeated_tariff_changes(spark):
    change_points = {
        1: {50: 3.0},
        2: {50: 0.4},
        3: {20: 1.2, 40: 1 / 1.2},
        4: {20: 1.2, 40: 1.2},
        5: {},
    }
    rng, trips = random.Random(5), []
    for day, code in [(day, code) for day in range(60) for code in change_points] * 9:
        miles = rng.uniform(1, 6)
        multiplier = np.prod(
            [
                ratio
                for start_day, ratio in change_points[code].items()
                if start_day <= day
            ]
        )
        fare = (3 + 2 * miles) * multiplier * rng.uniform(0.99, 1.01)
        pickup = TUESDAY_NOON + timedelta(days=day)
        seconds = rng.randrange(600, 900)
        trips.append(
            trip(
                pickup, seconds, ratecodeid=code, trip_distance=miles, fare_amount=fare
            )
        )
    changes = tariffs.tariff_changes(valid_frame(spark, trips))
    assert collect_sorted_rows(changes, "ratecodeid", "changed_on", "price_ratio") == [
        (
            code,
            TUESDAY_NOON.date() + timedelta(days=day),
            pytest.approx(ratio, rel=0.01),
        )
        for code in change_points
        for day, ratio in change_points[code].items()
    ]


def test_duration_model_beats_median_baseline_on_latest_file(spark, city, tmp_path):
    predictions = to_pandas(queries.duration_model(spark, city, str(tmp_path)))
    valid = valid_table(city)
    is_holdout = valid.source_file == valid.source_file.max()
    assert sorted(predictions.actual_minutes) == sorted(
        valid.trip_duration_min[is_holdout]
    )
    model_mae = (
        (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    )
    baseline_mae = (
        (predictions.actual_minutes - valid.trip_duration_min[~is_holdout].median())
        .abs()
        .mean()
    )
    assert model_mae <= 0.6 * baseline_mae
    metrics = pd.read_parquet(tmp_path / "duration_predictions_scores").iloc[0]
    assert (metrics.model_mae, metrics.baseline_mae) == pytest.approx(
        (model_mae, baseline_mae), rel=1e-3
    )


def test_tip_model_meets_auc_and_calibration_targets_on_latest_file(
    spark, city, tmp_path
):
    predictions = to_pandas(queries.tip_model(spark, city, str(tmp_path)))
    is_generous = predictions.generous == 1
    mean_rank = predictions.probability.rank()[is_generous].mean()
    auc = (mean_rank - (is_generous.sum() + 1) / 2) / (~is_generous).sum()
    assert auc >= 0.62
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(is_generous.mean(), abs=0.05)
    metrics = pd.read_parquet(tmp_path / "tip_predictions_scores").iloc[0]
    assert metrics.auc == pytest.approx(auc, abs=0.005)


def test_holdout_file_does_not_leak_into_training(spark, tmp_path):
    holdout_trips = [
        trip(seconds=7200, tip_amount=0.0, pulocationid=77, source_file="z")
    ] * 50
    folder = write_data_folder(tmp_path, [trip()] * 50 + holdout_trips)
    assert queries.duration_model(
        spark, folder
    ).first().predicted_minutes == pytest.approx(12)
    assert queries.tip_model(spark, folder).first().probability == 1


def test_models_predict_with_empty_training_set(spark):
    empty_df = valid_frame(spark, [])
    test_df = valid_frame(spark, [trip()])
    assert (
        durations.DurationModel.fit(empty_df).predict(test_df).first().predicted_minutes
        > 0
    )
    model = tips.TipModel.fit(tips.card_trips(empty_df))
    assert model.predict(tips.card_trips(test_df)).first().probability == 0.5


def test_forecast_beats_four_week_mean_baseline(spark, city):
    predictions = to_pandas(queries.demand_forecast(spark, city))
    valid = valid_table(city)
    zone_count = valid.pulocationid[valid[PICKUP] < datetime(2023, 6, 24)].nunique()
    assert (
        len(predictions)
        == len(predictions.groupby(["pulocationid", "hour_start"]))
        == zone_count * 168
    )

    pickups = Counter(zip(valid.pulocationid, valid[PICKUP].dt.floor("h")))
    counts_by_lag = [
        [
            pickups[key]
            for key in zip(
                predictions.pulocationid, predictions.hour_start - timedelta(weeks=lag)
            )
        ]
        for lag in range(5)
    ]
    assert predictions.actual_trips.tolist() == counts_by_lag[0]
    assert np.allclose(predictions.baseline_trips, np.mean(counts_by_lag[1:], axis=0))

    mse = (
        predictions[["forecast_trips", "baseline_trips"]]
        .sub(predictions.actual_trips, axis=0)
        .pow(2)
        .mean()
    )
    assert (
        mse.forecast_trips < mse.baseline_trips
        and (predictions.forecast_trips >= 0).all()
    )
    assert predictions.forecast_trips.sum() == pytest.approx(
        predictions.baseline_trips.sum(), rel=0.25
    )


@pytest.mark.parametrize(
    ("start_day", "volume"), [(70, 40), (111, 40), (150, 40), (150, 0.4)]
)
def test_forecast_rmse_is_within_tolerance_of_baseline_across_volumes(
    spark, start_day, volume
):
    rng = np.random.default_rng(7)
    first_date = np.datetime64("2023-01-01")
    zone, day, hour = np.indices((30, 160, 24))
    seasonality = (
        rng.gamma(2, 0.5, (30, 7, 24))[zone, day % 7, hour] * rng.pareto(2, 30)[zone]
    )
    trend = (
        np.exp(rng.normal(0.002, 0.002, 30)[zone] * day) * rng.normal(1, 0.03, 160)[day]
    )
    spikes = 1 + 6 * (rng.random(day.shape) < 0.001)
    trips = rng.poisson(volume * seasonality * trend * spikes * (day // 2 != 47))
    columns = dict(
        pulocationid=zone, pickup_date=first_date + day, pickup_hour=hour, trips=trips
    )
    hourly_counts = spark.createDataFrame(
        pa.table({name: c[trips > 0] for name, c in columns.items()})
    )
    predictions = forecast.forecast_from_counts(
        hourly_counts, (first_date + start_day).item()
    )
    metrics = forecast.errors(predictions).first()
    assert metrics.model_rmse <= 1.05 * metrics.baseline_rmse


def test_forecast_excludes_target_week_from_training(spark):
    history = [trip(TUESDAY_NOON - timedelta(weeks=lag)) for lag in (1, 2, 3, 4)] * 3
    predictions = forecast.forecast_week(
        valid_frame(spark, history + [trip()] * 90), date(2023, 3, 6)
    )
    (nonzero_row,) = collect_sorted_rows(predictions.where("forecast_trips > 0"))
    assert nonzero_row == (1, TUESDAY_NOON, 90, 3.0, pytest.approx(3.0))


def test_forecast_ignores_one_off_spike_but_predicts_weekly_peak(spark):
    weekly_trips = [
        trip(TUESDAY_NOON - timedelta(weeks=lag)) for lag in range(1, 7)
    ] * 300
    spike_trips = [trip(TUESDAY_NOON - timedelta(weeks=5), pulocationid=7)] * 300
    predictions = forecast.forecast_week(
        valid_frame(spark, weekly_trips + spike_trips), date(2023, 3, 6)
    )
    forecast_by_zone = dict(
        collect_sorted_rows(
            predictions.where("forecast_trips > 0"), "pulocationid", "forecast_trips"
        )
    )
    assert forecast_by_zone[1] == pytest.approx(300) and forecast_by_zone.get(7, 0) < 1


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    valid = valid_table(data_dir)
    counts = pd.crosstab(valid.pulocationid, valid.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    zones = (
        to_pandas(queries.zone_clusters(spark, data_dir))
        .set_index("pulocationid")
        .sort_index()
    )
    assert zones.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert all(
        cluster_id == members.index.min()
        for cluster_id, members in zones.groupby("cluster_id")
    )

    centroids = profiles.groupby(zones.cluster_id).mean()
    assert len(centroids) == 5
    distance_matrix = distances(profiles.to_numpy(), centroids.to_numpy())
    assert (
        centroids.index[distance_matrix.argmin(axis=1)].tolist()
        == zones.cluster_id.tolist()
    )
    assert np.allclose(distance_matrix.min(axis=1), zones.centre_distance)


def test_segments_converge_and_explain_most_variance(spark, city):
    feature_cols = ["trip_distance", "trip_duration_min", "fare_amount"]
    points = np.log(valid_table(city)[feature_cols].to_numpy())
    segments = collect_sorted_rows(queries.trip_segments(spark, city))
    centroids = [segment[1:4] for segment in segments]
    assert len(centroids) == 6 and centroids == sorted(centroids)

    distance_matrix = distances(points, np.log(centroids))
    for segment_id, *centroid, trip_count, total_trips in segments:
        members = points[distance_matrix.argmin(axis=1) == segment_id - 1]
        assert (trip_count, total_trips) == (len(members), len(points))
        assert np.linalg.norm(members.mean(axis=0) - np.log(centroid)) <= 0.05
    assert (distance_matrix.min(axis=1) ** 2).mean() <= points.var(axis=0).sum() / 4


def test_two_nearly_identical_points_form_separate_segments(spark):
    valid = valid_frame(spark, [trip()] * 3 + [trip(fare_amount=18.01)])
    assert collect_sorted_rows(
        clusters.segment_trips(valid), "segment", "trip_count"
    ) == [(1, 3), (2, 1)]


def test_synthetic_frauds_score_highest_with_expected_reason(spark):
    rng = random.Random(6)

    def make_trip(
        miles=3.0, pace=240, markup=1.0, tip=0.2, tolls=0.0, padding=0.0, **overrides
    ) -> dict:
        miles *= rng.uniform(0.9, 1.1)
        fare = (3 + 2.5 * miles) * markup
        amounts = {"fare_amount": fare, "tip_amount": fare * tip, "tolls_amount": tolls}
        total = sum(amounts.values()) + padding
        seconds = miles * pace * rng.uniform(0.9, 1.1)
        return trip(
            seconds=seconds,
            trip_distance=miles,
            total_amount=total,
            **amounts,
            **overrides,
        )

    normal_trips = [make_trip() for _ in range(100)] + [
        make_trip(9.0, dolocationid=1) for _ in range(100)
    ]
    # Synthetic fraud cases. Each gets a unique vendor ID to identify it in the results.
    fraud_cases = {
        "distance": {"miles": 9.0},
        "speed": {"pace": 1500},
        "fare": {"markup": 4.0},
        "tip": {"tip": 3.0},
        "fees": {"tolls": 40.0},
        "total": {"padding": 30.0},
    }
    fraud_trips = [
        make_trip(vendorid=100 + n, **params)
        for n, params in enumerate(fraud_cases.values())
    ]
    scored = anomalies.score_trips(
        valid_frame(spark, normal_trips + fraud_trips), zones_frame(spark)
    )
    ranked = collect_sorted_rows(scored, "anomaly_score", "vendorid", "main_reason")
    assert len(ranked) == 206
    assert sorted(row[1:] for row in ranked[-6:]) == list(
        enumerate(fraud_cases, start=100)
    )


def test_rare_night_route_is_flagged_and_larger_fees_score_higher(spark):
    rare_trip = trip("2023-03-07 03:00", pulocationid=8, dolocationid=9, vendorid=2)
    tolls = {3: 400.0, 4: 40_000.0, 5: float("nan")}
    high_toll_trips = [
        trip(vendorid=n, tolls_amount=t, total_amount=22.5 + t)
        for n, t in tolls.items()
    ]
    valid = valid_frame(spark, [*[trip()] * 300, rare_trip, *high_toll_trips])
    scored = anomalies.score_trips(valid, zones_frame(spark))
    ranked = sorted(
        set(collect_sorted_rows(scored, "anomaly_score", "vendorid", "main_reason"))
    )
    assert [row[1:] for row in ranked] == [
        (1, None),
        (2, "route"),
        *((n, "fees") for n in tolls),
    ]
    assert len({score for score, *_ in ranked}) == 5


def test_every_valid_edge_case_trip_gets_one_finite_score(spark, odd):
    scores = to_pandas(queries.trip_anomaly_scores(spark, odd)).anomaly_score
    assert len(scores) == len(valid_table(odd))
    assert np.isfinite(scores).all() and (scores >= 0).all()
