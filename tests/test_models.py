"""Tests that models beat simple baselines on held-out trips, avoid target leakage and handle edge cases."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokeline.models import anomalies, demand, duration, queries, subscription
from spokeline.models.station_kinds import assign_station_clusters
from spokeline.sources.warehouse import read_table
from tests.samples import parse_utc, collect_multiset, make_trips_df

EDGE_CASE_TRIPS = [
    {},
    {
        "start_date": parse_utc("2030-01-01"),
        "start_station_id": "new",
        "end_station_id": "",
        "duration": float("nan"),
    },
    {
        "start_station_id": "1",
        "end_station_id": "1",
        "duration": -5,
        "zip_code": "junk",
        "subscription_type": "Staff",
    },
]


@pytest.fixture(params=["small_warehouse", "warehouse"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive(tables):
    return pd.read_parquet(f"{tables}/trips.parquet")


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_duration_model_beats_median_baseline(spark, tables, archive):
    valid_trips = archive.dropna(
        subset=["start_date", "start_station_id", "end_station_id"]
    ).query("0 < duration <= 86400")
    training_trips = valid_trips[valid_trips.start_date < queries.TRAINING_CUTOFF]
    predictions = as_pandas(queries.predict_trip_duration(spark, tables))
    assert len(predictions) == len(valid_trips) - len(training_trips)
    estimates = (predictions.predicted_duration, training_trips.duration.median())
    model_error, baseline_error = (
        np.log(estimate / predictions.duration).abs().mean() for estimate in estimates
    )
    assert model_error <= 0.65 * baseline_error


def test_subscription_model_separates_casual_riders_from_members(
    spark, tables, archive
):
    dated_trips = archive.dropna(subset="start_date")
    labels = dated_trips.subscription_type.str.strip().str.lower()
    training_labels = labels[
        labels.isin(["member", "casual"])
        & (dated_trips.start_date < queries.TRAINING_CUTOFF)
    ]
    predictions = as_pandas(queries.predict_subscription(spark, tables))
    assert len(predictions) == len(dated_trips) - len(training_labels)
    assert predictions.casual_probability.between(0, 1).all()

    held_out = predictions.dropna(subset="label")
    is_casual = held_out.label == "casual"
    ranks = held_out.casual_probability.rank()
    roc_auc = (ranks[is_casual].mean() - (is_casual.sum() + 1) / 2) / (~is_casual).sum()
    estimates = (held_out.casual_probability, (training_labels == "casual").mean())
    model_brier, baseline_brier = (
        ((estimate - is_casual) ** 2).mean() for estimate in estimates
    )
    assert roc_auc >= 0.78
    assert model_brier <= 0.85 * baseline_brier


@pytest.mark.parametrize(
    ("train", "predict", "answer", "highest"),
    [
        (
            duration.train_duration_model,
            duration.predict_durations,
            {"duration": 1.0, "end_date": None},
            86_400,
        ),
        (
            subscription.train_subscription_model,
            subscription.predict_casual,
            {"subscription_type": "Casual"},
            1,
        ),
    ],
)
@pytest.mark.parametrize(
    "training_rows", ["true", "false"], ids=["trained", "untrained"]
)
def test_saved_models_score_every_trip_without_target_leakage(
    spark, small_warehouse, folder, train, predict, answer, highest, training_rows
):
    trips = read_table(spark, small_warehouse, "trips")
    train(trips.where(training_rows), folder)
    scoring_df = trips.unionByName(make_trips_df(spark, EDGE_CASE_TRIPS))
    relabeled_df = scoring_df.withColumns(
        {name: F.lit(value) for name, value in answer.items()}
    )
    predictions, relabeled_predictions = (
        sorted(row[-1] for row in predict(df, folder).collect())
        for df in (scoring_df, relabeled_df)
    )
    assert predictions == relabeled_predictions
    assert len(predictions) == scoring_df.count()
    assert all(0 < prediction < highest for prediction in predictions)


def test_forecast_beats_seasonal_naive_and_station_mean_baselines(
    spark, tables, archive
):
    cutoff = queries.FORECAST_CUTOFF
    hourly_counts = archive.groupby(
        ["start_station_id", archive.start_date.dt.floor("h")]
    ).size()
    recent_trips = archive[
        archive.start_date.between(cutoff - timedelta(days=28), cutoff, "left")
    ]
    recent_counts = recent_trips.start_station_id.value_counts()
    predictions = as_pandas(queries.forecast_station_demand(spark, tables))

    def get_lagged_counts(lag_weeks):
        hours = predictions.hour_start - timedelta(weeks=lag_weeks)
        return hourly_counts.reindex(
            list(zip(predictions.start_station_id, hours)), fill_value=0
        ).to_numpy()

    assert predictions.groupby(
        "start_station_id"
    ).hour_start.nunique().to_dict() == dict.fromkeys(recent_counts.index, 168)
    assert (predictions.actual == get_lagged_counts(0)).all() and (
        predictions.forecast >= 0
    ).all()
    estimates = (
        predictions.forecast,
        get_lagged_counts(1),
        predictions.start_station_id.map(recent_counts) / (28 * 24),
    )
    model_mse, *baseline_mses = (
        ((estimate - predictions.actual) ** 2).mean() for estimate in estimates
    )
    assert model_mse <= (0.9 if predictions.actual.sum() >= 500 else 1.05) * min(
        baseline_mses
    )


def test_forecast_ignores_trips_at_or_after_cutoff(spark, small_warehouse):
    trips = read_table(spark, small_warehouse, "trips")
    cutoff = queries.FORECAST_CUTOFF
    pre_cutoff_trips = trips.where(F.col("start_date") < cutoff)
    assert collect_multiset(demand.forecast_week(trips, cutoff)) == collect_multiset(
        demand.forecast_week(pre_cutoff_trips, cutoff)
    )


def best_multistart_cost(points, num_starts=300):
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_starts):
        centroids = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_station_clusters_are_compact_and_converged(spark, tables, archive):
    hourly_counts = pd.crosstab(archive.start_station_id, archive.start_date.dt.hour)
    assignments = as_pandas(queries.cluster_stations(spark, tables)).set_index(
        "start_station_id"
    )
    totals = hourly_counts.sum(axis=1)
    assert assignments.trips.to_dict() == totals[totals >= 20].to_dict()

    profiles = hourly_counts.div(totals, axis=0).loc[assignments.index]
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == assignments.cluster_no).all()
    assert assignments.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (assignments.distance**2).sum() <= 1.4 * best_multistart_cost(
        profiles.to_numpy()
    )


@pytest.mark.parametrize("stations", [0, 2])
def test_fewer_stations_than_clusters_yields_singleton_clusters(spark, stations):
    trips = [
        {
            "start_station_id": str(hour),
            "start_date": parse_utc(f"2024-01-01 0{hour}:00"),
        }
        for hour in range(stations)
    ]
    assignments = assign_station_clusters(
        make_trips_df(spark, trips * 20 + EDGE_CASE_TRIPS)
    ).collect()
    assert [row.distance for row in assignments] == [0] * stations


def test_injected_anomalies_are_classified_and_normal_trips_are_not_flagged(
    spark, folder
):
    def make_trip(trip_id, seconds, start=parse_utc("2024-03-05 08:00"), **overrides):
        timestamps = {
            "start_date": start,
            "end_date": start + timedelta(seconds=seconds),
        }
        return {
            "id": trip_id,
            "duration": seconds,
            "start_station_id": "1",
            "end_station_id": "2",
            **timestamps,
            **overrides,
        }

    rng = np.random.default_rng(1)
    normal_trips = [
        make_trip(
            None,
            600 * rng.lognormal(0, 0.2),
            parse_utc("2024-03-01") + timedelta(hours=hour),
        )
        for hour in range(500)
    ]
    anomalous_trips = [
        make_trip("theft", 200_000),
        make_trip("dock", 2),
        make_trip("dock", -300),
        make_trip("dock", 600, end_station_id=None),
        make_trip("dock", 600, duration=float("nan")),
        make_trip("clock", 600, parse_utc("2000-01-01")),
        make_trip("clock", 600, end_date=parse_utc("2024-03-05 07:10")),
        make_trip("clock", 600, start_date=None),
    ]
    trips = make_trips_df(spark, normal_trips + anomalous_trips)
    anomalies.train_anomaly_model(trips, folder)
    scored = anomalies.score_anomalies(trips, folder).collect()
    assert len(scored) == len(normal_trips + anomalous_trips)
    assert all(row.sign == row.id and row.anomaly_score >= 0 for row in scored)


def test_departure_twenty_weeks_before_cutoff_affects_forecast(spark):
    cutoff = queries.FORECAST_CUTOFF
    start_times = (cutoff - timedelta(weeks=1), cutoff - timedelta(weeks=20, hours=-5))
    trips = make_trips_df(
        spark, [{"start_station_id": "1", "start_date": start} for start in start_times]
    )
    forecast = [
        row.forecast
        for row in demand.forecast_week(trips, cutoff).orderBy("hour_start").take(6)
    ]
    assert forecast[0] > forecast[5] > forecast[1] == 0


def test_every_archived_trip_is_scored_and_few_are_flagged(spark, small_warehouse):
    scored = as_pandas(queries.trip_anomaly_scores(spark, small_warehouse))
    assert len(scored) == read_table(spark, small_warehouse, "trips").count()
    assert (scored.anomaly_score >= 0).all() and 0 < scored.sign.notna().mean() < 0.15


def test_confirmed_incidents_are_flagged_over_twice_as_often_as_normal_trips(
    spark, warehouse
):
    findings = as_pandas(queries.anomaly_findings(spark, warehouse)).set_index(
        "finding"
    )
    flag_rates = findings.flagged / findings.inspections
    assert (flag_rates.drop("sound") > 2 * flag_rates["sound"]).all()
