"""Model queries over a warehouse folder. The predictive ones train on trips before a cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.analytics.stations import ROUTE_KEY
from spokeline.functions import all_not_null
from spokeline.models.anomalies import (
    compare_with_inspections,
    score_anomalies,
    train_anomaly_model,
)
from spokeline.models.demand import backtest_week
from spokeline.models.duration import (
    predict_durations,
    train_duration_model,
    filter_usable_trips,
)
from spokeline.models.station_kinds import assign_station_clusters
from spokeline.models.subscription import (
    predict_casual,
    subscription_label,
    train_subscription_model,
)
from spokeline.session import scratch_path
from spokeline.sources.warehouse import read_table

TRAINING_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2024, 4, 24, tzinfo=UTC)


def predict_trip_duration(
    spark: SparkSession, warehouse: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration of every usable trip starting at or after `cutoff`."""
    trips = filter_usable_trips(read_table(spark, warehouse, "trips"))
    model = scratch_path(spark, "duration-model")
    train_duration_model(trips.filter(F.col("start_date") < cutoff), model)
    predictions = predict_durations(trips.filter(F.col("start_date") >= cutoff), model)
    return predictions.select(
        "id", "start_date", *ROUTE_KEY, "duration", "predicted_duration"
    )


def predict_subscription(
    spark: SparkSession, warehouse: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the casual-rider probability of each trip that is unlabeled or starts at or after `cutoff`."""
    trips = (
        read_table(spark, warehouse, "trips")
        .filter(all_not_null("start_date"))
        .withColumn("label", subscription_label())
    )
    is_train = (F.col("start_date") < cutoff) & all_not_null("label")
    model = scratch_path(spark, "subscription-model")
    train_subscription_model(trips.filter(is_train), model)
    return predict_casual(trips.filter(~is_train), model).select(
        "id", "start_date", "label", "casual_probability"
    )


def forecast_station_demand(
    spark: SparkSession, warehouse: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return each station's forecast and actual hourly departures for the week starting at `cutoff`."""
    return backtest_week(read_table(spark, warehouse, "trips"), cutoff)


def cluster_stations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    return assign_station_clusters(read_table(spark, warehouse, "trips"))


def trip_anomaly_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score every trip for theft, faulty docks and clock errors, against a baseline fitted on the whole archive."""
    trips = read_table(spark, warehouse, "trips")
    model = scratch_path(spark, "anomaly-model")
    train_anomaly_model(trips, model)
    return score_anomalies(trips, model).drop(
        "start_station_name", "end_station_name", "zip_code"
    )


def anomaly_findings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Evaluate the anomaly model, trained on the archive alone, against staff findings in `inspected_trips`."""
    model = scratch_path(spark, "anomaly-model")
    train_anomaly_model(read_table(spark, warehouse, "trips"), model)
    return compare_with_inspections(
        read_table(spark, warehouse, "inspected_trips"), model
    )
