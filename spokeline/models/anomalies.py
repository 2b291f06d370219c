"""Unsupervised anomaly detection that scores trips for signs of theft, faulty docks and clock errors.

The baseline is the typical trip: a duration close to the route's prediction, timestamps consistent with the
recorded duration, and a date in the usual range. It is estimated from medians and quartiles, so it is robust to
anomalies in the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_null
from spokeline.functions.numbers import finite_or_null
from spokeline.functions.times import DAY, seconds_between
from spokeline.models.duration import predict_durations, train_duration_model
from spokeline.sources.files import replace_parquet

# Scores are robust z-scores; a trip at or above this threshold is flagged with a `sign`.
ANOMALY_THRESHOLD = 6.0

_IQR_PER_STDDEV = 1.349
# Lower bound on each feature's spread, so that low-variance training data doesn't make every trip an outlier.
_MIN_SPREAD = {"pace": 0.1, "clock_gap": 30.0, "date": 7 * DAY.total_seconds()}


def _anomaly_features() -> dict[str, Column]:
    duration = finite_or_null("duration")
    return {
        "pace": F.when(duration > 0, F.log(duration / F.col("predicted_duration"))),
        "clock_gap": seconds_between("start_date", "end_date") - duration,
        "date": F.unix_seconds("start_date").cast("double"),
    }


def train_anomaly_model(trips: DataFrame, model: str) -> None:
    """Fit the baseline for normal trips and save it, overwriting any existing model."""
    train_duration_model(trips, f"{model}/duration")
    stats = []
    for name, feature in _anomaly_features().items():
        quartiles = F.percentile_approx(feature, [0.25, 0.5, 0.75])
        robust_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        spread = F.greatest(robust_stddev, F.lit(_MIN_SPREAD[name]))
        stats.append(
            F.struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(name)
        )
    replace_parquet(
        predict_durations(trips, f"{model}/duration").agg(*stats), f"{model}/norms"
    )


def score_anomalies(trips: DataFrame, model: str) -> DataFrame:
    """Add a score per anomaly type, the highest as `anomaly_score`, and its type as `sign` if it meets the threshold.

    - theft: the duration is far longer than usual for the route.
    - dock: the duration is far too short, missing or invalid, or the end station or end time is missing.
    - clock: the timestamps contradict a valid duration or are reversed, or the start date is an outlier or missing.
    """
    stats = trips.sparkSession.read.parquet(f"{model}/norms").first()
    z_scores = {
        name: (value - stats[name].centre) / stats[name].spread
        for name, value in _anomaly_features().items()
    }
    has_duration = z_scores["pace"].isNotNull()
    is_incomplete = ~has_duration | all_null("end_station_id") | all_null("end_date")
    has_invalid_time = all_null("start_date") | (
        has_duration & (F.col("end_date") < F.col("start_date"))
    )
    signals = {
        "theft": [z_scores["pace"]],
        "dock": [-z_scores["pace"], F.when(is_incomplete, ANOMALY_THRESHOLD)],
        "clock": [
            F.when(has_duration, F.abs(z_scores["clock_gap"])),
            F.abs(z_scores["date"]),
            F.when(has_invalid_time, ANOMALY_THRESHOLD),
        ],
    }
    scores = {
        f"{name}_score": F.greatest(F.lit(0.0), *values)
        for name, values in signals.items()
    }
    scored = predict_durations(trips, f"{model}/duration").withColumns(scores)
    max_score = F.greatest(*scores)
    anomaly_type = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in signals)
    )
    return scored.withColumns(
        {
            "anomaly_score": max_score,
            "sign": F.when(max_score >= ANOMALY_THRESHOLD, anomaly_type),
        }
    )


def compare_with_inspections(inspections: DataFrame, model: str) -> DataFrame:
    """Count closed `inspections` per staff `finding`, and how many the model `flagged`, overall and by anomaly type."""
    type_counts = (
        F.count_if(F.col("sign") == name).alias(f"as_{name}")
        for name in ("theft", "dock", "clock")
    )
    scored = score_anomalies(inspections.filter(~all_null("finding")), model)
    return scored.groupBy("finding").agg(
        F.count("*").alias("inspections"),
        F.count("sign").alias("flagged"),
        *type_counts,
    )
