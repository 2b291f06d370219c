"""Predict trip duration.

Log duration is modeled as a sum of effects, each saved as a table under the model's folder. Training
scans the trips once, aggregates them to one row per feature combination, and fits the effects on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.stations import ROUTE_KEY
from spokeline.functions import all_not_null
from spokeline.functions.text import trim_and_lowercase
from spokeline.models.features import has_plausible_duration, is_round_trip, time_slot
from spokeline.operators.joins import lookup_join
from spokeline.session import materialize
from spokeline.sources.files import replace_parquet

# Each effect is fitted on the residuals of the earlier ones. Values are (features, prior weight), where the
# prior weight is the trip count at which the observed effect is shrunk halfway to zero.
_EFFECTS = {
    "overall": ([], 0),
    "rider": (["_rider", "_round_trip"], 5),
    "origin": (["start_station_id"], 20),
    "distance": (["_one_station", "_other_station"], 1),
    "time": (["_rider", "_slot"], 50),
}


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Keep the trips usable for training: those with a start time, both stations and a plausible duration."""
    return trips.filter(all_not_null("start_date", *ROUTE_KEY)).filter(
        has_plausible_duration()
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "_rider": trim_and_lowercase("subscription_type"),
            "_round_trip": is_round_trip(),
            "_one_station": F.least(*ROUTE_KEY),
            "_other_station": F.greatest(*ROUTE_KEY),
            "_slot": time_slot("start_date"),
        }
    )


def _add_effect(df: DataFrame, model: str, name: str) -> DataFrame:
    """Add a saved effect to the `_fitted` column. Feature values unseen in training contribute zero."""
    features, _ = _EFFECTS[name]
    schema = df.select(*features, F.lit(0.0).alias("effect")).schema
    effects = df.sparkSession.read.schema(schema).parquet(f"{model}/{name}")
    joined = (
        lookup_join(df, effects, features, "left")
        if features
        else df.withColumn("effect", effects.scalar())
    )
    return joined.withColumn(
        "_fitted", F.col("_fitted") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")


def train_duration_model(trips: DataFrame, model: str) -> None:
    """Fit the model on the usable trips and save it, overwriting any existing model."""
    all_features = dict.fromkeys(
        feature for features, _ in _EFFECTS.values() for feature in features
    )
    grouped = _with_features(filter_usable_trips(trips)).groupBy(*all_features)
    cells = materialize(
        grouped.agg(F.count("*").alias("trips"), F.avg(F.log("duration")).alias("log")),
        "cells",
    )
    cells = cells.withColumn("_fitted", F.lit(0.0))
    for name, (features, prior_weight) in _EFFECTS.items():
        residual_sum = F.sum(F.col("trips") * (F.col("log") - F.col("_fitted")))
        # Round so that the model doesn't depend on floating-point summation order.
        effect = F.round(residual_sum / (F.sum("trips") + prior_weight), 6)
        replace_parquet(
            cells.groupBy(*features).agg(effect.alias("effect")), f"{model}/{name}"
        )
        cells = _add_effect(cells, model, name)


def predict_durations(trips: DataFrame, model: str) -> DataFrame:
    """Add `predicted_duration` in seconds, using only a trip's start time, stations and subscription type."""
    scored = _with_features(trips).withColumn("_fitted", F.lit(0.0))
    for name in _EFFECTS:
        scored = _add_effect(scored, model, name)
    return scored.select(*trips.columns, F.exp("_fitted").alias("predicted_duration"))
