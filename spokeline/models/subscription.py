"""Classify trips as casual or member from their time, location and relative duration.

Postal codes, stations and routes have too high a cardinality for one-hot encoding, so they are aggregated
into lookup tables that are joined to the trips. A logistic regression is fit on the resulting numeric features.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.analytics.stations import ROUTE_KEY
from spokeline.functions import all_null, all_not_null
from spokeline.functions.text import trim_and_lowercase
from spokeline.models.features import has_plausible_duration, is_round_trip, time_slot
from spokeline.operators.joins import lookup_join
from spokeline.session import materialize
from spokeline.sources.files import replace_parquet

_CATEGORIES = ("slot", "zip_code", "start_station_id")
_CATEGORY_COUNTS_SCHEMA = "category string, value string, trips bigint, casual bigint"
_PACE_SCHEMA = "start_station_id string, end_station_id string, usual_log double"

# Target encoding smooths each category's casual rate toward the global rate, weighted as this many trips.
_PRIOR_TRIPS = 20
_PACE_LIMIT = 1.5


def subscription_label() -> Column:
    """Normalise the subscription type to "member" or "casual", or null for any other value."""
    normalised = trim_and_lowercase("subscription_type")
    return F.when(normalised.isin("member", "casual"), normalised)


def _with_slot(trips: DataFrame) -> DataFrame:
    return trips.withColumn("slot", time_slot("start_date").cast("string"))


def _with_features(trips: DataFrame, model: str, training_label: Column) -> DataFrame:
    """Add the `features` vector. Rows with a non-null `training_label` get leave-one-out target encoding."""
    spark = trips.sparkSession
    counts = spark.read.schema(_CATEGORY_COUNTS_SCHEMA).parquet(f"{model}/tallies")
    prior = counts.agg((F.sum("casual") + 1) / (F.sum("trips") + 2)).first()[0] or 0.5
    own_trips = training_label.isNotNull().cast("int")
    own_casual = F.coalesce(training_label, F.lit(0))

    df = _with_slot(trips)
    for category in _CATEGORIES:
        category_counts = counts.filter(F.col("category") == category).select(
            "value", "trips", "casual"
        )
        joined = lookup_join(
            df, category_counts.toDF(category, "_trips", "_casual"), [category], "left"
        )
        rate = (F.col("_casual") - own_casual + _PRIOR_TRIPS * prior) / (
            F.col("_trips") - own_trips + _PRIOR_TRIPS
        )
        df = joined.withColumn(
            f"_{category}_share", F.coalesce(rate, F.lit(prior))
        ).drop("_trips", "_casual")
    df = lookup_join(
        df, spark.read.schema(_PACE_SCHEMA).parquet(f"{model}/pace"), ROUTE_KEY, "left"
    )

    log_odds = (
        F.log(F.col(f"_{name}_share") / (1 - F.col(f"_{name}_share")))
        for name in _CATEGORIES
    )
    log_ratio = F.coalesce(
        F.when(has_plausible_duration(), F.log("duration") - F.col("usual_log")),
        F.lit(0.0),
    )
    pace = F.greatest(F.least(log_ratio, F.lit(_PACE_LIMIT)), F.lit(-_PACE_LIMIT))
    flags = (flag.cast("double") for flag in (is_round_trip(), all_null("zip_code")))
    return df.select(
        *trips.columns,
        array_to_vector(F.array(*log_odds, pace, F.abs(pace), *flags)).alias(
            "features"
        ),
    )


def train_subscription_model(trips: DataFrame, model: str) -> None:
    """Train on the labelled trips and save to the path `model`, overwriting any existing model."""
    labelled = trips.withColumn(
        "casual", (subscription_label() == "casual").cast("int")
    ).filter(all_not_null("casual"))
    unpivoted = _with_slot(labelled).unpivot(
        "casual", list(_CATEGORIES), "category", "value"
    )
    counts = unpivoted.groupBy("category", "value").agg(
        F.count("*").alias("trips"), F.sum("casual").alias("casual")
    )
    replace_parquet(counts, f"{model}/tallies")
    pace = (
        labelled.filter(has_plausible_duration())
        .groupBy(*ROUTE_KEY)
        .agg(F.avg(F.log("duration")).alias("usual_log"))
    )
    replace_parquet(pace, f"{model}/pace")

    # One dummy row per class keeps the regression well defined when a class is missing or no trip is labelled.
    dummy_rows = trips.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("target")
    )
    examples = labelled.withColumn("target", F.col("casual")).unionByName(
        dummy_rows, allowMissingColumns=True
    )
    regression = LogisticRegression(
        labelCol="target", family="binomial", regParam=0.001, tol=1e-4
    )
    features = materialize(
        _with_features(examples, model, F.col("casual")).select("features", "target"),
        "examples",
    )
    regression.fit(features).write().overwrite().save(f"{model}/regression")


def predict_casual(trips: DataFrame, model: str) -> DataFrame:
    """Add a non-null `casual_probability`, predicted without using the trip's own subscription type."""
    scored = LogisticRegressionModel.load(f"{model}/regression").transform(
        _with_features(trips, model, F.lit(None))
    )
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("casual_probability")
    )
