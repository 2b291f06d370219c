"""Forecast each station's hourly departures for the coming week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.times import HOUR, to_micros, seconds_between, utc_hour
from spokeline.models.features import time_slot
from spokeline.session import materialize

WEEK = timedelta(weeks=1)

_LEVEL_WEEKS = 4
# Weight of the prior, in departures, that shrinks a station's seasonal profile toward the global one.
_PRIOR_DEPARTURES = 100


def hourly_departures(trips: DataFrame, until: datetime) -> DataFrame:
    """Count `departures` per station and hour up to, but not including, `until`."""
    start = F.col("start_date")
    history = trips.filter(all_not_null("start_station_id") & (start < until))
    return history.groupBy("start_station_id", utc_hour(start).alias("hour_start")).agg(
        F.count("*").alias("departures")
    )


def forecast_week(
    trips: DataFrame, cutoff: datetime, half_life: timedelta = 26 * WEEK
) -> DataFrame:
    """Return a `forecast` for each of the 168 hours from `cutoff`, for stations active in the previous four weeks.

    The forecast is the station's recent weekly level times its seasonal profile, the share of its departures in that
    hour of a weekday or weekend day. The profile uses all trips before `cutoff`, which must be on the hour; a trip's
    weight decays exponentially with age, halving every `half_life`.
    """
    departures = F.col("departures")
    recent = F.when(F.col("hour_start") >= cutoff - _LEVEL_WEEKS * WEEK, departures)
    decayed = departures * F.pow(
        0.5, seconds_between("hour_start", F.lit(cutoff)) / half_life.total_seconds()
    )
    by_slot = hourly_departures(trips, cutoff).groupBy(
        "start_station_id", time_slot("hour_start").alias("slot")
    )
    slots = materialize(
        by_slot.agg(F.sum(decayed).alias("departures"), F.sum(recent).alias("recent")),
        "slots",
    )

    stations = slots.groupBy("start_station_id").agg(
        F.sum(departures).alias("all_departures"),
        (F.sum("recent") / _LEVEL_WEEKS).alias("level"),
    )
    prior = slots.groupBy("slot").agg(F.sum(departures).alias("in_slot"))
    prior = prior.withColumn(
        "usual_share", F.try_divide("in_slot", slots.agg(F.sum(departures)).scalar())
    )

    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(WEEK // HOUR - 1)))
    station_hours = (
        stations.filter(all_not_null("level"))
        .withColumn("hour_no", hour_offset)
        .withColumn(
            "hour_start",
            F.timestamp_micros(
                F.unix_micros(F.lit(cutoff)) + F.col("hour_no") * to_micros(HOUR)
            ),
        )
        .withColumn("slot", time_slot("hour_start"))
        .join(slots, ["start_station_id", "slot"], "left")
        .join(prior, "slot", "left")
        .fillna(0, ["departures", "usual_share"])
    )
    share = (departures + _PRIOR_DEPARTURES * F.col("usual_share")) / (
        F.col("all_departures") + _PRIOR_DEPARTURES
    )
    days_per_slot = F.when(F.col("slot") >= 24, 2).otherwise(5)
    return station_hours.select(
        "start_station_id",
        "hour_start",
        (F.col("level") * share / days_per_slot).alias("forecast"),
    )


def backtest_week(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Join the forecast made at `cutoff` with that week's `actual` departures."""
    actuals = hourly_departures(
        trips.filter(F.col("start_date") >= cutoff), cutoff + WEEK
    )
    joined = forecast_week(trips, cutoff).join(
        actuals, ["start_station_id", "hour_start"], "left"
    )
    departures = F.coalesce("departures", F.lit(0))
    return joined.select(
        "start_station_id", "hour_start", departures.alias("actual"), "forecast"
    )
