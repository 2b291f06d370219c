"""Distribution drift between each day of a feed and a baseline of archived trips from the same weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions import all_not_null
from spokeline.functions.numbers import finite_or_null
from spokeline.functions.times import hour_of_day, utc_day
from spokeline.operators.joins import lookup_join
from spokeline.operators.running import with_running_aggregates, total
from spokeline.session import materialize

_TEXT_FEATURES = ("start_station_id", "end_station_id", "subscription_type", "zip_code")
_BUCKETS_PER_DOUBLING = 32


def _build_histograms(trips: DataFrame, **periods: Column) -> DataFrame:
    """Count `rows` per period, `feature` and value (`label`, or `seconds` for the duration) in a single scan."""
    labels = {name: F.coalesce(name, F.lit("")) for name in _TEXT_FEATURES}
    labels |= {
        "start_hour": hour_of_day("start_date"),
        "has_bike": all_not_null("bike_id"),
    }

    def build_entry(feature: str, label: Column, seconds: Column) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            label.cast("string").alias("label"),
            seconds.alias("seconds"),
        )

    entries = [
        build_entry(feature, label, F.lit(0).cast("float"))
        for feature, label in labels.items()
    ]
    entries.append(build_entry("duration", F.lit(""), finite_or_null("duration")))
    unpivoted = (
        trips.filter(all_not_null("start_date"))
        .withColumns(periods)
        .select(*periods, F.inline(F.array(*entries)))
    )
    return materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("seconds").alias("rows")),
        "histograms",
    )


def _cumulative_duration_counts(
    durations: DataFrame, period_column: str, output_column: str
) -> DataFrame:
    log_bucket = F.signum("seconds") * F.floor(
        _BUCKETS_PER_DOUBLING * F.log2(1 + F.abs("seconds").cast("double"))
    )
    return with_running_aggregates(
        durations,
        [period_column],
        ["seconds"],
        log_bucket.cast("int"),
        through={output_column: total("rows")},
    )


def feed_drift(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Return both sides' row counts and a `distance` from 0 to 1 per feed day and feature.

    The metric is the total variation distance, or the Kolmogorov-Smirnov statistic for finite durations, and is null
    if either count is 0. Both metrics only need evaluating at values present in the feed, so the archive's many other
    values are never replicated per day.
    """
    day = utc_day("start_date")
    feed_hist = _build_histograms(feed, trip_date=day, weekday=F.weekday(day))
    baseline_hist = _build_histograms(archive, weekday=F.weekday(day))
    totals = lookup_join(
        feed_hist.groupBy("trip_date", "weekday", "feature").agg(
            F.sum("rows").alias("feed_rows")
        ),
        baseline_hist.groupBy("weekday", "feature").agg(
            F.sum("rows").alias("baseline_rows")
        ),
        ["weekday", "feature"],
        "left",
    )
    totals = materialize(totals.drop("weekday").fillna(0, ["baseline_rows"]), "sizes")

    def proportion_diff(feed_count: Column, baseline_count: Column) -> Column:
        return F.try_divide(feed_count, "feed_rows") - F.try_divide(
            baseline_count, "baseline_rows"
        )

    join_keys = ["weekday", "feature", "label", "seconds"]
    is_duration = "feature = 'duration' AND seconds IS NOT NULL"
    joined = lookup_join(
        feed_hist,
        baseline_hist.withColumnRenamed("rows", "usual_rows"),
        join_keys,
        "left",
    ).fillna(0, ["usual_rows"])
    joined = materialize(
        lookup_join(joined, totals, ["trip_date", "feature"]), "compared"
    )
    total_variation = F.sum(
        F.greatest(proportion_diff(F.col("rows"), F.col("usual_rows")), F.lit(0))
    )
    categorical_drift = (
        joined.filter("feature != 'duration'")
        .groupBy("trip_date", "feature")
        .agg(total_variation.alias("distance"))
    )

    duration_grid = baseline_hist.unionByName(
        feed_hist.drop("trip_date").withColumn("rows", F.lit(0))
    ).filter(is_duration)
    duration_grid = duration_grid.groupBy("weekday", "seconds").agg(
        F.sum("rows").alias("rows")
    )
    cumulative_counts = lookup_join(
        _cumulative_duration_counts(joined.filter(is_duration), "trip_date", "up_to"),
        _cumulative_duration_counts(duration_grid, "weekday", "usual_up_to").drop(
            "rows"
        ),
        ["weekday", "seconds"],
    )
    cdf_diff_at = proportion_diff(F.col("up_to"), F.col("usual_up_to"))
    cdf_diff_before = proportion_diff(
        F.col("up_to") - F.col("rows"), F.col("usual_up_to") - F.col("usual_rows")
    )
    duration_drift = cumulative_counts.groupBy("trip_date", "feature").agg(
        F.max(F.greatest(cdf_diff_at, -cdf_diff_before))
    )

    drift = totals.join(
        categorical_drift.union(duration_drift), ["trip_date", "feature"], "left"
    )
    return drift.withColumn(
        "distance", F.when(F.col("baseline_rows") > 0, F.col("distance"))
    )
