"""Top-N ranking of entities by total, per day or any other group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from spokeline.functions import ColumnOrName
from spokeline.functions.numbers import is_finite, truncate_to_int
from spokeline.functions.times import utc_day

DAILY_WINNERS_STATEMENT = """
    WITH totals AS (
        SELECT date_from_unix_date(CAST(floor(unix_seconds(start_date) / 86400) AS INT)) AS max_date,
               bike_id,
               sum(duration) AS total
        FROM IDENTIFIER(:trips)
        WHERE start_date IS NOT NULL AND abs(duration) < double('inf')
        GROUP BY max_date, bike_id
    ),
    placed AS (
        SELECT *, rank() OVER (PARTITION BY max_date ORDER BY total DESC) AS place FROM totals
    )
    SELECT max_date, bike_id, CAST(least(greatest(total, -2147483648), 2147483647) AS INT) AS max_duration
    FROM placed
    WHERE place = 1
"""


def calendar_day(events: DataFrame, time: str) -> Column:
    """Return the date of a time column: in UTC for timestamps, as stored for dates and timezone-naive timestamps."""
    return (
        utc_day(time)
        if isinstance(events.schema[time].dataType, TimestampType)
        else F.col(time).cast("date")
    )


def daily_totals(
    events: DataFrame, time: str, entity: str, measure: ColumnOrName
) -> DataFrame:
    """Sum `measure` per day and entity, returning (day, entity, total).

    Events with a null time or without a finite measure are skipped. Null entities form their own group.
    """
    return (
        events.filter(F.col(time).isNotNull() & is_finite(measure))
        .groupBy(calendar_day(events, time).alias("day"), entity)
        .agg(F.sum(measure).alias("total"))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Return the rows ranked in each group's top `n`, with the rank as `place`. Ties share a rank and leave gaps.

    Spark turns the rank filter into a window group limit that each task applies before the shuffle, so even
    for a very large group only each task's top rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Return the highest-scoring rows in each group, keeping ties."""
    return top_n_per_group(df, group_cols, score_col, 1).drop("place")


def top_one_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break_col: str
) -> DataFrame:
    """Return the single highest-scoring row per group, breaking ties by ascending `tie_break_col`, nulls last."""
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(score_col), F.asc_nulls_last(tie_break_col)
    )
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def daily_max_total(totals: DataFrame) -> DataFrame:
    """Return each day's maximum from `daily_totals` as (day, total)."""
    return totals.groupBy("day").agg(F.max("total").alias("total"))


def join_to_group_max(totals: DataFrame, maxima: DataFrame) -> DataFrame:
    """Return the rows of `daily_totals` whose total equals the given maximum for their day.

    Use this when the maxima are already computed; `top_rows_per_group` finds the same rows in one pass.
    """
    return totals.join(maxima, ["day", "total"]).select(*totals.columns)


def daily_top(
    events: DataFrame, time: str, entity: str, measure: ColumnOrName
) -> DataFrame:
    """Return each day's top entities as (day, entity, total, single), keeping ties.

    `single` flags one row per day for callers that need exactly one: the smallest entity, nulls last.
    """
    top_rows = top_rows_per_group(
        daily_totals(events, time, entity, measure), ["day"], "total"
    )
    tie_break_window = Window.partitionBy("day").orderBy(F.asc_nulls_last(entity))
    return top_rows.withColumn("single", F.row_number().over(tie_break_window) == 1)


def as_winners(top_rows: DataFrame, total_type: str = "int") -> DataFrame:
    """Convert top (day, bike_id, total) rows to winner records. Totals are only truncated here, after ranking."""
    total = truncate_to_int("total", total_type)
    return top_rows.select(
        F.col("day").alias("max_date"), "bike_id", total.alias("max_duration")
    )


def daily_ride_totals(trips: DataFrame) -> DataFrame:
    """Sum the seconds ridden as (day, bike_id, total). Each trip is attributed entirely to its UTC start date."""
    return daily_totals(trips, "start_date", "bike_id", "duration")


def daily_winners(trips: DataFrame) -> DataFrame:
    """Return each day's most ridden bikes as (max_date, bike_id, max_duration), keeping ties."""
    return as_winners(top_rows_per_group(daily_ride_totals(trips), ["day"], "total"))


def daily_sole_winners(trips: DataFrame) -> DataFrame:
    """Return the single most ridden bike per day, breaking ties by smallest id. The total is a bigint."""
    return as_winners(
        top_one_per_group(daily_ride_totals(trips), ["day"], "total", "bike_id"),
        "bigint",
    )


def daily_winners_by_sql(spark: SparkSession, relation: str) -> DataFrame:
    """Run the SQL equivalent of `daily_winners` on a table or view of trips."""
    return spark.sql(DAILY_WINNERS_STATEMENT, args={"trips": relation})
