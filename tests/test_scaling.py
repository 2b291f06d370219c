"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spokeline.analytics import queries as analytics
from spokeline.jobs import amendments, convert
from spokeline.operators import joins
from spokeline.operators import queries as operators
from spokeline.operators.days import distinct_days, is_in_days
from spokeline.operators.joins import (
    lookup_join,
    filter_by_keys,
    bloom_filter_condition,
)
from spokeline.operators.running import (
    with_range_buckets,
    with_running_aggregates,
    total,
)
from spokeline.operators.salting import salted_lookup_join
from spokeline.operators.sampling import stratified_sample
from spokeline.quality import queries as quality
from spokeline.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from spokeline.sources.keyed import KeyedTable
from spokeline.sources.warehouse import read_table, table_path
from tests.samples import day, make_df

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(F.hash("*")))
        .collect()
    )
    return max(size.rows for size in sizes) / sum(size.rows for size in sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 300_000, 1, 16).withColumn("key", key)


def test_daily_top_bikes_scans_three_columns_once_and_limits_before_shuffle(
    spark, configure, small_warehouse
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(operators.daily_top_bikes(spark, small_warehouse))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<duration:float,start_date:timestamp,bike_id:bigint>"
    ]
    assert re.search(r"PushedFilters: \[.*IsNotNull\(start_date\)", plan)
    assert "partial_sum" in plan and re.search("WindowGroupLimit .* Partial", plan)
    assert plan.count("Exchange") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_top_k,
        analytics.period_top_bikes,
        analytics.daily_top_by_entity,
        analytics.station_daily_top,
        analytics.daily_top_midnight_split,
        analytics.winner_leaderboard,
        analytics.route_stats,
        analytics.station_hourly_flow,
        analytics.bike_relocations,
        analytics.peak_concurrent_trips,
        analytics.bike_service_due,
        analytics.approx_duration_quantiles,
        quality.profile_trips,
    ],
)
def test_reports_scan_archive_once_and_stay_in_jvm(
    spark, configure, small_warehouse, query
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_final_plan(query(spark, small_warehouse))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Cartesian|Broadcast", plan)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (analytics.daily_entity_total, 1),
        (analytics.rolling_week_top, 1),
        (analytics.bike_utilisation, 1),
        (quality.csv_file_report, 1),
        (analytics.sample_trips, 2),
    ],
)
def test_reports_with_materialized_steps_avoid_extra_scans(
    spark, configure, small_warehouse, stored_plans, query, scans
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_final_plan(query(spark, small_warehouse))
    assert (
        len(re.findall(f"FileScan.*{small_warehouse}", "".join([plan, *stored_plans])))
        == scans
    )


def get_max_shuffle_rows(df):
    """Execute the DataFrame and return the number of rows written by its largest shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(child_index))

    df.collect()
    return max(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def test_stratified_sample_shuffle_size_stays_near_sample_size(spark, configure):
    configure(NO_BROADCAST_NO_AQE_CONF)
    df = materialize(spark.range(50_000).withColumn("day", F.col("id") % 3), "rows")
    assert get_max_shuffle_rows(stratified_sample(df, "day", 0.01, seed=0)) < 1500


def test_refresh_shuffles_only_affected_ledger_rows(spark, configure, folder):
    trips = spark.range(50_000).selectExpr(
        "string(id) AS id", "timestamp_seconds(id * 86.4) AS start_date"
    )
    trips.write.parquet(f"{folder}/archive")
    ledger = amendments.get_ledger_table(spark, f"{folder}/ledger")
    amendments.open_ledger(f"{folder}/archive", ledger)
    ledger.upsert(ledger.read().filter("id LIKE '%7'").withColumn("line_no", F.lit(1)))
    configure(NO_BROADCAST_NO_AQE_CONF)
    affected_days = amendments.find_affected_days(
        ledger, make_df(spark, "id string, trip_date date", [("5", day("2024-03-01"))])
    )
    assert get_max_shuffle_rows(affected_days) < 100 and affected_days.count() == 2
    single_day_df = amendments.read_trips_for_days(ledger, [0])
    assert get_max_shuffle_rows(single_day_df) < 1500 and single_day_df.count() == 1000


def test_filter_by_keys_splits_hot_key_and_is_exact_with_or_without_bloom_filter(
    spark, configure, lopsided, monkeypatch
):
    configure(NO_BROADCAST_CONF)
    keys = spark.range(0, 5000, 100).toDF("key")
    expected = lopsided.filter("key % 100 = 0").count()
    assert (
        expected
        <= lopsided.filter(bloom_filter_condition(keys, 50)).count()
        < 1.1 * expected
    )
    assert get_max_partition_fraction(filter_by_keys(lopsided, keys, 50)) < 0.3
    assert filter_by_keys(lopsided, keys, 50).count() == expected
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", 1)
    assert filter_by_keys(lopsided, keys, 50).count() == expected


def test_lookup_join_with_own_aggregate_splits_hot_key(configure, lopsided):
    configure(NO_BROADCAST_CONF)
    counts = lopsided.groupBy("key").count()
    assert get_max_partition_fraction(lopsided.join(counts, "key")) > 0.33
    assert get_max_partition_fraction(lookup_join(lopsided, counts, ["key"])) < 0.1


@pytest.mark.parametrize("counted", [False, True])
def test_salting_splits_hot_key_without_aqe(configure, lopsided, counted):
    configure(NO_BROADCAST_CONF | NO_BROADCAST_NO_AQE_CONF)
    counts = lopsided.groupBy("key").count()
    assert get_max_partition_fraction(lookup_join(lopsided, counts, ["key"])) > 0.33
    salted = salted_lookup_join(
        lopsided, counts, ["key"], ["id"], counts=counts if counted else None
    )
    assert get_max_partition_fraction(salted) < 0.05


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN id END AS key"
    df = spark.range(600).selectExpr("id DIV 2 AS id", key_expr)
    lookup_df = make_df(
        spark,
        "key int, value string",
        [(None, "none"), (1, "one"), (1, "again"), (6, "six"), (-1, "spare")],
    )
    salted = salted_lookup_join(df, lookup_df, ["key"], ["id"], how)
    unsalted = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_final_plan(salted)
    assert salted.dtypes == unsalted.dtypes and Counter(salted.collect()) == Counter(
        unsalted.collect()
    )


@pytest.mark.parametrize("counted", [False, True])
def test_salted_join_handles_empty_input(lopsided, counted):
    empty_df = lopsided.filter("id < 0")
    counts = empty_df.groupBy("key").count()
    assert salted_lookup_join(
        empty_df, counts, ["key"], ["id"], counts=counts if counted else None
    ).isEmpty()


def test_running_total_splits_hot_key(configure, lopsided):
    configure(NO_BROADCAST_CONF)
    running_totals = with_running_aggregates(
        lopsided,
        ["key"],
        ["id"],
        F.floor(F.col("id") / 3000),
        through={"sum": total("id")},
    )
    assert get_max_partition_fraction(running_totals) < 0.1


def test_range_buckets_split_hot_key_with_identical_timestamps(configure, lopsided):
    configure(NO_BROADCAST_CONF)
    bucketed = with_range_buckets(
        lopsided.withColumn("time", F.lit(0)), ["key"], ["time", "id"]
    )
    running_totals = with_running_aggregates(
        bucketed,
        ["key"],
        ["time", "id"],
        F.col("_range"),
        through={"seen": total(F.lit(1))},
    )
    assert get_max_partition_fraction(running_totals) < 0.1
    assert (
        running_totals.agg(F.max("seen")).first()[0]
        == lopsided.filter("key = 0").count()
    )


def test_date_filter_prunes_archive_partitions(spark, small_warehouse, folder):
    convert.partition_by_day(spark, table_path(small_warehouse, "trips"), folder)
    single_day_df = convert.read_by_day(spark, folder).filter(
        F.col("trip_date") == day("2024-03-01")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-03-01", get_final_plan(single_day_df)
    )


def test_affected_days_filter_is_pushed_to_every_keyed_table_scan(
    spark, configure, folder
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    schema = "day date, n bigint"
    table = KeyedTable(
        spark, folder, schema, ["day"], counters=["n"], partition_by="day"
    )
    table.overwrite(
        make_df(spark, schema, [(day("2024-03-01"), 1), (day("2024-03-02"), 1)])
    )
    updates = make_df(spark, schema, [(day("2024-03-02"), 1)])
    table.upsert(updates)
    scans = re.findall(
        "FileScan.*",
        get_final_plan(table.read(is_in_days("day", distinct_days(updates, "day")))),
    )
    assert scans and all(
        re.search(r"(Partition|Pushed)Filters: \[[^\]]*2024-03-02", scan)
        for scan in scans
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def write_scratch_table():
        return Path(
            urlsplit(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    unscoped_file = write_scratch_table()
    with scratch_scope(spark):
        outer_file = write_scratch_table()
        with scratch_scope(spark):
            inner_file = write_scratch_table()
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
