"""Tests for order-dependent per-key operators, compared with brute-force implementations."""

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from spokeline.functions.times import HOUR
from spokeline.operators.intervals import count_nearby, merge_spans
from spokeline.operators.quantiles import MEDIAN, exact_quantiles
from spokeline.operators.running import (
    max_aggregate,
    with_running_aggregates,
    smallest,
    total,
)
from spokeline.operators.versions import latest_per_key
from tests.samples import parse_utc, collect_multiset, make_df


def test_running_aggregates_carry_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), step, rng.choice([None, *range(-5, 6)]))
        for step in range(-40, 80)
    ]
    actual = with_running_aggregates(
        make_df(spark, "key string, step int, value int", rows),
        ["key"],
        ["step"],
        F.floor(F.col("step") / 3),
        through={"sum": total("value")},
        before={"peak": max_aggregate("value")},
        overall={"low": smallest("value")},
    )

    def get_values_before(key, end_step):
        return [
            value
            for row_key, step, value in rows
            if row_key == key and step < end_step and value is not None
        ]

    expected = [
        (
            key,
            step,
            value,
            (
                sum(get_values_before(key, step + 1))
                if get_values_before(key, step + 1)
                else None
            ),
            max(get_values_before(key, step), default=None),
            min(get_values_before(key, math.inf)),
        )
        for key, step, value in rows
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(2)
    sizes = (1, 2, 10, 30, 501)
    groups = {
        size: [rng.choice([-8, 0, 3, 3, rng.randrange(10**6) / 4]) for _ in range(size)]
        for size in sizes
    }
    df = make_df(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = exact_quantiles(df, ["key"], "value", median=MEDIAN, p90=Fraction(9, 10))
    expected = [
        (
            n,
            n,
            sum(values) / n,
            sorted(values)[-(-n // 2) - 1],
            sorted(values)[-(-9 * n // 10) - 1],
        )
        for n, values in groups.items()
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_merge_spans_max_gap_is_inclusive(spark):
    def make_span(start, end):
        return "bike", parse_utc(f"2024-06-01 {start}"), parse_utc(f"2024-06-01 {end}")

    intervals = [
        ("01:00", "06:00"),
        ("02:00", "02:10"),
        ("07:00", "07:00"),
        ("08:00:00.000001", "08:30"),
    ]
    spans = make_df(
        spark,
        "key string, first timestamp, last timestamp, n int",
        [(*make_span(*bounds), 1) for bounds in intervals],
    )
    merged = merge_spans(spans, "key", "first", "last", HOUR, ["n"])
    assert collect_multiset(merged) == collect_multiset(
        [(*make_span("01:00", "07:00"), 3), (*make_span("08:00:00.000001", "08:30"), 1)]
    )


def test_count_nearby_bounds_are_inclusive(spark):
    rng = random.Random(3)

    def make_events(count, keys):
        return [
            (rng.choice(keys), parse_utc("2024-06-01") + rng.randrange(40) * HOUR / 2)
            for _ in range(count)
        ]

    rows = make_events(60, "aaabc")
    events = make_events(50, "aaabd")
    actual = count_nearby(
        make_df(spark, "key string, time timestamp", rows),
        make_df(spark, "key string, instant timestamp", events).withColumn(
            "events", F.lit(1)
        ),
        "key",
        "time",
        before=2 * HOUR,
        after=HOUR,
    )
    expected = []
    for key, time in rows:
        nearby = [
            event_time
            for event_key, event_time in events
            if event_key == key and time - 2 * HOUR <= event_time <= time + HOUR
        ]
        expected.append((key, time, len(nearby), min(nearby, default=None)))
    assert collect_multiset(actual) == collect_multiset(expected)


def test_latest_per_key_preserves_nulls_in_latest_version(spark):
    versions = [(1, 1, "old", 1), (1, 2, None, 1), (1, None, "z", 5)]
    df = make_df(spark, "key int, version int, note string, n int", versions)
    assert collect_multiset(
        latest_per_key(df, ["key"], ["version"], ["n"])
    ) == collect_multiset([(1, 2, None, 7)])
