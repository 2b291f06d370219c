"""Tests for daily winner selection and the equivalence of its implementations."""

from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.operators import leaders
from tests.samples import parse_utc, collect_multiset, day, make_df

RIDE_SCHEMA = "start_date timestamp, bike_id bigint, duration float"


@pytest.fixture
def rides(spark):
    rows = [
        (parse_utc("2024-03-01 08:05"), 1, 60),
        (parse_utc("2024-03-01 23:59"), 1, 40),
        (parse_utc("2024-03-01 09:00"), 2, 100),
        (parse_utc("2024-03-01 09:00"), 3, 99),
        (parse_utc("2024-03-01 09:00"), 3, float("nan")),
        (parse_utc("2024-03-02 00:00"), 2, 10.75),
        (parse_utc("2024-03-02 07:00"), 1, 10.25),
        (parse_utc("2024-03-02 08:00"), 1, None),
        (parse_utc("2024-03-03 08:00"), 1, None),
        (None, 4, 500),
        (parse_utc("2024-03-04 08:00"), None, 7),
        (parse_utc("2024-03-05 08:00"), None, 3e9),
        (parse_utc("2024-03-05 08:00"), 9, 3e9),
    ]
    return make_df(spark, RIDE_SCHEMA, rows)


def test_daily_winners_keeps_ties_and_truncates_totals_after_ranking(rides):
    assert set(collect_multiset(leaders.daily_winners(rides))) == {
        (day("2024-03-01"), 1, 100),
        (day("2024-03-01"), 2, 100),
        (day("2024-03-02"), 2, 10),
        (day("2024-03-04"), None, 7),
        (day("2024-03-05"), None, 2**31 - 1),
        (day("2024-03-05"), 9, 2**31 - 1),
    }


def test_daily_sole_winners_breaks_ties_by_lowest_bike_id(rides):
    assert set(collect_multiset(leaders.daily_sole_winners(rides))) == {
        (day("2024-03-01"), 1, 100),
        (day("2024-03-02"), 2, 10),
        (day("2024-03-04"), None, 7),
        (day("2024-03-05"), 9, 3_000_000_000),
    }


def test_daily_top_accepts_custom_column_names(spark):
    tied_rows = [(day("2024-01-01"), shop, 5) for shop in (None, "b", "a")]
    sales = make_df(spark, "sold date, shop string, cents int", tied_rows)
    top_shops = leaders.daily_top(sales, time="sold", entity="shop", measure="cents")
    assert {(row.shop, row.single) for row in top_shops.collect()} == {
        ("a", True),
        ("b", False),
        (None, False),
    }


_RIDES_STRATEGY = st.lists(
    st.tuples(
        st.none()
        | st.integers(-30, 30).map(
            lambda hours: parse_utc("1970-01-01") + timedelta(hours=hours)
        ),
        st.none() | st.integers(1, 3),
        st.sampled_from([None, -1.0, 0.5, 1.0, 2.0, 3e9, float("nan"), float("-inf")]),
    ),
    max_size=25,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=_RIDES_STRATEGY)
def test_rank_join_and_sql_implementations_match_brute_force(spark, rows):
    totals = defaultdict(lambda: defaultdict(float))
    for start, bike, duration in rows:
        if start and duration is not None and abs(duration) < float("inf"):
            totals[start.date()][bike] += duration
    expected = [
        (date, bike, min(int(total), 2**31 - 1))
        for date, bike_totals in totals.items()
        for bike, total in bike_totals.items()
        if total == max(bike_totals.values())
    ]

    trips = make_df(spark, RIDE_SCHEMA, rows).repartition(3)
    trips.createOrReplaceTempView("sampled_rides")
    daily_totals = leaders.daily_ride_totals(trips)
    joined = leaders.as_winners(
        leaders.join_to_group_max(daily_totals, leaders.daily_max_total(daily_totals))
    )
    for actual in (
        leaders.daily_winners(trips),
        joined,
        leaders.daily_winners_by_sql(spark, "sampled_rides"),
    ):
        assert collect_multiset(actual) == collect_multiset(expected)
