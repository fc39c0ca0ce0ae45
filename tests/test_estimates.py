"""Approximate and open-ended queries against brute force, constructed cases and held-out data."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from railpunct.plans.estimates import (
    approx_delay_quantiles,
    forecast_rates,
    implied_denominator,
)
from railpunct.plans.quality import approx_distinct_profile
from railpunct.sources.feeds import FEEDS, feed_columns, read_feed


def test_distinct_estimates_within_five_percent(spark, odd):
    got = {(r.table_name, r.column_name): r.approx_distinct
           for r in approx_distinct_profile(spark, odd).collect()}
    for feed in FEEDS:
        df = read_feed(spark, odd, feed)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in feed_columns(df)]).first()
        for c in feed_columns(df):
            assert abs(got[(feed.table, c)] - exact[c]) <= math.ceil(0.05 * exact[c])


def test_implied_denominator_of_constructed_shares(spark):
    rows = [(100 / 3, 100 / 3, 100 / 3, 0.0, 0.0, 0.0),
            (25.0, 75.0, 0.0, 0.0, 0.0, 0.0),
            (12.5, 12.5, 25.0, 50.0, 0.0, 0.0),
            (100 / 7, 600 / 7, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, ", ".join(f"s{i} double" for i in range(6)))
    got = [r.d for r in df.select(implied_denominator(F.lit(20), [F.col(f"s{i}") for i in range(6)])
                                  .alias("d")).collect()]
    assert got == [3, 4, 8, 7]


def test_a_route_idle_for_years_still_gets_a_forecast(spark):
    facts = spark.createDataFrame([("National", "r", datetime.date(2015, 1, 1), 100, 25)],
                                  "service string, route_key string, month_start date, trains_ran long, trains_late_arrival long")
    assert forecast_rates(facts, datetime.date(2026, 9, 1)).first().forecast_rate == pytest.approx(0.75)


def test_implied_denominator_is_the_smallest_count_that_explains_all_shares(spark):
    thirds, sixth = 100 / 3, 100 / 6
    rows = [(50, 50.0, 50.0), (50, thirds, 2 * thirds), (50, thirds, sixth), (5, thirds, sixth), (50, None, 50.0),
            (0, 50.0, 50.0), (None, 50.0, 50.0), (50, -50.0, 150.0), (700, 100 / 499, 100 - 100 / 499)]
    df = spark.createDataFrame(rows, "planned int, a double, b double")
    got = [r.d for r in df.select(implied_denominator(F.col("planned"), [F.col("a"), F.col("b")]).alias("d")).collect()]
    assert got == [2, 3, 6, None, None, None, None, None, 499]
