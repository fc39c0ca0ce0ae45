"""Estimates over the star schema: delay quantiles, implied cause denominators, forecasts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.functions.parse import month_index, month_start, ratio
from railpunct.plans.staging import STAGED_CAUSE_COLUMNS
from railpunct.plans.star import StarInputs
from railpunct.sources.feeds import TGV_ROUTE, read_feed

# Sketch accuracy of the quantiles: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# A share stands for a whole number of trains when it misses one by less than this.
WHOLE_TRAINS_TOLERANCE = 1e-6

# Forecast weights halve every this many months of age.
FORECAST_HALF_LIFE_MONTHS = 3.0


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the all-train arrival delay.

    Quantile sketches merge partially before the shuffle, so a hot (year,
    service) group costs no more than a cold one.
    """
    staged = StarInputs(spark, root).staged
    values = staged.where(F.col("avg_delay_all_arrival").isNotNull())
    q = F.percentile_approx("avg_delay_all_arrival", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy(F.year("month_start").alias("year"), "service").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("year", "service", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def implied_denominator(planned: Column, shares: list[Column]) -> Column:
    """The smallest count, up to the planned trains, of which every share is a whole number of trains.

    Null where no count fits or a share is missing or negative.
    """
    def whole(n: Column) -> Column:
        trains = [share * n / 100 for share in shares]
        return reduce(and_, [(t >= 0) & (F.abs(t - F.round(t)) < WHOLE_TRAINS_TOLERANCE) for t in trains])

    counts = F.when(planned >= 1, F.sequence(F.lit(1).cast("long"), planned.cast("long")))
    return F.get(F.filter(counts, whole), F.lit(0))


def implied_cause_denominator(spark: SparkSession, root: str) -> DataFrame:
    """Per year and service, how often the shares' implied denominator equals late arrivals.

    The shares are percentages over an unpublished count of delayed trains.
    The smallest count of which all six shares are whole numbers of trains is
    the least that explains them. When it equals (or divides) the late arrivals, the shares are
    consistent with being computed over late arrivals.
    """
    staged = StarInputs(spark, root).staged
    with_shares = staged.where(
        F.col("cause_external_pct").isNotNull() & F.col("trains_late_arrival").isNotNull()
    ).select(
        F.year("month_start").alias("year"), "service", "trains_late_arrival",
        implied_denominator(F.col("trains_planned"), [F.col(c) for c in STAGED_CAUSE_COLUMNS]).alias("d"),
    )
    late, d = F.col("trains_late_arrival"), F.col("d")
    return with_shares.groupBy("year", "service").agg(
        F.count(F.lit(1)).alias("rows_with_shares"),
        F.count_if(d.isNotNull()).alias("rows_explained"),
        F.count_if(d == late).alias("rows_equal_late"),
        F.count_if(d.isNotNull() & (late > 0) & (F.pmod(late, F.greatest(d, F.lit(1))) == 0))
        .alias("rows_dividing_late"),
    ).withColumn("equal_rate", ratio("rows_equal_late", "rows_with_shares"))


def next_month_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's on-time rate per service and route from its history.

    The forecast is an exponentially weighted ratio of sums over the route's
    months before the forecast month, disrupted months left out: recent
    months weigh more, and months with more trains weigh more, as in every
    other rate of the model. It is one weighted aggregate, so it scales like
    any other group-by.
    """
    star = StarInputs(spark, root)
    facts = star.facts()
    disrupted = star.disrupted_months.select("month_start")
    calm = facts.join(disrupted, "month_start", "left_anti")
    # The latest staged month is the latest month of the feed: every key's
    # month survives in its latest version. One column scan finds it.
    feed = read_feed(spark, root, TGV_ROUTE)
    target = feed.select(F.add_months(F.max(month_start("date")), 1)).scalar()
    return forecast_rates(calm, target)


def forecast_rates(calm_facts: DataFrame, target_month) -> DataFrame:
    """Weighted on-time forecast for ``target_month`` per service and route."""
    age = month_index(F.lit(target_month)) - month_index("month_start")
    weight = F.pow(F.lit(0.5), age / F.lit(FORECAST_HALF_LIFE_MONTHS))
    usable = calm_facts.where(
        (age >= 1)
        & F.col("trains_ran").isNotNull() & F.col("trains_late_arrival").isNotNull()
    )
    return usable.groupBy("service", "route_key").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.max("month_start").alias("last_month"),
        F.sum(weight * F.col("trains_late_arrival")).alias("_late"),
        F.sum(weight * F.col("trains_ran")).alias("_ran"),
    ).select(
        "service", "route_key", F.lit(target_month).cast("date").alias("forecast_month"),
        (F.lit(1.0) - ratio("_late", "_ran")).alias("forecast_rate"), "months_used", "last_month",
    )
