"""Punctuality metrics on the star schema.

Rates are ratios of sums, never means of rates: (late, ran) = (1, 10) and
(50, 100) give 1 - 51/110. Sums skip nulls, and a ratio is null when its
denominator sum is 0 or null. Service is part of every grouping, since one
route can be reported under both services and the two must never be added.

Every metric aggregates fact rows first (partial aggregation runs before the
shuffle, so a hot station or month costs one partial row per task), and
windows only ever run over those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.functions.parse import month_index, on_time_rate, ratio
from railpunct.plans.star import StarInputs, season, star_sql
from railpunct.sources.feeds import TGV_NATIONAL, read_feed

NATIONAL = "National"

# Month whose National planned trains are the reference level for disruption.
DISRUPTION_BASELINE_MONTH = "2020-02-01"
# A month is disrupted when its planned trains fall below this share of the baseline.
DISRUPTION_RATIO = 0.75

_CALLS = ("arrival_late", "arrival_ran", "departure_late", "departure_ran")


def _late_ran_sums() -> list[Column]:
    return [
        F.sum("trains_ran").alias("trains_ran"),
        F.sum("trains_late_arrival").alias("trains_late_arrival"),
    ]


def _rate() -> Column:
    return on_time_rate("trains_late_arrival", "trains_ran").alias("punctuality_rate")


def on_time_by(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Late and ran sums and the on-time rate per group of fact rows."""
    return facts.groupBy(*keys).agg(*_late_ran_sums()).withColumn(
        "punctuality_rate", on_time_rate("trains_late_arrival", "trains_ran")
    )


def monthly_rates(facts: DataFrame) -> DataFrame:
    """On-time rate per month and service."""
    return on_time_by(facts, "month_start", "service").select(
        "month_start", "service", "trains_ran", "trains_late_arrival", "punctuality_rate"
    )


def punctuality_by_month_service(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per month and service."""
    return monthly_rates(StarInputs(spark, root).facts())


def punctuality_by_route(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate of each route over its whole history."""
    facts = StarInputs(spark, root).facts()
    return (
        facts.groupBy("route_key", "service", "origin_station", "destination_station")
        .agg(F.count(F.lit(1)).alias("fact_rows"), *_late_ran_sums())
        .select("route_key", "service", "origin_station", "destination_station", "fact_rows",
                "trains_ran", "trains_late_arrival", _rate())
    )


def _weighted(minutes: str, trains: str) -> Column:
    """Σ minutes / Σ trains, counting trains only where the minutes are known."""
    return ratio(F.sum(minutes), F.sum(F.when(F.col(minutes).isNotNull(), F.col(trains))))


def weighted_delay_averages(spark: SparkSession, root: str) -> DataFrame:
    """Average delays and journey time per month and service, weighted by trains."""
    facts = StarInputs(spark, root).facts()
    return facts.groupBy("month_start", "service").agg(
        _weighted("delay_minutes_all_arrival", "trains_ran").alias("avg_delay_all_arrival"),
        _weighted("delay_minutes_late_arrival", "trains_late_arrival")
        .alias("avg_delay_late_arrival"),
        _weighted("journey_minutes", "trains_ran").alias("avg_journey_minutes"),
    )


def cause_mix(spark: SparkSession, root: str) -> DataFrame:
    """Delay-cause mix per year and service, each row's shares weighted by its late arrivals."""
    causes = StarInputs(spark, root).cause_facts()
    sums = causes.groupBy("year", "service", "cause_key").agg(
        F.sum("est_late_trains").alias("est_late_trains")
    )
    total = F.sum("est_late_trains").over(Window.partitionBy("year", "service"))
    return sums.select(
        F.col("year").cast("int").alias("year"), "service", "cause_key", "est_late_trains",
        ratio(F.col("est_late_trains"), total).alias("cause_share"),
    )


def route_pair_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per undirected station pair within one service, both directions together."""
    facts = StarInputs(spark, root).facts()
    o, d = F.col("origin_station"), F.col("destination_station")
    pair = F.concat(F.least(o, d), F.lit(" ↔ "), F.greatest(o, d))
    return (
        facts.groupBy("service", pair.alias("route_pair"))
        .agg(F.count_distinct("route_key").alias("routes"), *_late_ran_sums())
        .select("service", "route_pair", "routes", "trains_ran", "trains_late_arrival", _rate())
    )


def _national_monthly(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("service") == NATIONAL).groupBy("month_start").agg(
        F.sum("trains_planned").alias("planned"), *_late_ran_sums()
    )


def disrupted_months_detect(spark: SparkSession, root: str) -> DataFrame:
    """Months whose planned National trains fell below 75% of the February 2020 level."""
    monthly = _national_monthly(StarInputs(spark, root).facts())
    baseline = (
        monthly.where(F.col("month_start") == F.lit(DISRUPTION_BASELINE_MONTH).cast("date"))
        .select("planned")
        .scalar()
    )
    return monthly.where(F.col("planned") < F.lit(DISRUPTION_RATIO) * baseline).select(
        "month_start", "planned", ratio(F.col("planned"), baseline).alias("ratio")
    )


def monthly_trend_disruption(spark: SparkSession, root: str) -> DataFrame:
    """Monthly National on-time trend over the whole calendar, disrupted months marked."""
    star = StarInputs(spark, root)
    monthly = _national_monthly(star.facts()).drop("planned")
    rate = on_time_rate("trains_late_arrival", "trains_ran")
    return star.dim_date().join(monthly, "month_start", "left").select(
        "month_start", "is_disrupted", "disruption", "trains_ran", "trains_late_arrival",
        rate.alias("punctuality_rate"),
        F.when(F.col("is_disrupted") == 0, rate).alias("rate_excluding_disrupted"),
    )


def official_national_rates(tgv_national: DataFrame) -> DataFrame:
    """The official monthly composite indicator, latest version per month, as a percentage."""
    from railpunct.functions.parse import as_double, month_start
    from railpunct.operators.versions import latest_versions

    latest = latest_versions(tgv_national, TGV_NATIONAL.key)
    return latest.select(
        month_start("date").alias("month_start"),
        as_double("regularite_composite").alias("official_pct"),
    )


def official_rate_gap(spark: SparkSession, root: str) -> DataFrame:
    """Computed National on-time rate against the official composite indicator."""
    monthly = monthly_rates(StarInputs(spark, root).facts()).where(F.col("service") == NATIONAL)
    official = official_national_rates(read_feed(spark, root, TGV_NATIONAL))
    computed = monthly.select("month_start",
                              (F.col("punctuality_rate") * 100.0).alias("computed_pct"))
    return computed.join(official, "month_start", "inner").select(
        "month_start", "computed_pct", "official_pct",
        (F.col("computed_pct") - F.col("official_pct")).alias("gap"),
    )


def hub_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate of routes touching a Paris hub against all others, per year and service."""
    facts = StarInputs(spark, root).facts()
    return on_time_by(facts, "year", "service", "touches_paris").select(
        F.col("year").cast("int").alias("year"), "service", "touches_paris", "trains_ran",
        "trains_late_arrival", "punctuality_rate",
    )


def country_pair_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per origin country, destination country and service."""
    facts = StarInputs(spark, root).facts_with_countries()
    return (
        facts.groupBy("origin_country", "destination_country", "service")
        .agg(F.count_distinct("route_key").alias("routes"), *_late_ran_sums())
        .select("origin_country", "destination_country", "service", "routes", "trains_ran",
                "trains_late_arrival", _rate())
    )


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time rate against the same month a year earlier, per service."""
    monthly = monthly_rates(StarInputs(spark, root).facts()).withColumn(
        "_m", month_index("month_start")
    )
    # The monthly table has one row per month and service: a few thousand rows at most.
    year_ago = Window.partitionBy("service").orderBy("_m").rangeBetween(-12, -12)
    prior = F.max("punctuality_rate").over(year_ago)
    return monthly.select(
        "month_start", "service", "punctuality_rate", prior.alias("prior_rate"),
        (F.col("punctuality_rate") - prior).alias("rate_change"),
    )


def rolling_12m_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month rolling on-time rate per service, as a ratio of rolling sums."""
    monthly = monthly_rates(StarInputs(spark, root).facts()).withColumn(
        "_m", month_index("month_start")
    )
    last_12 = Window.partitionBy("service").orderBy("_m").rangeBetween(-11, 0)
    ran = F.sum("trains_ran").over(last_12)
    late = F.sum("trains_late_arrival").over(last_12)
    return monthly.select(
        "month_start", "service", F.count(F.lit(1)).over(last_12).cast("int").alias(
            "months_present"),
        ran.alias("trains_ran"), late.alias("trains_late_arrival"),
        on_time_rate(late, ran).alias("punctuality_rate"),
    )


def monthly_route_rank(spark: SparkSession, root: str) -> DataFrame:
    """Routes ranked by on-time rate within each month and service (ties share a rank)."""
    facts = StarInputs(spark, root).facts()
    rates = on_time_by(facts, "month_start", "service", "route_key").where(
        F.col("punctuality_rate").isNotNull()
    )
    order = Window.partitionBy("month_start", "service").orderBy(F.col("punctuality_rate").desc())
    return rates.select(
        "month_start", "service", "route_key", "punctuality_rate",
        F.rank().over(order).alias("rank_in_month"),
    )


def worst_routes_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten least punctual routes per year and service; ties at tenth place all kept."""
    star = StarInputs(spark, root)
    facts = star.facts()
    o, d = F.col("origin_station"), F.col("destination_station")
    rates = on_time_by(
        facts, "year", "service", "route_key", F.concat(o, F.lit(" → "), d).alias("route_label")
    ).where(F.col("punctuality_rate").isNotNull())
    order = Window.partitionBy("year", "service").orderBy(F.col("punctuality_rate"))
    # A rank filter lets the optimizer keep only the ten lowest per group in each task.
    return (
        rates.withColumn("worst_rank", F.rank().over(order))
        .where(F.col("worst_rank") <= 10)
        .select(F.col("year").cast("int").alias("year"), "service", "route_key", "route_label",
                "trains_ran", "trains_late_arrival", "punctuality_rate", "worst_rank")
    )


def delay_severity_mix(spark: SparkSession, root: str) -> DataFrame:
    """Shares of late trains over 15, 30 and 60 minutes, per year and service."""
    facts = StarInputs(spark, root).facts()
    complete = facts.where(
        F.col("trains_late_arrival").isNotNull() & F.col("trains_late_15").isNotNull()
        & F.col("trains_late_30").isNotNull() & F.col("trains_late_60").isNotNull()
    )
    sums = complete.groupBy("year", "service").agg(
        F.sum("trains_late_arrival").alias("late"),
        F.sum("trains_late_15").alias("late_15"),
        F.sum("trains_late_30").alias("late_30"),
        F.sum("trains_late_60").alias("late_60"),
    )
    return sums.select(
        F.col("year").cast("int").alias("year"), "service", "late", "late_15", "late_30",
        "late_60",
        ratio("late_15", "late").alias("share_15"),
        ratio("late_30", "late").alias("share_30"),
        ratio("late_60", "late").alias("share_60"),
    )


def cancellation_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of planned trains cancelled, per month and service."""
    facts = StarInputs(spark, root).facts()
    known = facts.where(F.col("trains_planned").isNotNull() & F.col("trains_cancelled").isNotNull())
    return known.groupBy("month_start", "service").agg(
        F.sum("trains_planned").alias("planned"), F.sum("trains_cancelled").alias("cancelled")
    ).withColumn("cancellation_rate", ratio("cancelled", "planned"))


def punctuality_rollup(spark: SparkSession, root: str) -> DataFrame:
    """On-time totals at (service, year, origin country), (service, year) and (service)."""
    facts = StarInputs(spark, root).facts_with_countries()
    rolled = facts.rollup("service", "year", "origin_country").agg(
        F.grouping_id().alias("_gid"), *_late_ran_sums()
    )
    # grouping_id bits: service 4, year 2, origin_country 1; 7 is the grand total.
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).otherwise(1)
    return rolled.where(F.col("_gid") != 7).select(
        "service", F.col("year").cast("int").alias("year"), "origin_country",
        level.alias("level"), "trains_ran", "trains_late_arrival", _rate(),
    )


def cause_pivot_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated late trains per cause as columns, one row per year and service."""
    star = StarInputs(spark, root)
    keys = [
        r.cause_key
        for r in star.delay_causes
        .select("cause_key", "sort_order").orderBy("sort_order", "cause_key").collect()
    ]
    return (
        star.cause_facts()
        .groupBy(F.col("year").cast("int").alias("year"), "service")
        .pivot("cause_key", keys)
        .agg(F.sum("est_late_trains"))
    )


def seasonal_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """On-time rate per season and service, disrupted months left out."""
    star = StarInputs(spark, root)
    disrupted = star.disrupted_months.select("month_start")
    calm = star.facts().join(disrupted, "month_start", "left_anti")
    return (
        calm.groupBy(season(F.month("month_start")).alias("season"), "service")
        .agg(F.count_distinct("month_start").alias("months"), *_late_ran_sums())
        .select("season", "service", "months", "trains_ran", "trains_late_arrival", _rate())
    )


def arrival_delay_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Average arrival delay at each destination station per year and service, weighted by trains.

    Σ delay minutes over Σ trains, counting trains only on rows whose minutes
    are known, for all trains and for late trains. Partial aggregation
    absorbs hub stations that end many routes.
    """
    facts = StarInputs(spark, root).facts()
    return facts.groupBy(F.col("destination_station").alias("station"),
                         F.col("year").cast("int").alias("year"), "service").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        _weighted("delay_minutes_all_arrival", "trains_ran").alias("avg_delay_all_arrival"),
        _weighted("delay_minutes_late_arrival", "trains_late_arrival")
        .alias("avg_delay_late_arrival"),
    )


def delay_knock_on(facts: DataFrame) -> DataFrame:
    """How late arrivals and late departures go together per service and station, month by month.

    A month counts if trains with known delays both arrived and departed in it.
    Returns the number of such months, both rates as ratios of sums over them,
    and Pearson's correlation of the monthly rates: null with a single month or
    if one of the rates never changes.
    """
    def calls(station: str, here: str, there: str, late: str) -> Column:
        """The late and running trains of a fact row at one of its ends."""
        known = F.col(late).isNotNull() & F.col("trains_ran").isNotNull()
        counts = {f"{here}_late": F.when(known, F.col(late)), f"{here}_ran": F.when(known, F.col("trains_ran"))}
        none = {f"{there}_{c}": F.lit(None).cast("int") for c in ("late", "ran")}
        columns = {**counts, **none}
        return F.struct(F.col(station).alias("station"), *[columns[c].alias(c) for c in _CALLS])

    ends = F.array(calls("destination_station", "arrival", "departure", "trains_late_arrival"),
                   calls("origin_station", "departure", "arrival", "trains_late_departure"))
    months = facts.select("service", "month_start", F.inline(ends)).groupBy("service", "station", "month_start").agg(
        *[F.sum(c).alias(c) for c in _CALLS]).where("arrival_ran > 0 and departure_ran > 0")
    arrival, departure = ratio("arrival_late", "arrival_ran"), ratio("departure_late", "departure_ran")
    varies = (F.min(arrival) < F.max(arrival)) & (F.min(departure) < F.max(departure))
    return months.groupBy("service", "station").agg(
        F.count("*").alias("months"),
        ratio(F.sum("arrival_late"), F.sum("arrival_ran")).alias("arrival_late_rate"),
        ratio(F.sum("departure_late"), F.sum("departure_ran")).alias("departure_late_rate"),
        F.when(varies, ratio(F.covar_pop(arrival, departure), F.stddev_pop(arrival) * F.stddev_pop(departure))).alias("correlation"),
    )


def station_delay_knock_on(spark: SparkSession, root: str) -> DataFrame:
    """Stations where late arrivals go with late departures in the same month."""
    return delay_knock_on(StarInputs(spark, root).facts())


def station_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Planned trains departing from and arriving at each station, per year and service."""
    facts = StarInputs(spark, root).facts()
    ends = facts.select(
        "year", "service", "trains_planned",
        F.explode(F.array(
            F.struct(F.col("origin_station").alias("station"), F.lit(True).alias("dep")),
            F.struct(F.col("destination_station").alias("station"), F.lit(False).alias("dep")),
        )).alias("end"),
    )
    return ends.groupBy(F.col("end.station").alias("station"), "year", "service").agg(
        F.coalesce(F.sum(F.when(F.col("end.dep"), F.col("trains_planned"))), F.lit(0))
        .alias("planned_departing"),
        F.coalesce(F.sum(F.when(~F.col("end.dep"), F.col("trains_planned"))), F.lit(0))
        .alias("planned_arriving"),
    ).select("station", F.col("year").cast("int").alias("year"), "service",
             F.col("planned_departing").cast("long").alias("planned_departing"),
             F.col("planned_arriving").cast("long").alias("planned_arriving"))


# DuckDB references of the metrics over the star schema's common table expressions.
_RATE_SQL = "1 - CAST(sum(trains_late_arrival) AS DOUBLE) / nullif(sum(trains_ran), 0)"
_SUMS_SQL = ("sum(trains_ran)::BIGINT AS trains_ran, "
             "sum(trains_late_arrival)::BIGINT AS trains_late_arrival")

PUNCTUALITY_BY_MONTH_SERVICE_SQL = star_sql(f"""
SELECT month_start, service, {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
FROM facts GROUP BY month_start, service""")

PUNCTUALITY_BY_ROUTE_SQL = star_sql(f"""
SELECT route_key, service, origin_station, destination_station, count(*) AS fact_rows,
       {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
FROM facts GROUP BY route_key, service, origin_station, destination_station""")

WEIGHTED_DELAY_AVERAGES_SQL = star_sql("""
SELECT month_start, service,
  sum(delay_minutes_all_arrival) / nullif(sum(CASE WHEN delay_minutes_all_arrival IS NOT NULL
      THEN trains_ran END), 0) AS avg_delay_all_arrival,
  sum(delay_minutes_late_arrival) / nullif(sum(CASE WHEN delay_minutes_late_arrival IS NOT NULL
      THEN trains_late_arrival END), 0) AS avg_delay_late_arrival,
  sum(journey_minutes) / nullif(sum(CASE WHEN journey_minutes IS NOT NULL
      THEN trains_ran END), 0) AS avg_journey_minutes
FROM facts GROUP BY month_start, service""")

CAUSE_MIX_SQL = star_sql("""
SELECT year, service, cause_key, est_late_trains,
       est_late_trains / nullif(sum(est_late_trains) OVER (PARTITION BY year, service), 0)
         AS cause_share
FROM (SELECT year, service, cause_key, sum(est_late_trains) AS est_late_trains
      FROM cause_facts GROUP BY year, service, cause_key)""")

ROUTE_PAIR_PUNCTUALITY_SQL = star_sql(f"""
SELECT service, route_pair, count(DISTINCT route_key) AS routes, {_SUMS_SQL},
       {_RATE_SQL} AS punctuality_rate
FROM facts f JOIN (SELECT route_key, route_pair FROM dim_route) USING (route_key)
GROUP BY service, route_pair""")

DISRUPTED_MONTHS_DETECT_SQL = star_sql(f"""
, monthly AS (SELECT month_start, sum(trains_planned)::BIGINT AS planned
              FROM facts WHERE service = 'National' GROUP BY month_start)
SELECT month_start, planned,
       planned / (SELECT planned FROM monthly
                  WHERE month_start = DATE '{DISRUPTION_BASELINE_MONTH}') AS ratio
FROM monthly
WHERE planned < {DISRUPTION_RATIO} * (SELECT planned FROM monthly
                                     WHERE month_start = DATE '{DISRUPTION_BASELINE_MONTH}')""")

MONTHLY_TREND_DISRUPTION_SQL = star_sql(f"""
SELECT d.month_start, d.is_disrupted, d.disruption, m.trains_ran, m.trains_late_arrival,
       m.rate AS punctuality_rate,
       CASE WHEN d.is_disrupted = 0 THEN m.rate END AS rate_excluding_disrupted
FROM dim_date d LEFT JOIN (
  SELECT month_start, {_SUMS_SQL}, {_RATE_SQL} AS rate
  FROM facts WHERE service = 'National' GROUP BY month_start) m
ON d.month_start = m.month_start""")

HUB_PUNCTUALITY_SQL = star_sql(f"""
SELECT year, service, touches_paris, {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
FROM facts GROUP BY year, service, touches_paris""")

COUNTRY_PAIR_PUNCTUALITY_SQL = star_sql(f"""
SELECT origin_country, destination_country, service, count(DISTINCT route_key) AS routes,
       {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
FROM facts GROUP BY origin_country, destination_country, service""")

_MONTHLY_CTE_SQL = f"""monthly AS (
  SELECT month_start, service, {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
  FROM facts GROUP BY month_start, service)"""

YEAR_OVER_YEAR_CHANGE_SQL = star_sql(f""", {_MONTHLY_CTE_SQL}
SELECT m.month_start, m.service, m.punctuality_rate, p.punctuality_rate AS prior_rate,
       m.punctuality_rate - p.punctuality_rate AS rate_change
FROM monthly m LEFT JOIN monthly p
  ON p.service = m.service AND p.month_start = m.month_start - INTERVAL 12 MONTH""")

ROLLING_12M_PUNCTUALITY_SQL = star_sql(f""", {_MONTHLY_CTE_SQL}
SELECT m.month_start, m.service, count(*)::INT AS months_present,
       sum(w.trains_ran)::BIGINT AS trains_ran,
       sum(w.trains_late_arrival)::BIGINT AS trains_late_arrival,
       1 - CAST(sum(w.trains_late_arrival) AS DOUBLE) / nullif(sum(w.trains_ran), 0)
         AS punctuality_rate
FROM monthly m JOIN monthly w
  ON w.service = m.service AND w.month_start <= m.month_start
 AND w.month_start > m.month_start - INTERVAL 12 MONTH
GROUP BY m.month_start, m.service""")

MONTHLY_ROUTE_RANK_SQL = star_sql(f"""
SELECT month_start, service, route_key, punctuality_rate,
       rank() OVER (PARTITION BY month_start, service ORDER BY punctuality_rate DESC)::INT
         AS rank_in_month
FROM (SELECT month_start, service, route_key, {_RATE_SQL} AS punctuality_rate
      FROM facts GROUP BY month_start, service, route_key)
WHERE punctuality_rate IS NOT NULL""")

WORST_ROUTES_PER_YEAR_SQL = star_sql(f"""
SELECT * FROM (
  SELECT year, service, route_key, route_label, trains_ran, trains_late_arrival,
         punctuality_rate,
         rank() OVER (PARTITION BY year, service ORDER BY punctuality_rate)::INT AS worst_rank
  FROM (SELECT year, service, route_key, route_label, {_SUMS_SQL},
               {_RATE_SQL} AS punctuality_rate
        FROM facts GROUP BY year, service, route_key, route_label)
  WHERE punctuality_rate IS NOT NULL)
WHERE worst_rank <= 10""")

DELAY_SEVERITY_MIX_SQL = star_sql("""
SELECT year, service, late, late_15, late_30, late_60,
       late_15 / nullif(late, 0)::DOUBLE AS share_15, late_30 / nullif(late, 0)::DOUBLE AS share_30,
       late_60 / nullif(late, 0)::DOUBLE AS share_60
FROM (SELECT year, service, sum(trains_late_arrival)::BIGINT AS late,
             sum(trains_late_15)::BIGINT AS late_15, sum(trains_late_30)::BIGINT AS late_30,
             sum(trains_late_60)::BIGINT AS late_60
      FROM facts WHERE trains_late_arrival IS NOT NULL AND trains_late_15 IS NOT NULL
        AND trains_late_30 IS NOT NULL AND trains_late_60 IS NOT NULL
      GROUP BY year, service)""")

CANCELLATION_RATE_BY_MONTH_SQL = star_sql("""
SELECT month_start, service, planned, cancelled,
       cancelled / nullif(planned, 0)::DOUBLE AS cancellation_rate
FROM (SELECT month_start, service, sum(trains_planned)::BIGINT AS planned,
             sum(trains_cancelled)::BIGINT AS cancelled
      FROM facts WHERE trains_planned IS NOT NULL AND trains_cancelled IS NOT NULL
      GROUP BY month_start, service)""")

PUNCTUALITY_ROLLUP_SQL = star_sql(f"""
SELECT service, year, origin_country, 3 AS level, {_SUMS_SQL}, {_RATE_SQL} AS punctuality_rate
FROM facts GROUP BY service, year, origin_country
UNION ALL
SELECT service, year, NULL, 2, {_SUMS_SQL}, {_RATE_SQL} FROM facts GROUP BY service, year
UNION ALL
SELECT service, NULL, NULL, 1, {_SUMS_SQL}, {_RATE_SQL} FROM facts GROUP BY service""")

CAUSE_PIVOT_BY_YEAR_SQL = star_sql("""
SELECT year, service,
  sum(CASE WHEN cause_key = 'external' THEN est_late_trains END) AS external,
  sum(CASE WHEN cause_key = 'infrastructure' THEN est_late_trains END) AS infrastructure,
  sum(CASE WHEN cause_key = 'traffic_management' THEN est_late_trains END) AS traffic_management,
  sum(CASE WHEN cause_key = 'rolling_stock' THEN est_late_trains END) AS rolling_stock,
  sum(CASE WHEN cause_key = 'station_management' THEN est_late_trains END) AS station_management,
  sum(CASE WHEN cause_key = 'passenger_handling' THEN est_late_trains END) AS passenger_handling
FROM cause_facts GROUP BY year, service""")

SEASONAL_PUNCTUALITY_SQL = star_sql(f"""
SELECT d.season, f.service, count(DISTINCT f.month_start) AS months,
       sum(f.trains_ran)::BIGINT AS trains_ran,
       sum(f.trains_late_arrival)::BIGINT AS trains_late_arrival,
       1 - CAST(sum(f.trains_late_arrival) AS DOUBLE) / nullif(sum(f.trains_ran), 0)
         AS punctuality_rate
FROM facts f JOIN dim_date d ON d.month_start = f.month_start
WHERE d.is_disrupted = 0
GROUP BY d.season, f.service""")

ARRIVAL_DELAY_BY_STATION_SQL = star_sql("""
SELECT destination_station AS station, year, service, count(*) AS fact_rows,
  sum(delay_minutes_all_arrival) / nullif(sum(CASE WHEN delay_minutes_all_arrival IS NOT NULL
      THEN trains_ran END), 0) AS avg_delay_all_arrival,
  sum(delay_minutes_late_arrival) / nullif(sum(CASE WHEN delay_minutes_late_arrival IS NOT NULL
      THEN trains_late_arrival END), 0) AS avg_delay_late_arrival
FROM facts GROUP BY destination_station, year, service""")

STATION_TRAFFIC_SQL = star_sql("""
SELECT station, year, service,
       coalesce(sum(CASE WHEN dep THEN trains_planned END), 0)::BIGINT AS planned_departing,
       coalesce(sum(CASE WHEN NOT dep THEN trains_planned END), 0)::BIGINT AS planned_arriving
FROM (SELECT origin_station AS station, year, service, trains_planned, true AS dep FROM facts
      UNION ALL
      SELECT destination_station, year, service, trains_planned, false FROM facts)
GROUP BY station, year, service""")



def _official_rate_gap_sql() -> str:
    from railpunct.functions.parse import sql_double
    from railpunct.operators.versions import latest_versions_sql

    latest = latest_versions_sql(TGV_NATIONAL.table, TGV_NATIONAL.columns, TGV_NATIONAL.key)
    return star_sql(f""", {_MONTHLY_CTE_SQL},
official AS (SELECT strptime(date, '%Y-%m')::DATE AS month_start,
                    {sql_double('regularite_composite')} AS official_pct FROM {latest})
SELECT m.month_start, 100 * m.punctuality_rate AS computed_pct, o.official_pct,
       100 * m.punctuality_rate - o.official_pct AS gap
FROM monthly m JOIN official o ON o.month_start = m.month_start
WHERE m.service = 'National'""")


OFFICIAL_RATE_GAP_SQL = _official_rate_gap_sql()
