"""Published rates as each snapshot would have reported them.

Every version of a route-month counts from the first file that holds it until
the file that brings the next version. So each version adds its trains at one
file and takes them back at another, and running sums over the files give the
rates as of every file in one pass over the versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.functions.keys import row_hash
from railpunct.functions.parse import on_time_rate
from railpunct.operators.versions import FIRST_FILE, file_ranks, row_versions
from railpunct.plans.staging import clean_route_months
from railpunct.plans.star import route_month_facts
from railpunct.session import materialize
from railpunct.sources.feeds import SNAPSHOT_FILE, TGV_ROUTE, feed_columns, read_feed

_COUNTED = ("trains_ran", "trains_late_arrival")


def _changes(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per month, service and file: what the file adds to the sums of the files before it.

    For each sum there is also the number of values in it, since a sum without
    any is null.
    """
    columns = feed_columns(feed)
    order = Window.partitionBy(*TGV_ROUTE.key).orderBy("file_rank", F.desc("_row_hash"))
    # Of two versions first seen in one file the smaller fingerprint counts, as in the staged rows.
    versions = (
        row_versions(feed).withColumnRenamed(FIRST_FILE, SNAPSHOT_FILE).join(ranks, SNAPSHOT_FILE)
        .withColumn("_row_hash", row_hash(columns)).withColumn("next_rank", F.lead("file_rank").over(order))
        .where("next_rank is null or next_rank > file_rank")
    )
    facts = route_month_facts(clean_route_months(versions, keep=("file_rank", "next_rank")))
    turns = F.array(F.struct(F.col("file_rank").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("next_rank").alias("at"), F.lit(-1).alias("sign")))
    return (
        facts.select("month_start", "service", *_COUNTED, F.inline(turns)).where("at is not null")
        .groupBy("month_start", "service", F.col("at").alias("file_rank"))
        .agg(
            F.sum("sign").alias("fact_rows"),
            *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in _COUNTED],
            *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"{c}_values") for c in _COUNTED],
        )
    )


def rates_by_file(feed: DataFrame) -> DataFrame:
    """Monthly rates per service as of every snapshot file, and their change since the file before.

    A route-month that a later file drops still counts, since nothing loaded is
    ever removed.
    """
    ranks = file_ranks(feed)
    changes = materialize(_changes(feed, ranks))  # read twice
    # A row per month, service and file: calendar size, whatever the number of routes.
    last = ranks.agg(F.max("file_rank")).scalar()
    grid = changes.groupBy("month_start", "service").agg(F.min("file_rank").alias("first")).select(
        "month_start", "service", F.explode(F.sequence("first", last)).alias("file_rank")).join(ranks, "file_rank")
    so_far = Window.partitionBy("month_start", "service").orderBy("file_rank").rowsBetween(Window.unboundedPreceding, 0)
    running = grid.join(changes, ["month_start", "service", "file_rank"], "left").select(
        "month_start", "service", "file_rank", SNAPSHOT_FILE, F.sum("fact_rows").over(so_far).alias("fact_rows"),
        *[F.when(F.sum(f"{c}_values").over(so_far) > 0, F.sum(c).over(so_far)).alias(c) for c in _COUNTED],
    ).where("fact_rows > 0")
    rate = F.col("punctuality_rate")
    before = F.lag(rate).over(Window.partitionBy("month_start", "service").orderBy("file_rank"))
    return running.withColumn("punctuality_rate", on_time_rate("trains_late_arrival", "trains_ran")).select(
        F.col(SNAPSHOT_FILE).alias("as_of_file"), "month_start", "service", *_COUNTED, "punctuality_rate", (rate - before).alias("rate_change"))


def punctuality_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly on-time rates as of every TGV snapshot file."""
    return rates_by_file(read_feed(spark, root, TGV_ROUTE))
