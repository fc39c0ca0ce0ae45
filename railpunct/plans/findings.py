"""The history of data-quality findings: which snapshot brought each and which one cleared it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpunct.operators.versions import file_ranks
from railpunct.plans.quality import ROW_CHECKS
from railpunct.sources.feeds import FEEDS, SNAPSHOT_FILE, Feed, read_feed

# What to do about a finding: mend the value when staging, test that it never occurs, or tell readers.
FIX, TEST, DOCUMENT = "Fix", "Test", "Document"
ACTIONS = {**dict.fromkeys((3, 4, 5, 6, 7, 9, 10, 22, 23), FIX), **dict.fromkeys(range(24, 30), TEST)}


def series_of(feed: Feed) -> Column:
    """The series that a feed row belongs to, as text; ``all`` for a feed with one row per month."""
    names = [c for c in feed.key if c != "date"]
    return F.concat_ws(" → ", *names) if names else F.lit("all")


def finding_runs(feed: Feed, rows: DataFrame) -> DataFrame:
    """One row per check, month, series and unbroken run of files in which the check is open.

    A check is open in a file if it flags any row of the month and series
    there. The run ends at the next file: ``corrected`` if that still holds the
    month and series, else ``dropped``; without a next file it is ``open``.
    """
    ranks = file_ranks(rows)
    checks = [c for c in ROW_CHECKS if c.feed is feed]
    flagged = F.array_compact(F.array(*[F.when(c.flags(), F.lit(c.number)) for c in checks]))
    # Everything about a month and series is in one place after this shuffle, at most a row per file.
    held = rows.join(ranks, SNAPSHOT_FILE).select("date", series_of(feed).alias("series"), "file_rank", flagged.alias("checks")).distinct()
    files = held.groupBy("date", "series", "file_rank").agg(F.array_distinct(F.flatten(F.collect_set("checks"))).alias("checks"))
    own_files = Window.partitionBy("date", "series").orderBy("file_rank")
    in_next = F.coalesce(F.lead("file_rank").over(own_files) == F.col("file_rank") + 1, F.lit(False))
    found = files.withColumn("in_next", in_next).select("date", "series", "file_rank", "in_next", F.explode("checks").alias("check_no"))
    # Files in a row keep the same distance from their place among the check's files.
    place = F.row_number().over(Window.partitionBy("date", "series", "check_no").orderBy("file_rank"))
    runs = found.withColumn("run", F.col("file_rank") - place).groupBy("check_no", "date", "series", "run").agg(
        F.min("file_rank").alias("opened"), (F.max("file_rank") + 1).alias("closed"), F.max_by("in_next", "file_rank").alias("still_held"))
    opened, closed = (ranks.select(F.col("file_rank").alias(rank), F.col(SNAPSHOT_FILE).alias(f"{rank}_file")) for rank in ("opened", "closed"))
    action = reduce(lambda rest, item: F.when(F.col("check_no") == item[0], item[1]).otherwise(rest), ACTIONS.items(), F.lit(DOCUMENT))
    return runs.join(opened, "opened").join(closed, "closed", "left").select(
        "check_no", F.lit(feed.table).alias("table_name"), "date", "series", "opened_file", "closed_file",
        F.when(F.col("closed_file").isNull(), "open").when(F.col("still_held"), "corrected").otherwise("dropped").alias("outcome"),
        action.alias("action"),
    )


def quality_finding_history(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of the row checks of all feeds, from the file that brought it to the one that cleared it."""
    return reduce(DataFrame.unionByName, [finding_runs(feed, read_feed(spark, root, feed)) for feed in FEEDS])
