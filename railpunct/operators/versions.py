"""Row versions across snapshot files.

Every snapshot repeats the whole history, so the same row recurs once per later
export. A *version* is a distinct row over the feed columns (nulls equal, text
exact); it is dated by the first file, in name order, that holds it. A value
that comes back after a revision (A, B, A) is not a new version, so B stays
the latest. These operators are the shared core of staging, history and the
quality checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpunct.functions.keys import row_hash
from railpunct.sources.feeds import SNAPSHOT_FILE, feed_columns

FIRST_FILE = "first_file"


def raw_rows(feed: DataFrame) -> DataFrame:
    """Distinct rows over the feed columns: what an append-only load keeps."""
    return feed.select(*feed_columns(feed)).distinct()


def file_ranks(feed: DataFrame) -> DataFrame:
    """Each snapshot file of a feed with its position in name order, from 1.

    The window runs over the distinct file names only: one row per export. So
    joins broadcast them; rows dealt out by file would land in a few tasks.
    """
    files = feed.select(SNAPSHOT_FILE).distinct()
    return F.broadcast(files.select(
        SNAPSHOT_FILE, F.row_number().over(Window.orderBy(SNAPSHOT_FILE)).alias("file_rank")
    ))


def row_versions(feed: DataFrame) -> DataFrame:
    """Each distinct feed row once, with the first file (by name) that holds it.

    The aggregate groups by every feed column, so identical copies (a row
    repeated in every later export, or many times in one file) collapse in
    the partial aggregate before the shuffle: however many copies a row has,
    it moves as one row per task. Files enter the aggregate as their integer
    rank, which keeps it a hash aggregate (a string minimum would force a
    sort-based one).
    """
    cols = feed_columns(feed)
    ranks = file_ranks(feed)
    firsts = feed.join(ranks, SNAPSHOT_FILE, "inner").groupBy(*cols).agg(
        F.min("file_rank").alias("file_rank"))
    names = ranks.select("file_rank", F.col(SNAPSHOT_FILE).alias(FIRST_FILE))
    return firsts.join(names, "file_rank", "inner").drop("file_rank")


def latest_versions(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the version first seen in the latest file; the feed columns only.

    Two versions first seen in the same file tie; the one with the smaller row
    fingerprint wins, so the choice is deterministic. The window shuffles only
    distinct versions, at most one per key and export, so no key can be hot.
    """
    cols = feed_columns(feed)
    return newest_versions(row_versions(feed).withColumn("_row_hash", row_hash(cols)), key).select(*cols, FIRST_FILE)


def newest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """``latest_versions`` of rows that are known to be distinct and have their first file and ``_row_hash``.

    Only the columns that are read afterwards move.
    """
    order = Window.partitionBy(*key).orderBy(F.col(FIRST_FILE).desc(), F.col("_row_hash"))
    return versions.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def latest_file_rows(feed: DataFrame) -> DataFrame:
    """The rows of the latest snapshot file by name, repeats included.

    The latest name is found by a scalar subquery, so only one value reaches
    the plan and nothing is collected.
    """
    latest = feed.select(F.max(SNAPSHOT_FILE)).scalar()
    return feed.where(F.col(SNAPSHOT_FILE) == latest)


def rows_of_latest_file(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the distinct rows of the latest file by name that holds the key.

    A key reported as several series keeps all of them. Copies collapse before
    the shuffle; the window sees at most the distinct rows of one key.
    """
    last = feed.groupBy(*feed_columns(feed)).agg(F.max(SNAPSHOT_FILE).alias("_last"))
    newest = F.max("_last").over(Window.partitionBy(*key))
    return last.withColumn("_newest", newest).where("_last = _newest").drop("_last", "_newest")


def latest_versions_sql(table: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """DuckDB text of ``latest_versions`` over a feed table (feed columns plus ``first_file``)."""
    from railpunct.functions.keys import row_hash_sql

    cols = ", ".join(columns)
    return f"""(SELECT * FROM (SELECT {cols}, min({SNAPSHOT_FILE}) AS first_file
                FROM {table} GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY {', '.join(key)}
                             ORDER BY first_file DESC, {row_hash_sql(columns)}) = 1)"""
