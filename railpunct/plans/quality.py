"""Profiling and data-quality checks on the raw feed tables.

The checks run on *raw rows*: each feed table's distinct rows over all columns
but ``snapshot_file``, which is what the append-only load keeps. They see every
revision. ``n(x)`` below is ``as_double``: a lenient numeric reading of text.
A check whose predicate is null does not flag the row.

All row-level checks of one table share one scan and one aggregate of
``count_if`` columns. Group, gap and pair checks aggregate first, so no check
ever collects a group into one task; a pair check counts pairs as the product
of per-key counts instead of emitting them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.functions.parse import as_double, is_blank, is_plain_decimal, month_start, row_sum
from railpunct.operators.versions import raw_rows
from railpunct.sources.feeds import (
    FEEDS,
    INTERCITES_ROUTE,
    TER_REGION,
    TGV_AXIS,
    TGV_CAUSE_COLUMNS,
    TGV_COUNT_COLUMNS,
    TGV_NATIONAL,
    TGV_ROUTE,
    TRANSILIEN_LINE,
    Feed,
    feed_columns,
    read_feed,
)

n = as_double

# Station name that intercity exports retired in favour of a shorter one.
RETIRED_STATION = "LYON-PART-DIEU"

# Shares adding up to less than this are treated as "no shares".
EMPTY_SHARE_SUM = 0.01
# Shares whose sum misses 100 by this much or more are reported.
SHARE_SUM_TOLERANCE = 0.5


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def out_of_percent_range(columns: tuple[str, ...]) -> Column:
    """True when any column reads as a number outside [0, 100]; NaN is outside, null is not."""
    return _any([~n(c).between(0, 100) for c in columns])


def _tgv_share_sum() -> Column:
    return row_sum([n(c) for c in TGV_CAUSE_COLUMNS])


def _listed(columns: Sequence[str]) -> str:
    return columns[0] if len(columns) == 1 else f"one of {', '.join(columns)}"


@dataclass(frozen=True)
class RowCheck:
    """A check that flags single raw rows by a predicate."""

    number: int
    feed: Feed
    title: str
    flags: Callable[[], Column]


# Row-level checks, by number. A title states the rule that flags a row, in the feed's column names.
ROW_CHECKS = (
    RowCheck(3, TGV_ROUTE, "nb_annulation > nb_train_prevu",
             lambda: n("nb_annulation") > n("nb_train_prevu")),
    RowCheck(4, TGV_ROUTE, "nb_train_prevu = 0",
             lambda: n("nb_train_prevu") == 0),
    RowCheck(5, TGV_ROUTE, f"{_listed(TGV_COUNT_COLUMNS)} < 0",
             lambda: _any([n(c) < 0 for c in TGV_COUNT_COLUMNS])),
    RowCheck(6, TGV_ROUTE, "nb_train_retard_sup_60 > _sup_30, or _sup_30 > _sup_15",
             lambda: (n("nb_train_retard_sup_60") > n("nb_train_retard_sup_30"))
             | (n("nb_train_retard_sup_30") > n("nb_train_retard_sup_15"))),
    RowCheck(7, TGV_ROUTE, f"{_listed(('retard_moyen_arrivee', 'retard_moyen_depart'))} < 0",
             lambda: (n("retard_moyen_arrivee") < 0) | (n("retard_moyen_depart") < 0)),
    RowCheck(8, TGV_ROUTE, "retard_moyen_tous_trains_arrivee < 0",
             lambda: n("retard_moyen_tous_trains_arrivee") < 0),
    RowCheck(9, TGV_ROUTE, "retard_moyen_trains_retard_sup15 = retard_moyen_tous_trains_arrivee",
             lambda: F.col("retard_moyen_trains_retard_sup15")
             == F.col("retard_moyen_tous_trains_arrivee")),
    RowCheck(10, TGV_ROUTE, f"sum of prct_cause_* < {EMPTY_SHARE_SUM} and nb_train_retard_arrivee > 0",
             lambda: (_tgv_share_sum() < EMPTY_SHARE_SUM) & (n("nb_train_retard_arrivee") > 0)),
    RowCheck(11, TGV_ROUTE, f"sum of prct_cause_* >= {EMPTY_SHARE_SUM} and {SHARE_SUM_TOLERANCE} or more away from 100",
             lambda: (F.abs(_tgv_share_sum() - 100) >= SHARE_SUM_TOLERANCE)
             & (_tgv_share_sum() >= EMPTY_SHARE_SUM)),
    RowCheck(14, TER_REGION, "taux_de_regularite is null",
             lambda: F.col("taux_de_regularite").isNull()),
    RowCheck(15, TER_REGION, "nombre_de_trains_ayant_circule <> nombre_de_trains_programmes - nombre_de_trains_annules",
             lambda: n("nombre_de_trains_programmes") - n("nombre_de_trains_annules")
             != n("nombre_de_trains_ayant_circule")),
    RowCheck(19, TRANSILIEN_LINE, "taux_de_ponctualite is no number",
             lambda: n("taux_de_ponctualite").isNull() | F.isnan(n("taux_de_ponctualite"))),
    RowCheck(20, TGV_AXIS, "regularite_composite is null",
             lambda: F.col("regularite_composite").isNull()),
    RowCheck(22, INTERCITES_ROUTE, "nombre_de_trains_ayant_circule = 0",
             lambda: n("nombre_de_trains_ayant_circule") == 0),
    RowCheck(23, INTERCITES_ROUTE, f"depart or arrivee = {RETIRED_STATION}",
             lambda: F.lit(RETIRED_STATION).isin(F.col("depart"), F.col("arrivee"))),
    *[
        RowCheck(number, feed, f"{_listed(feed.rate_columns)} outside 0 to 100",
                 (lambda cols: lambda: out_of_percent_range(cols))(feed.rate_columns))
        for number, feed in zip(range(24, 30), FEEDS)
    ],
)

# The suburban line whose own gaps are reported.
WATCHED_LINE = "U"

_ROWS_PER, _NO_ROW = "rows per", "months between first and last without"

# Checks on groups, gaps and pairs: number -> (feed, title).
GROUP_CHECKS = {
    1: (TGV_ROUTE, f"{_ROWS_PER} {', '.join(TGV_ROUTE.key)} > 1"),
    2: (TGV_ROUTE, f"{_NO_ROW} date"),
    12: (TGV_ROUTE, "date, gare_depart, gare_arrivee under both National and International"),
    13: (TGV_ROUTE, f"{_ROWS_PER} service, gare_depart, gare_arrivee < distinct date"),
    16: (TER_REGION, f"{_ROWS_PER} region < distinct date"),
    17: (TRANSILIEN_LINE, f"{_NO_ROW} date"),
    18: (TRANSILIEN_LINE, f"{_NO_ROW} date where ligne = {WATCHED_LINE}"),
    21: (INTERCITES_ROUTE, f"{_ROWS_PER} {', '.join(INTERCITES_ROUTE.key)} > 1"),
}


class RawTables:
    """Raw rows of the six feed tables under one folder."""

    def __init__(self, spark: SparkSession | None, root: str | None):
        if spark is not None:
            self.feeds = {f.table: read_feed(spark, root, f) for f in FEEDS}

    distinct = False

    @classmethod
    def from_frames(cls, feeds: dict[str, DataFrame], distinct: bool = False) -> "RawTables":
        """Feed-shaped DataFrames by table name (``snapshot_file`` plus the feed columns).

        ``distinct`` says the frames already hold each raw row once.
        """
        raw = cls(None, None)
        raw.feeds = dict(feeds)
        raw.distinct = distinct
        return raw

    def feed(self, feed: Feed) -> DataFrame:
        return self.feeds[feed.table]

    def raw(self, feed: Feed) -> DataFrame:
        frame = self.feeds[feed.table]
        return frame.select(*feed_columns(frame)) if self.distinct else raw_rows(frame)


def missing_months_of(table: DataFrame, series: DataFrame) -> DataFrame:
    """Months (``YYYY-MM``) from the table's first to last month with no row in ``series``.

    Bounds come from the whole table, so a filtered series also shows leading
    and trailing gaps. Only the months present matter, so both sides are
    reduced to distinct months before the anti join.
    """
    bounds = table.agg(F.min(month_start("date")).alias("lo"), F.max(month_start("date")).alias("hi"))
    spine = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.date_format("m", "yyyy-MM").alias("month"))
    present = series.select(F.col("date").alias("month")).distinct()
    return spine.join(present, "month", "left_anti")


def repeated_keys(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row, with their row counts as ``versions``."""
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("versions")).where(
        F.col("versions") > 1
    )


def short_series(rows: DataFrame, table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Series with fewer rows than their table has distinct months."""
    table_months = table.select(F.count_distinct("date")).scalar()
    return (
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") < table_months)
        .withColumn("table_months", table_months)
    )


def twin_pair_count(tgv_raw: DataFrame) -> DataFrame:
    """Number of (International row, National row) pairs with equal date and stations.

    Computed per key as the product of the two counts, so no pair is emitted.
    """
    per_key = tgv_raw.groupBy("date", "gare_depart", "gare_arrivee").agg(
        F.count_if(F.col("service") == "International").alias("i"),
        F.count_if(F.col("service") == "National").alias("d"),
    )
    return per_key.agg(F.coalesce(F.sum(F.col("i") * F.col("d")), F.lit(0)).alias("affected"))


def _row_check_counts(raw: RawTables) -> list[DataFrame]:
    out = []
    for feed in FEEDS:
        checks = [c for c in ROW_CHECKS if c.feed is feed]
        if not checks:
            continue
        counts = raw.raw(feed).agg(
            *[F.count_if(c.flags()).alias(f"q{c.number}") for c in checks]
        )
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c.number).alias("check_no"), F.col(f"q{c.number}").alias("affected"))
            for c in checks
        ])).alias("c")
        out.append(counts.select(stacked).select("c.check_no", "c.affected"))
    return out


def _count_of(df: DataFrame, number: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("affected")).select(
        F.lit(number).alias("check_no"), "affected"
    )


def _gap_check(table: DataFrame, series: DataFrame, number: int) -> DataFrame:
    gaps = missing_months_of(table, series)
    return gaps.agg(
        F.count(F.lit(1)).alias("affected"),
        F.array_join(F.sort_array(F.collect_list("month")), ", ").alias("examples"),
    ).select(
        F.lit(number).alias("check_no"), "affected",
        F.when(F.col("affected") > 0, F.col("examples")).alias("examples"),
    )


def check_titles(spark: SparkSession) -> DataFrame:
    """Number, table and title of the 29 checks."""
    rows = [(c.number, c.feed.table, c.title) for c in ROW_CHECKS]
    rows += [(k, feed.table, title) for k, (feed, title) in GROUP_CHECKS.items()]
    return spark.createDataFrame(
        sorted(rows), "check_no int, table_name string, title string"
    )


def quality_counts(raw: RawTables) -> DataFrame:
    """Affected count (and gap examples) of each of the 29 checks."""
    tgv, ter = raw.raw(TGV_ROUTE), raw.raw(TER_REGION)
    sub_feed = raw.feed(TRANSILIEN_LINE)
    no_examples = F.lit(None).cast("string").alias("examples")
    parts = [
        df.select(F.col("check_no").cast("int"), F.col("affected").cast("long"), no_examples)
        for df in [
            *_row_check_counts(raw),
            _count_of(repeated_keys(tgv, TGV_ROUTE.key), 1),
            twin_pair_count(tgv).select(F.lit(12).alias("check_no"), "affected"),
            _count_of(short_series(tgv, raw.feed(TGV_ROUTE),
                                   ("gare_depart", "gare_arrivee", "service")), 13),
            _count_of(short_series(ter, raw.feed(TER_REGION), ("region",)), 16),
            _count_of(repeated_keys(raw.raw(INTERCITES_ROUTE), INTERCITES_ROUTE.key), 21),
        ]
    ]
    tgv_feed = raw.feed(TGV_ROUTE)
    parts += [
        _gap_check(tgv_feed, tgv_feed, 2),
        _gap_check(sub_feed, sub_feed, 17),
        _gap_check(sub_feed, sub_feed.where(F.col("ligne") == WATCHED_LINE), 18),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_report_of(spark: SparkSession, raw: RawTables) -> DataFrame:
    """One row per check over the given raw tables."""
    counts = quality_counts(raw)
    # ``counts`` has exactly one row per check (29).
    return check_titles(spark).join(F.broadcast(counts), "check_no", "left").select(
        "check_no", "table_name", "title", "affected", "examples"
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per check: number, table, title, affected count and, for gap checks, the months."""
    return quality_report_of(spark, RawTables(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, first and last month and distinct months of each raw feed table."""
    return profile_of(RawTables(spark, root))


def profile_of(raw: RawTables) -> DataFrame:
    """The table profile of the given raw tables."""
    parts = [
        raw.raw(feed).agg(
            F.lit(feed.table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count_distinct("date").alias("distinct_months"),
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Months with no rows in the whole TGV table, the whole suburban table and line U."""
    tgv = read_feed(spark, root, TGV_ROUTE)
    sub = read_feed(spark, root, TRANSILIEN_LINE)
    series = [
        ("tgv_all", tgv, tgv),
        ("transilien_all", sub, sub),
        (f"transilien_{WATCHED_LINE}", sub, sub.where(F.col("ligne") == WATCHED_LINE)),
    ]
    return reduce(DataFrame.unionByName, [
        missing_months_of(table, rows).select(F.lit(name).alias("series"), "month")
        for name, table, rows in series
    ])


def duplicate_route_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw TGV route-month keys held by more than one raw row."""
    return repeated_keys(raw_rows(read_feed(spark, root, TGV_ROUTE)), TGV_ROUTE.key)


def domestic_international_twins(spark: SparkSession, root: str) -> DataFrame:
    """International rows paired with each National row of the same month and stations.

    A key holds at most one row per revision on either side, so the pairs per
    key stay few however large the table grows.
    """
    raw = raw_rows(read_feed(spark, root, TGV_ROUTE))
    key = ["date", "gare_depart", "gare_arrivee"]
    i = raw.where(F.col("service") == "International").select(
        *key, F.col("nb_train_prevu").alias("international_planned"))
    d = raw.where(F.col("service") == "National").select(
        *key, F.col("nb_train_prevu").alias("national_planned"))
    return i.join(d, key, "inner").select(*key, "international_planned", "national_planned")


def incomplete_history(spark: SparkSession, root: str) -> DataFrame:
    """TGV routes and regions with fewer raw rows than their table has months."""
    tgv = read_feed(spark, root, TGV_ROUTE)
    ter = read_feed(spark, root, TER_REGION)
    tgv_key = ("gare_depart", "gare_arrivee", "service")
    parts = [
        short_series(raw_rows(tgv), tgv, tgv_key).select(
            F.lit("tgv").alias("feed"), F.array(*tgv_key).alias("series"), "row_count",
            F.col("table_months").cast("long").alias("table_months")),
        short_series(raw_rows(ter), ter, ("region",)).select(
            F.lit("ter").alias("feed"), F.array("region").alias("series"), "row_count",
            F.col("table_months").cast("long").alias("table_months")),
    ]
    return reduce(DataFrame.unionByName, parts)


def ter_circulation_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Regional raw rows whose circulated trains differ from planned minus cancelled."""
    raw = raw_rows(read_feed(spark, root, TER_REGION))
    planned, cancelled = n("nombre_de_trains_programmes"), n("nombre_de_trains_annules")
    circulated = n("nombre_de_trains_ayant_circule")
    return raw.where(planned - cancelled != circulated).select(
        "date", "region", planned.alias("planned"), cancelled.alias("cancelled"),
        circulated.alias("circulated"), (planned - cancelled - circulated).alias("gap"),
    )


def rate_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a percentage outside 0 to 100, per feed table."""
    raw = RawTables(spark, root)
    return reduce(DataFrame.unionByName, [
        raw.raw(feed).agg(
            F.lit(feed.table).alias("table_name"),
            F.count_if(out_of_percent_range(feed.rate_columns)).alias("rows_out_of_range"),
        )
        for feed in FEEDS
    ])


def intercites_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Intercity month and station pairs held by more than one raw row."""
    return repeated_keys(raw_rows(read_feed(spark, root, INTERCITES_ROUTE)), INTERCITES_ROUTE.key)


def retired_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Intercity raw rows that still use the retired station name, per station pair."""
    raw = raw_rows(read_feed(spark, root, INTERCITES_ROUTE))
    return (
        raw.where(F.lit(RETIRED_STATION).isin(F.col("depart"), F.col("arrivee")))
        .groupBy("depart", "arrivee")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_month"),
             F.max("date").alias("last_month"))
    )


def column_values(rows: DataFrame, table: str) -> DataFrame:
    """Every (table, column, value) of a feed DataFrame's feed columns, one row per cell.

    Stacking turns a profile of many columns into one aggregate grouped by
    column, which keeps the generated code small however wide the feed is.
    """
    cols = feed_columns(rows)
    return rows.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("cell"),
    ).select("table_name", "cell.column_name", "cell.value")


def column_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and non-numeric values of every raw feed column."""
    raw = RawTables(spark, root)
    cells = reduce(DataFrame.unionByName, [
        column_values(raw.raw(feed), feed.table) for feed in FEEDS
    ])
    v = F.col("value")
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(is_blank(v)).alias("blanks"),
        F.count_if(v.isNotNull() & ~is_blank(v) & ~is_plain_decimal(v)).alias("not_numeric"),
    )


# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# is five standard deviations away.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-null values of every raw feed column.

    Distinct values of a column are the same over all rows and over distinct
    rows, so the sketch reads the feed directly and skips the row dedup
    shuffle. One HyperLogLog sketch per column merges partially before the
    shuffle, so hot values cost nothing.
    """
    cells = reduce(DataFrame.unionByName, [
        column_values(read_feed(spark, root, feed), feed.table) for feed in FEEDS
    ])
    return cells.groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", DISTINCT_SKETCH_RSD).alias("approx_distinct")
    )


# DuckDB references of the checks and profiles. ``raw_<table>`` are the raw rows.
def _raw_ctes_sql() -> str:
    return ",\n".join(
        f"raw_{f.table} AS (SELECT DISTINCT {', '.join(f.columns)} FROM {f.table})" for f in FEEDS
    )


def _n(x: str) -> str:
    from railpunct.functions.parse import sql_double
    return sql_double(x)


def _out_of_range_sql(columns: tuple[str, ...]) -> str:
    return " OR ".join(f"NOT ({_n(c)} BETWEEN 0 AND 100)" for c in columns)


def _share_sum_sql() -> str:
    return " + ".join(_n(c) for c in TGV_CAUSE_COLUMNS)


def _row_check_sql() -> dict[int, str]:
    counts = " OR ".join(f"{_n(c)} < 0" for c in TGV_COUNT_COLUMNS)
    share = _share_sum_sql()
    checks = {
        3: f"{_n('nb_annulation')} > {_n('nb_train_prevu')}",
        4: f"{_n('nb_train_prevu')} = 0",
        5: counts,
        6: f"{_n('nb_train_retard_sup_60')} > {_n('nb_train_retard_sup_30')} "
           f"OR {_n('nb_train_retard_sup_30')} > {_n('nb_train_retard_sup_15')}",
        7: f"{_n('retard_moyen_arrivee')} < 0 OR {_n('retard_moyen_depart')} < 0",
        8: f"{_n('retard_moyen_tous_trains_arrivee')} < 0",
        9: "retard_moyen_trains_retard_sup15 = retard_moyen_tous_trains_arrivee",
        10: f"({share}) < {EMPTY_SHARE_SUM} AND {_n('nb_train_retard_arrivee')} > 0",
        11: f"abs(({share}) - 100) >= {SHARE_SUM_TOLERANCE} AND ({share}) >= {EMPTY_SHARE_SUM}",
        14: "taux_de_regularite IS NULL",
        15: f"{_n('nombre_de_trains_programmes')} - {_n('nombre_de_trains_annules')} "
            f"<> {_n('nombre_de_trains_ayant_circule')}",
        19: f"{_n('taux_de_ponctualite')} IS NULL OR isnan({_n('taux_de_ponctualite')})",
        20: "regularite_composite IS NULL",
        22: f"{_n('nombre_de_trains_ayant_circule')} = 0",
        23: f"'{RETIRED_STATION}' IN (depart, arrivee)",
    }
    for number, feed in zip(range(24, 30), FEEDS):
        checks[number] = _out_of_range_sql(feed.rate_columns)
    return checks


def _missing_months_sql(table: str, where: str = "true") -> str:
    return f"""(SELECT strftime(m, '%Y-%m') AS month FROM (
      SELECT unnest(generate_series(strptime(min(date), '%Y-%m'), strptime(max(date), '%Y-%m'),
                                    INTERVAL 1 MONTH)) AS m FROM {table}) s
    WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE ({where}) AND t.date = strftime(s.m, '%Y-%m')))"""


def _quality_report_sql() -> str:
    feeds = {c.number: c.feed.table for c in ROW_CHECKS}
    titles = {c.number: c.title for c in ROW_CHECKS}
    for k, (feed, title) in GROUP_CHECKS.items():
        feeds[k], titles[k] = feed.table, title
    counts = [
        f"SELECT {k} AS check_no, count(*) AS affected, NULL AS examples "
        f"FROM raw_{feeds[k]} WHERE {pred}"
        for k, pred in _row_check_sql().items()
    ]
    counts += [
        "SELECT 1, count(*), NULL FROM (SELECT 1 FROM raw_tgv_route_monthly "
        "GROUP BY date, service, gare_depart, gare_arrivee HAVING count(*) > 1)",
        "SELECT 12, count(*), NULL FROM raw_tgv_route_monthly i JOIN raw_tgv_route_monthly d "
        "ON i.date = d.date AND i.gare_depart = d.gare_depart AND i.gare_arrivee = d.gare_arrivee "
        "WHERE i.service = 'International' AND d.service = 'National'",
        "SELECT 13, count(*), NULL FROM (SELECT 1 FROM raw_tgv_route_monthly "
        "GROUP BY gare_depart, gare_arrivee, service "
        "HAVING count(*) < (SELECT count(DISTINCT date) FROM tgv_route_monthly))",
        "SELECT 16, count(*), NULL FROM (SELECT 1 FROM raw_ter_region_monthly GROUP BY region "
        "HAVING count(*) < (SELECT count(DISTINCT date) FROM ter_region_monthly))",
        "SELECT 21, count(*), NULL FROM (SELECT 1 FROM raw_intercites_route_monthly "
        "GROUP BY date, depart, arrivee HAVING count(*) > 1)",
    ]
    for k, table, where in ((2, "tgv_route_monthly", "true"),
                            (17, "transilien_line_monthly", "true"),
                            (18, "transilien_line_monthly", f"t.ligne = '{WATCHED_LINE}'")):
        counts.append(
            f"SELECT {k}, count(*), CASE WHEN count(*) > 0 THEN string_agg(month, ', ' ORDER BY month) "
            f"END FROM {_missing_months_sql(table, where)}"
        )
    title_rows = ", ".join(
        f"({k}, '{feeds[k]}', '{titles[k]}')" for k in sorted(titles)
    )
    return f"""WITH {_raw_ctes_sql()},
counts AS ({' UNION ALL '.join(counts)}),
titles(check_no, table_name, title) AS (VALUES {title_rows})
SELECT t.check_no::INT AS check_no, t.table_name, t.title, c.affected::BIGINT AS affected,
       c.examples::VARCHAR AS examples
FROM titles t LEFT JOIN counts c ON c.check_no = t.check_no"""


QUALITY_REPORT_SQL = _quality_report_sql()

TABLE_PROFILE_SQL = f"WITH {_raw_ctes_sql()}\n" + " UNION ALL ".join(
    f"SELECT '{f.table}' AS table_name, count(*) AS row_count, min(date) AS first_month, "
    f"max(date) AS last_month, count(DISTINCT date) AS distinct_months FROM raw_{f.table}"
    for f in FEEDS
)

MISSING_MONTHS_SQL = " UNION ALL ".join([
    f"SELECT 'tgv_all' AS series, month FROM {_missing_months_sql('tgv_route_monthly')}",
    f"SELECT 'transilien_all', month FROM {_missing_months_sql('transilien_line_monthly')}",
    f"SELECT 'transilien_{WATCHED_LINE}', month FROM "
    f"{_missing_months_sql('transilien_line_monthly', f't.ligne = {chr(39)}{WATCHED_LINE}{chr(39)}')}",
])

DUPLICATE_ROUTE_KEYS_SQL = f"""WITH {_raw_ctes_sql()}
SELECT date, service, gare_depart, gare_arrivee, count(*) AS versions
FROM raw_tgv_route_monthly GROUP BY date, service, gare_depart, gare_arrivee HAVING count(*) > 1"""

DOMESTIC_INTERNATIONAL_TWINS_SQL = f"""WITH {_raw_ctes_sql()}
SELECT i.date, i.gare_depart, i.gare_arrivee, i.nb_train_prevu AS international_planned,
       d.nb_train_prevu AS national_planned
FROM raw_tgv_route_monthly i JOIN raw_tgv_route_monthly d
  ON i.date = d.date AND i.gare_depart = d.gare_depart AND i.gare_arrivee = d.gare_arrivee
WHERE i.service = 'International' AND d.service = 'National'"""

INCOMPLETE_HISTORY_SQL = f"""WITH {_raw_ctes_sql()}
SELECT 'tgv' AS feed, [gare_depart, gare_arrivee, service] AS series, count(*) AS row_count,
       (SELECT count(DISTINCT date) FROM tgv_route_monthly) AS table_months
FROM raw_tgv_route_monthly GROUP BY gare_depart, gare_arrivee, service
HAVING count(*) < (SELECT count(DISTINCT date) FROM tgv_route_monthly)
UNION ALL
SELECT 'ter', [region], count(*), (SELECT count(DISTINCT date) FROM ter_region_monthly)
FROM raw_ter_region_monthly GROUP BY region
HAVING count(*) < (SELECT count(DISTINCT date) FROM ter_region_monthly)"""

TER_CIRCULATION_MISMATCH_SQL = f"""WITH {_raw_ctes_sql()}
SELECT date, region, p AS planned, c AS cancelled, r AS circulated, p - c - r AS gap
FROM (SELECT date, region, {_n('nombre_de_trains_programmes')} AS p,
             {_n('nombre_de_trains_annules')} AS c, {_n('nombre_de_trains_ayant_circule')} AS r
      FROM raw_ter_region_monthly)
WHERE p - c <> r"""

RATE_OUT_OF_RANGE_SQL = f"WITH {_raw_ctes_sql()}\n" + " UNION ALL ".join(
    f"SELECT '{f.table}' AS table_name, count(*) FILTER (WHERE {_out_of_range_sql(f.rate_columns)}) "
    f"AS rows_out_of_range FROM raw_{f.table}"
    for f in FEEDS
)

INTERCITES_DUPLICATE_PAIRS_SQL = f"""WITH {_raw_ctes_sql()}
SELECT date, depart, arrivee, count(*) AS versions
FROM raw_intercites_route_monthly GROUP BY date, depart, arrivee HAVING count(*) > 1"""

RETIRED_STATION_ROWS_SQL = f"""WITH {_raw_ctes_sql()}
SELECT depart, arrivee, count(*) AS row_count, min(date) AS first_month, max(date) AS last_month
FROM raw_intercites_route_monthly WHERE '{RETIRED_STATION}' IN (depart, arrivee)
GROUP BY depart, arrivee"""


def _column_parse_profile_sql() -> str:
    from railpunct.functions.parse import PLAIN_DECIMAL_SQL, sql_strip

    parts = []
    for f in FEEDS:
        for c in f.columns:
            blank = f"({c} IS NOT NULL AND {sql_strip(c)} = '')"
            parts.append(
                f"SELECT '{f.table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {blank}) AS blanks, "
                f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND NOT "
                f"regexp_full_match({c}, '{PLAIN_DECIMAL_SQL}')) AS not_numeric "
                f"FROM raw_{f.table}"
            )
    return f"WITH {_raw_ctes_sql()}\n" + " UNION ALL ".join(parts)


COLUMN_PARSE_PROFILE_SQL = _column_parse_profile_sql()


def publish_quality_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile the six raw tables, run the checks, and write both as tables.

    ``folder`` receives ``table_profile/`` and ``quality_report/`` (Parquet,
    replaced on each run); by default a new folder under the session's
    checkpoint folder. Returns the report as written.
    """
    from railpunct.session import materialize, scratch_folder

    folder = folder or scratch_folder(spark, "quality")
    # Both outputs read the raw rows; dedup each table once and write it, so
    # the two jobs read short, already-distinct inputs.
    raw = RawTables.from_frames(
        {f.table: materialize(raw_rows(read_feed(spark, root, f))) for f in FEEDS},
        distinct=True,
    )
    profile_of(raw).write.mode("overwrite").parquet(f"{folder}/table_profile")
    quality_report_of(spark, raw).write.mode("overwrite").parquet(f"{folder}/quality_report")
    return spark.read.parquet(f"{folder}/quality_report")
