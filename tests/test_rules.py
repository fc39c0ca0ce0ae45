"""Cleaning, modelling, check and metric rules on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpunct.functions.keys import row_hash
from railpunct.functions.parse import as_double, as_int
from railpunct.plans.quality import RawTables, missing_months_of, quality_counts
from railpunct.plans.staging import stage_tgv_routes
from railpunct.sources.feeds import (
    DELAY_CAUSES_SCHEMA,
    FEEDS,
    TGV_ROUTE,
    Feed,
)

FILE_1 = "tgv-route-punctuality/2026-01-04.csv"
FILE_2 = "tgv-route-punctuality/2026-04-03.csv"
FILE_3 = "tgv-route-punctuality/2026-07-02.csv"

CAUSES = [
    ("external", "cause_external_pct", "Facteurs externes", "External", 1),
    ("infrastructure", "cause_infrastructure_pct", "Infrastructure", "Infrastructure", 2),
    ("traffic_management", "cause_traffic_management_pct", "Trafic", "Traffic", 3),
    ("rolling_stock", "cause_rolling_stock_pct", "Materiel", "Rolling stock", 4),
    ("station_management", "cause_station_management_pct", "Gare", "Station", 5),
    ("passenger_handling", "cause_passenger_handling_pct", "Voyageurs", "Passengers", 6),
]


def feed_rows(spark, rows: list[dict], feed: Feed = TGV_ROUTE):
    """A feed DataFrame from partial rows; unnamed columns are null."""
    cols = ["snapshot_file", *feed.columns]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def tgv(date="2021-01", service="National", dep="PARIS EST", arr="LYON", file=FILE_1, **values):
    return {"snapshot_file": file, "date": date, "service": service, "gare_depart": dep,
            "gare_arrivee": arr, **values}


def staged_one(spark, **values):
    return stage_tgv_routes(feed_rows(spark, [tgv(**values)])).first()


def test_lenient_numbers(spark):
    df = spark.createDataFrame(
        [("12.0",), ("12.5",), ("n/a",), ("12,5",), ("NaN",), ("-3",), (None,), ("1e2",)], "x string")
    got = [(r.i, r.d) for r in df.select(as_int("x").alias("i"), as_double("x").alias("d")).collect()]
    assert got[0] == (12, 12.0)
    assert got[1] == (13, 12.5)
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4][0] is None and got[4][1] != got[4][1]
    assert got[5] == (-3, -3.0)
    assert got[6] == (None, None)
    assert got[7] == (None, None)


def test_month_parse_is_strict(spark):
    with pytest.raises(Exception):
        stage_tgv_routes(feed_rows(spark, [tgv(date="2021-13")])).collect()


@pytest.mark.parametrize("planned,cancelled,ran", [("10", "11", None), ("10", "10", 0),
                                                   ("0", "0", 0)])
def test_trains_ran_guarded(spark, planned, cancelled, ran):
    row = staged_one(spark, nb_train_prevu=planned, nb_annulation=cancelled)
    assert row.trains_ran == ran


def test_rules_read_parsed_values_not_other_rules(spark):
    row = staged_one(spark, nb_train_prevu="10", nb_annulation="-2")
    assert row.trains_cancelled is None
    assert row.trains_ran == 12


@pytest.mark.parametrize("late,b15,b30,b60,kept", [
    ("9", "5", "5", "0", True),
    ("4", "5", "3", "1", False),
    ("9", "5", None, "1", False),
])
def test_nested_buckets(spark, late, b15, b30, b60, kept):
    row = staged_one(spark, nb_train_retard_arrivee=late, nb_train_retard_sup_15=b15,
                     nb_train_retard_sup_30=b30, nb_train_retard_sup_60=b60)
    assert (row.trains_late_15 is not None) == kept
    assert (row.trains_late_60 is not None) == kept


def test_delay_floors(spark):
    assert staged_one(spark, retard_moyen_tous_trains_arrivee="-15").avg_delay_all_arrival == -15
    assert staged_one(spark, retard_moyen_tous_trains_arrivee="-15.01").avg_delay_all_arrival is None
    row = staged_one(spark, retard_moyen_arrivee="-1", retard_moyen_tous_trains_depart="-4")
    assert row.avg_delay_late_arrival is None
    assert row.avg_delay_all_departure == -4


def _causes(spark):
    return spark.createDataFrame(CAUSES, DELAY_CAUSES_SCHEMA)


def _shares(values):
    return dict(zip(["prct_cause_externe", "prct_cause_infra", "prct_cause_gestion_trafic",
                     "prct_cause_materiel_roulant", "prct_cause_gestion_gare",
                     "prct_cause_prise_en_charge_voyageurs"], values))


def test_comment_is_trimmed_and_blank_becomes_null(spark):
    # Made-up comment text with a separator, a line break and padding.
    assert staged_one(spark, commentaires_retard_arrivee="  grève; voie\n ").arrival_comment \
        == "grève; voie"
    assert staged_one(spark, commentaires_retard_arrivee="   ").arrival_comment is None


def test_latest_version_keeps_b_after_a_b_a(spark):
    rows = [tgv(file=FILE_1, nb_annulation="4"), tgv(file=FILE_2, nb_annulation="5"),
            tgv(file=FILE_3, nb_annulation="4")]
    staged = stage_tgv_routes(feed_rows(spark, rows)).collect()
    assert [r.trains_cancelled for r in staged] == [5]


def test_missing_months_use_whole_table_bounds(spark):
    table = spark.createDataFrame([("2021-01",), ("2021-04",), ("2021-02",)], "date string")
    line = table.where(F.col("date") == "2021-02")
    assert sorted(r.month for r in missing_months_of(table, line).collect()) == [
        "2021-01", "2021-03", "2021-04"]


def _quality(spark, tgv_rows):
    empty = {f.table: feed_rows(spark, [], f) for f in FEEDS}
    empty[TGV_ROUTE.table] = feed_rows(spark, tgv_rows)
    return {r.check_no: r.affected for r in quality_counts(RawTables.from_frames(empty)).collect()}


def test_text_copy_check_compares_text(spark):
    counts = _quality(spark, [tgv(retard_moyen_trains_retard_sup15="5.0",
                                  retard_moyen_tous_trains_arrivee="5")])
    assert counts[9] == 0


def test_twin_pairs_are_counted_per_pair(spark):
    rows = [tgv(service="International", nb_train_prevu="1"),
            tgv(service="National", nb_train_prevu="2"),
            tgv(service="National", nb_train_prevu="3")]
    assert _quality(spark, rows)[12] == 2


def test_fingerprint_tells_null_from_value_and_empty(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("", None), (None, None)],
                               "a string, b string")
    hashes = [r.h for r in df.select(row_hash(["a", "b"]).alias("h")).collect()]
    assert len(set(hashes)) == 4


def test_first_file_by_name_dates_each_version(spark):
    rows = [tgv(file=FILE_2, nb_annulation="4"), tgv(file=FILE_1, nb_annulation="4")]
    staged = stage_tgv_routes(feed_rows(spark, rows)).collect()
    assert len(staged) == 1


def test_dates_are_first_of_month(spark):
    assert staged_one(spark, date="2021-07").month_start == dt.date(2021, 7, 1)


def test_counts_round_once(spark):
    texts = ["12.4999999999", "12.5", "-12.5", "2147483647", "2147483648", "99999999999999", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in df.select(as_int("t").alias("n")).collect()] == [12, 13, -13, 2147483647, None, None, None, None]
