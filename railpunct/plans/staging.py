"""Staging of the TGV route feed: the latest version of each route-month, typed and cleaned.

Cleaning nulls bad values and keeps the row. Every rule reads the parsed raw
values, never another rule's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.functions.parse import (
    as_double,
    as_int,
    blank_to_null,
    guarded_difference,
    month_start,
    null_below,
    row_sum,
    sql_double,
    sql_int,
    sql_strip,
    strip_spaces,
)
from railpunct.functions.keys import row_hash_sql
from railpunct.operators.versions import latest_versions
from railpunct.sources.feeds import TGV_ROUTE, read_feed

# Raw count column -> staged name.
COUNT_COLUMNS = {
    "nb_train_prevu": "trains_planned",
    "nb_annulation": "trains_cancelled",
    "nb_train_depart_retard": "trains_late_departure",
    "nb_train_retard_arrivee": "trains_late_arrival",
    "nb_train_retard_sup_15": "trains_late_15",
    "nb_train_retard_sup_30": "trains_late_30",
    "nb_train_retard_sup_60": "trains_late_60",
}

# Raw average column -> staged name.
AVERAGE_COLUMNS = {
    "duree_moyenne": "avg_journey_minutes",
    "retard_moyen_depart": "avg_delay_late_departure",
    "retard_moyen_tous_trains_depart": "avg_delay_all_departure",
    "retard_moyen_arrivee": "avg_delay_late_arrival",
    "retard_moyen_tous_trains_arrivee": "avg_delay_all_arrival",
}

# Raw cause-share column -> staged name; the staged names are the lookup's source columns.
CAUSE_COLUMNS = {
    "prct_cause_externe": "cause_external_pct",
    "prct_cause_infra": "cause_infrastructure_pct",
    "prct_cause_gestion_trafic": "cause_traffic_management_pct",
    "prct_cause_materiel_roulant": "cause_rolling_stock_pct",
    "prct_cause_gestion_gare": "cause_station_management_pct",
    "prct_cause_prise_en_charge_voyageurs": "cause_passenger_handling_pct",
}
STAGED_CAUSE_COLUMNS = tuple(CAUSE_COLUMNS.values())

# The all-train arrival average below this many minutes is an error, not an early arrival.
EARLIEST_ALL_TRAIN_ARRIVAL = -15.0

STAGED_COLUMNS = (
    "month_start", "service", "origin_station", "destination_station", "avg_journey_minutes",
    "trains_planned", "trains_cancelled", "trains_late_departure", "trains_late_arrival",
    "trains_ran", "trains_late_15", "trains_late_30", "trains_late_60",
    "avg_delay_late_departure", "avg_delay_all_departure", "avg_delay_late_arrival",
    "avg_delay_all_arrival", *STAGED_CAUSE_COLUMNS, "arrival_comment",
)


def _parsed_columns() -> list[Column]:
    """Every raw value the rules read, parsed once."""
    return [
        month_start("date").alias("month_start"),
        F.col("service"),
        strip_spaces("gare_depart").alias("origin_station"),
        strip_spaces("gare_arrivee").alias("destination_station"),
        *[as_int(raw).alias(raw) for raw in COUNT_COLUMNS],
        *[as_double(raw).alias(raw) for raw in (*AVERAGE_COLUMNS, *CAUSE_COLUMNS)],
        blank_to_null("commentaires_retard_arrivee").alias("arrival_comment"),
    ]


def _rule_columns() -> list[Column]:
    """The cleaning rules over parsed values; no rule reads another rule's output."""
    c = F.col
    planned, cancelled, late = c("nb_train_prevu"), c("nb_annulation"), c("nb_train_retard_arrivee")
    b15, b30, b60 = c("nb_train_retard_sup_15"), c("nb_train_retard_sup_30"), c("nb_train_retard_sup_60")
    nested = (late >= b15) & (b15 >= b30) & (b30 >= b60) & (b60 >= F.lit(0))
    has_shares = row_sum([c(raw) for raw in CAUSE_COLUMNS]) > F.lit(0)
    return [
        c("month_start"), c("service"), c("origin_station"), c("destination_station"),
        c("duree_moyenne").alias("avg_journey_minutes"),
        null_below(planned, 0).alias("trains_planned"),
        null_below(cancelled, 0).alias("trains_cancelled"),
        null_below(c("nb_train_depart_retard"), 0).alias("trains_late_departure"),
        null_below(late, 0).alias("trains_late_arrival"),
        guarded_difference(planned, cancelled).alias("trains_ran"),
        F.when(nested, b15).alias("trains_late_15"),
        F.when(nested, b30).alias("trains_late_30"),
        F.when(nested, b60).alias("trains_late_60"),
        null_below(c("retard_moyen_depart"), 0).alias("avg_delay_late_departure"),
        c("retard_moyen_tous_trains_depart").alias("avg_delay_all_departure"),
        null_below(c("retard_moyen_arrivee"), 0).alias("avg_delay_late_arrival"),
        null_below(c("retard_moyen_tous_trains_arrivee"), EARLIEST_ALL_TRAIN_ARRIVAL)
        .alias("avg_delay_all_arrival"),
        *[F.when(has_shares, c(raw)).alias(staged) for raw, staged in CAUSE_COLUMNS.items()],
        c("arrival_comment"),
    ]


def clean_route_months(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and clean raw TGV route rows into the staged columns; columns to ``keep`` pass unchanged.

    Parsing and rules are two projections. The optimizer keeps them apart
    because the rules reuse parsed values, so each text is parsed once.
    """
    return latest.select(*_parsed_columns(), *keep).select(*_rule_columns(), *keep)


def stage_tgv_routes(tgv_feed: DataFrame) -> DataFrame:
    """Latest version of every raw route-month key, typed and cleaned.

    The key is the exact raw text of (date, service, gare_depart, gare_arrivee),
    so a station re-spelled with a trailing space stays a separate row and
    collides with its twin only after trimming; the key checks report that.
    """
    return clean_route_months(latest_versions(tgv_feed, TGV_ROUTE.key))


def stage_route_months(spark: SparkSession, root: str) -> DataFrame:
    """Staged TGV route-months from the feed table under ``root``."""
    return stage_tgv_routes(read_feed(spark, root, TGV_ROUTE))
