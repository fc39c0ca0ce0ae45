"""The six monthly punctuality feeds and three lookups: names, columns, keys, readers.

A feed table holds the rows of every snapshot export of one dataset, all as
text, plus ``snapshot_file`` (``<dataset>/<YYYY-MM-DD>.csv``) naming the export
a row came from. Lookups are small typed tables. Readers take the folder that
holds the tables as an argument and declare every schema; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SNAPSHOT_FILE = "snapshot_file"


@dataclass(frozen=True)
class Feed:
    """One snapshot feed: its dataset folder, table name, columns and series key."""

    dataset: str
    table: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    rate_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        """All-text schema of the feed columns, in export order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Six cause-share columns of the TGV route feed, in export order.
TGV_CAUSE_COLUMNS = (
    "prct_cause_externe",
    "prct_cause_infra",
    "prct_cause_gestion_trafic",
    "prct_cause_materiel_roulant",
    "prct_cause_gestion_gare",
    "prct_cause_prise_en_charge_voyageurs",
)

# Seven train counts of the TGV route feed.
TGV_COUNT_COLUMNS = (
    "nb_train_prevu",
    "nb_annulation",
    "nb_train_depart_retard",
    "nb_train_retard_arrivee",
    "nb_train_retard_sup_15",
    "nb_train_retard_sup_30",
    "nb_train_retard_sup_60",
)

TGV_ROUTE = Feed(
    dataset="tgv-route-punctuality",
    table="tgv_route_monthly",
    columns=(
        "date", "service", "gare_depart", "gare_arrivee", "duree_moyenne",
        *TGV_COUNT_COLUMNS,
        "retard_moyen_depart", "retard_moyen_tous_trains_depart",
        "retard_moyen_arrivee", "retard_moyen_tous_trains_arrivee",
        "retard_moyen_trains_retard_sup15",
        *TGV_CAUSE_COLUMNS,
        "commentaires_retard_arrivee", "commentaires_annulation", "commentaires_retard_depart",
    ),
    key=("date", "service", "gare_depart", "gare_arrivee"),
    rate_columns=TGV_CAUSE_COLUMNS,
)

TER_REGION = Feed(
    dataset="ter-region-regularity",
    table="ter_region_monthly",
    columns=(
        "date", "region", "nombre_de_trains_programmes", "nombre_de_trains_ayant_circule",
        "nombre_de_trains_annules", "nombre_de_trains_en_retard_a_l_arrivee",
        "taux_de_regularite", "nombre_de_trains_a_l_heure_par_train_en_retard", "commentaires",
    ),
    key=("date", "region"),
    rate_columns=("taux_de_regularite",),
)

TRANSILIEN_LINE = Feed(
    dataset="suburban-line-punctuality",
    table="transilien_line_monthly",
    columns=(
        "date", "ligne", "nom_ligne", "taux_de_ponctualite",
        "nombre_de_voyageurs_a_l_heure_pour_un_voyageur_en_retard",
    ),
    key=("date", "ligne"),
    rate_columns=("taux_de_ponctualite",),
)

INTERCITES_ROUTE = Feed(
    dataset="intercity-route-regularity",
    table="intercites_route_monthly",
    columns=(
        "date", "depart", "arrivee", "nombre_de_trains_programmes",
        "nombre_de_trains_ayant_circule", "nombre_de_trains_annules",
        "nombre_de_trains_en_retard_a_l_arrivee", "taux_de_regularite",
        "nombre_de_trains_a_l_heure_par_train_en_retard", "commentaires",
    ),
    key=("date", "depart", "arrivee"),
    rate_columns=("taux_de_regularite",),
)

TGV_AXIS = Feed(
    dataset="tgv-axis-regularity",
    table="tgv_axis_monthly",
    columns=("date", "axe", "regularite_composite", "ponctualite_origine"),
    key=("date", "axe"),
    rate_columns=("regularite_composite", "ponctualite_origine"),
)

TGV_NATIONAL = Feed(
    dataset="tgv-national-regularity",
    table="tgv_national_monthly",
    columns=("date", "regularite_composite", "ponctualite_origine", "nombre_de_trains_programmes"),
    key=("date",),
    rate_columns=("regularite_composite", "ponctualite_origine"),
)

FEEDS: tuple[Feed, ...] = (
    TGV_ROUTE, TER_REGION, TRANSILIEN_LINE, INTERCITES_ROUTE, TGV_AXIS, TGV_NATIONAL,
)
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}
FEEDS_BY_DATASET = {f.dataset: f for f in FEEDS}

DELAY_CAUSES_SCHEMA = T.StructType([
    T.StructField("cause_key", T.StringType(), True),
    T.StructField("source_column", T.StringType(), True),
    T.StructField("cause_label_fr", T.StringType(), True),
    T.StructField("cause_label_en", T.StringType(), True),
    T.StructField("sort_order", T.IntegerType(), True),
])
FOREIGN_STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
])
DISRUPTED_MONTHS_SCHEMA = T.StructType([
    T.StructField("month_start", T.DateType(), True),
    T.StructField("disruption", T.StringType(), True),
])
LOOKUP_SCHEMAS = {
    "delay_causes": DELAY_CAUSES_SCHEMA,
    "foreign_stations": FOREIGN_STATIONS_SCHEMA,
    "disrupted_months": DISRUPTED_MONTHS_SCHEMA,
    "region_successors": T.StructType([T.StructField("old_region", T.StringType()), T.StructField("new_region", T.StringType())]),
}


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, feed: Feed | str) -> DataFrame:
    """Read a feed table (``snapshot_file`` plus the feed columns, all text)."""
    feed = FEEDS_BY_TABLE[feed] if isinstance(feed, str) else feed
    schema = T.StructType(
        [T.StructField(SNAPSHOT_FILE, T.StringType(), True), *feed.schema.fields]
    )
    return spark.read.schema(schema).parquet(_table_path(root, feed.table))


def read_lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the lookups with its declared schema."""
    return spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(_table_path(root, name))


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup kept as a comma-separated file with a header, with its declared schema."""
    return (
        spark.read.schema(LOOKUP_SCHEMAS[name])
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def feed_columns(df: DataFrame) -> list[str]:
    """The feed columns of a feed DataFrame: every column but ``snapshot_file``."""
    return [c for c in df.columns if c != SNAPSHOT_FILE]
