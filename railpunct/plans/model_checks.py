"""The model's data assertions on staged rows, intermediate tables, lookups and marts.

Forty assertions guard the star schema. Each one is a violations DataFrame
from ``railpunct.operators.assertions``; the summary counts and grades them
in one plan, where the shared staging subplan is computed once and reused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpunct.operators.assertions import (
    accepted_range,
    accepted_values,
    grade,
    not_null,
    part_within_total,
    relationships,
    shares_sum_to,
    unique,
    unique_combination,
    violation_count,
)
from railpunct.plans.star import StarInputs
from railpunct.session import materialize

SERVICES = ("National", "International")
STAGED_KEY = ("month_start", "service", "origin_station", "destination_station")

# Cause shares of one punctuality key may miss 100 by this many points.
SHARE_SUM_TOLERANCE = 0.5
# The share-sum assertion warns above 0 violations and fails above this many.
SHARE_SUM_FAIL_ABOVE = 5


class Models:
    """Every model the assertions read, built from one staging."""

    def __init__(self, spark: SparkSession, root: str):
        star = StarInputs(spark, root)
        # Every model derives from the staged rows; write them once so the
        # many assertion branches read a short lineage instead of re-staging.
        star.staged = materialize(star.staged)
        self.tables = {
            "stage_route_months": star.staged,
            "route_spans": star.route_spans(),
            "cause_shares_long": star.causes_long(),
            "dim_date": star.dim_date(),
            "dim_route": star.dim_route(),
            "dim_delay_cause": star.dim_delay_cause(),
            "fact_punctuality": star.fact_punctuality(),
            "fact_delay_cause": star.fact_delay_cause(),
            "delay_causes": star.delay_causes,
            "foreign_stations": star.foreign_stations,
            "disrupted_months": star.disrupted_months,
        }

    @classmethod
    def from_frames(cls, tables: dict[str, DataFrame]) -> "Models":
        """Models given as DataFrames, for instance a build read back from its files."""
        models = cls.__new__(cls)
        models.tables = dict(tables)
        return models

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


# (model, column) pairs that must hold no nulls.
NOT_NULL_COLUMNS = (
    ("stage_route_months", "month_start"),
    ("stage_route_months", "origin_station"),
    ("stage_route_months", "destination_station"),
    ("route_spans", "route_key"),
    ("fact_punctuality", "punctuality_key"),
    ("fact_punctuality", "month_start"),
    ("fact_punctuality", "route_key"),
    ("fact_punctuality", "trains_planned"),
    ("fact_delay_cause", "punctuality_key"),
    ("fact_delay_cause", "cause_key"),
    ("dim_route", "route_key"),
    ("dim_date", "month_start"),
    ("dim_delay_cause", "cause_key"),
    ("delay_causes", "cause_key"),
    ("foreign_stations", "station"),
    ("disrupted_months", "month_start"),
)

# (model, column) pairs whose non-null values must be unique.
UNIQUE_COLUMNS = (
    ("route_spans", "route_key"),
    ("dim_route", "route_key"),
    ("fact_punctuality", "punctuality_key"),
    ("dim_date", "month_start"),
    ("dim_delay_cause", "cause_key"),
    ("delay_causes", "cause_key"),
    ("foreign_stations", "station"),
    ("disrupted_months", "month_start"),
)

# (model, columns) whose combinations must be unique.
UNIQUE_COMBINATIONS = (
    ("stage_route_months", STAGED_KEY),
    ("cause_shares_long", (*STAGED_KEY, "cause_key")),
    ("fact_delay_cause", ("punctuality_key", "cause_key")),
)

# (model, column, lower bound, upper bound), inclusive; nulls pass.
RANGES = (
    ("stage_route_months", "trains_ran", 0, None),
    ("stage_route_months", "avg_delay_all_arrival", -15, None),
    ("fact_punctuality", "trains_planned", 0, None),
    ("fact_punctuality", "trains_on_time", 0, None),
    ("fact_delay_cause", "cause_share_pct", 0, 100),
)

# (child, column, parent, field).
RELATIONSHIPS = (
    ("fact_punctuality", "month_start", "dim_date", "month_start"),
    ("fact_punctuality", "route_key", "dim_route", "route_key"),
    ("fact_delay_cause", "punctuality_key", "fact_punctuality", "punctuality_key"),
    ("fact_delay_cause", "cause_key", "dim_delay_cause", "cause_key"),
)


def _name(kind: str, model: str, columns: tuple[str, ...] | str) -> str:
    cols = columns if isinstance(columns, str) else ",".join(columns)
    return f"{kind}:{model}:{cols}"


def assertion_violations(models: Models) -> list[tuple[str, DataFrame, bool]]:
    """Every assertion as (name, violations, is the share-sum assertion)."""
    out: list[tuple[str, DataFrame, bool]] = []
    for model, cols in UNIQUE_COMBINATIONS:
        out.append((_name("unique_combination", model, cols),
                    unique_combination(models[model], cols), False))
    for model, col in UNIQUE_COLUMNS:
        out.append((_name("unique", model, col), unique(models[model], col), False))
    for model, col in NOT_NULL_COLUMNS:
        out.append((_name("not_null", model, col), not_null(models[model], col), False))
    for model in ("stage_route_months", "dim_route"):
        out.append((_name("accepted_values", model, "service"),
                    accepted_values(models[model], "service", SERVICES), False))
    for model, col, lo, hi in RANGES:
        out.append((_name("accepted_range", model, col),
                    accepted_range(models[model], col, lo, hi), False))
    for child, col, parent, field in RELATIONSHIPS:
        out.append((_name("relationships", child, col),
                    relationships(models[child], col, models[parent], field), False))
    out.append((_name("shares_sum", "fact_delay_cause", ("punctuality_key", "cause_share_pct")),
                shares_sum_to(models["fact_delay_cause"], "punctuality_key", "cause_share_pct",
                              100.0, SHARE_SUM_TOLERANCE), True))
    out.append((_name("late_within_ran", "stage_route_months",
                      ("trains_late_arrival", "trains_ran")),
                part_within_total(models["stage_route_months"], "trains_late_arrival",
                                  "trains_ran"), False))
    return out


def summarize(assertions: list[tuple[str, DataFrame, bool]]) -> DataFrame:
    """Violation count and status of every assertion, as one DataFrame."""
    rows = []
    for name, violations, is_share_sum in assertions:
        counted = violation_count(name, violations)
        status = (grade(F.col("violations"), warn_above=0, fail_above=SHARE_SUM_FAIL_ABOVE)
                  if is_share_sum else grade(F.col("violations")))
        rows.append(counted.withColumn("status", status))
    return reduce(DataFrame.unionByName, rows)


def _row_predicates(models: Models) -> dict[str, list[tuple[str, F.Column]]]:
    """Assertions that flag single rows, by model: (name, predicate of a violating row)."""
    out: dict[str, list[tuple[str, F.Column]]] = {}
    for model, col in NOT_NULL_COLUMNS:
        out.setdefault(model, []).append((_name("not_null", model, col), F.col(col).isNull()))
    for model, col, lo, hi in RANGES:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(col) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(col) > F.lit(hi))
        out.setdefault(model, []).append((_name("accepted_range", model, col), bad))
    out.setdefault("stage_route_months", []).append((
        _name("late_within_ran", "stage_route_months", ("trains_late_arrival", "trains_ran")),
        F.col("trains_late_arrival") > F.coalesce(F.col("trains_ran"), F.lit(0))))
    return out


def fast_summary(models: Models) -> DataFrame:
    """The same summary with every row-level assertion of a model in one shared scan."""
    row_level = _row_predicates(models)
    names = {name for preds in row_level.values() for name, _ in preds}
    parts = []
    for model, preds in row_level.items():
        counts = models[model].agg(*[F.count_if(p).alias(f"a{i}") for i, (_, p) in enumerate(preds)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("assertion"), F.col(f"a{i}").alias("violations"))
            for i, (name, _) in enumerate(preds)
        ])).alias("a")).select("a.assertion", "a.violations")
                     .withColumn("status", grade(F.col("violations"))))
    rest = [a for a in assertion_violations(models) if a[0] not in names]
    return reduce(DataFrame.unionByName, [*parts, summarize(rest)])


def assertion_summary(spark: SparkSession, root: str) -> DataFrame:
    """The forty assertions with their violation counts and pass, warn or fail."""
    return fast_summary(Models(spark, root))


def cause_share_sum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality keys whose cause shares miss 100 by more than half a point."""
    facts = StarInputs(spark, root).fact_delay_cause()
    return shares_sum_to(facts, "punctuality_key", "cause_share_pct", 100.0, SHARE_SUM_TOLERANCE)


def late_exceeds_ran(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with more late arrivals than trains that ran (missing ran read as 0)."""
    staged = StarInputs(spark, root).staged
    return part_within_total(staged, "trains_late_arrival", "trains_ran").select(
        *STAGED_KEY, "trains_late_arrival", "trains_ran"
    )


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose foreign key has no parent, per relationship."""
    models = Models(spark, root)
    return reduce(DataFrame.unionByName, [
        relationships(models[child], col, models[parent], field)
        .agg(F.count(F.lit(1)).alias("orphans"))
        .select(F.lit(f"{child}.{col}").alias("relationship"), "orphans")
        for child, col, parent, field in RELATIONSHIPS
    ])


def _as_text(df: DataFrame, col: str) -> F.Column:
    if dict(df.dtypes)[col] == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return F.col(col).cast("string")


def key_uniqueness_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row in the staged table, spans and both facts."""
    models = Models(spark, root)
    keys = (
        ("staged", "stage_route_months", STAGED_KEY, True),
        ("route", "route_spans", ("route_key",), False),
        ("punctuality", "fact_punctuality", ("punctuality_key",), False),
        ("cause_fact", "fact_delay_cause", ("punctuality_key", "cause_key"), True),
    )
    parts = []
    for key_name, model, cols, combination in keys:
        df = models[model]
        dup = (unique_combination(df, cols) if combination else unique(df, cols[0]))
        parts.append(dup.select(
            F.lit(key_name).alias("key_name"),
            F.array(*[_as_text(dup, c) for c in cols]).alias("key_parts"),
            "occurrences",
        ))
    return reduce(DataFrame.unionByName, parts)


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside each declared value range, per range."""
    models = Models(spark, root)
    return reduce(DataFrame.unionByName, [
        violation_count(f"{model}.{col}", accepted_range(models[model], col, lo, hi))
        for model, col, lo, hi in RANGES
    ])


def service_value_violations(spark: SparkSession, root: str) -> DataFrame:
    """Service values other than National and International, in staging and routes."""
    models = Models(spark, root)
    return reduce(DataFrame.unionByName, [
        accepted_values(models[model], "service", SERVICES).select(
            F.lit(model).alias("model"), "service", "row_count")
        for model in ("stage_route_months", "dim_route")
    ])


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each column the model declares never null."""
    models = Models(spark, root)
    return reduce(DataFrame.unionByName, [
        models[model].agg(F.count_if(F.col(col).isNull()).alias("nulls"))
        .select(F.lit(f"{model}.{col}").alias("assertion"), "nulls")
        for model, col in NOT_NULL_COLUMNS
    ])


# DuckDB references over the star schema's common table expressions.
def _model_sql_name(model: str) -> str:
    # Staging is the ``staged`` expression; everything else keeps its name.
    return {"stage_route_months": "staged", "cause_shares_long": "causes_long"}.get(model, model)


def _assertion_sql() -> list[tuple[str, str]]:
    m = _model_sql_name
    out = []
    for model, cols in UNIQUE_COMBINATIONS:
        out.append((_name("unique_combination", model, cols),
                    f"SELECT count(*) FROM (SELECT 1 FROM {m(model)} GROUP BY {', '.join(cols)} "
                    f"HAVING count(*) > 1)"))
    for model, col in UNIQUE_COLUMNS:
        out.append((_name("unique", model, col),
                    f"SELECT count(*) FROM (SELECT 1 FROM {m(model)} WHERE {col} IS NOT NULL "
                    f"GROUP BY {col} HAVING count(*) > 1)"))
    for model, col in NOT_NULL_COLUMNS:
        out.append((_name("not_null", model, col),
                    f"SELECT count(*) FROM {m(model)} WHERE {col} IS NULL"))
    for model in ("stage_route_months", "dim_route"):
        out.append((_name("accepted_values", model, "service"),
                    f"SELECT count(DISTINCT service) FROM {m(model)} WHERE service IS NOT NULL "
                    f"AND service NOT IN ('National', 'International')"))
    for model, col, lo, hi in RANGES:
        bad = " OR ".join(x for x in (
            f"{col} < {lo}" if lo is not None else "", f"{col} > {hi}" if hi is not None else ""
        ) if x)
        out.append((_name("accepted_range", model, col),
                    f"SELECT count(*) FROM {m(model)} WHERE {bad}"))
    for child, col, parent, field in RELATIONSHIPS:
        out.append((_name("relationships", child, col),
                    f"SELECT count(*) FROM {m(child)} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {m(parent)} p WHERE p.{field} = c.{col})"))
    out.append((_name("shares_sum", "fact_delay_cause", ("punctuality_key", "cause_share_pct")),
                "SELECT count(*) FROM (SELECT punctuality_key FROM fact_delay_cause "
                f"GROUP BY punctuality_key HAVING abs(sum(cause_share_pct) - 100) > "
                f"{SHARE_SUM_TOLERANCE})"))
    out.append((_name("late_within_ran", "stage_route_months",
                      ("trains_late_arrival", "trains_ran")),
                "SELECT count(*) FROM staged WHERE trains_late_arrival > coalesce(trains_ran, 0)"))
    return out


def _assertion_summary_sql() -> str:
    from railpunct.plans.star import star_sql

    rows = []
    for name, count_sql in _assertion_sql():
        if name.startswith("shares_sum:"):
            status = (f"CASE WHEN v > {SHARE_SUM_FAIL_ABOVE} THEN 'fail' WHEN v > 0 THEN 'warn' "
                      "ELSE 'pass' END")
        else:
            status = "CASE WHEN v > 0 THEN 'fail' ELSE 'pass' END"
        rows.append(f"SELECT '{name}' AS assertion, v AS violations, {status} AS status "
                    f"FROM ({count_sql}) t(v)")
    return star_sql(" UNION ALL ".join(rows))


ASSERTION_SUMMARY_SQL = _assertion_summary_sql()


def _star(select: str) -> str:
    from railpunct.plans.star import star_sql
    return star_sql(select)


CAUSE_SHARE_SUM_VIOLATIONS_SQL = _star(f"""
SELECT punctuality_key, sum(cause_share_pct) AS share_sum FROM fact_delay_cause
GROUP BY punctuality_key HAVING abs(sum(cause_share_pct) - 100) > {SHARE_SUM_TOLERANCE}""")

LATE_EXCEEDS_RAN_SQL = _star("""
SELECT month_start, service, origin_station, destination_station, trains_late_arrival, trains_ran
FROM staged WHERE trains_late_arrival > coalesce(trains_ran, 0)""")

ORPHAN_KEYS_SQL = _star(" UNION ALL ".join(
    f"SELECT '{child}.{col}' AS relationship, count(*) AS orphans FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{col})"
    for child, col, parent, field in RELATIONSHIPS
))

KEY_UNIQUENESS_VIOLATIONS_SQL = _star("""
SELECT 'staged' AS key_name,
       [strftime(month_start, '%Y-%m-%d'), service, origin_station, destination_station] AS key_parts,
       count(*) AS occurrences
FROM staged GROUP BY month_start, service, origin_station, destination_station HAVING count(*) > 1
UNION ALL
SELECT 'route', [route_key], count(*) FROM route_spans WHERE route_key IS NOT NULL
GROUP BY route_key HAVING count(*) > 1
UNION ALL
SELECT 'punctuality', [punctuality_key], count(*) FROM fact_punctuality
WHERE punctuality_key IS NOT NULL GROUP BY punctuality_key HAVING count(*) > 1
UNION ALL
SELECT 'cause_fact', [punctuality_key, cause_key], count(*) FROM fact_delay_cause
GROUP BY punctuality_key, cause_key HAVING count(*) > 1""")


def _range_violations_sql() -> str:
    parts = []
    for model, col, lo, hi in RANGES:
        bad = " OR ".join(x for x in (
            f"{col} < {lo}" if lo is not None else "", f"{col} > {hi}" if hi is not None else ""
        ) if x)
        parts.append(f"SELECT '{model}.{col}' AS assertion, count(*) AS violations "
                     f"FROM {_model_sql_name(model)} WHERE {bad}")
    return _star(" UNION ALL ".join(parts))


RANGE_VIOLATIONS_SQL = _range_violations_sql()

SERVICE_VALUE_VIOLATIONS_SQL = _star(" UNION ALL ".join(
    f"SELECT '{model}' AS model, service, count(*) AS row_count FROM {_model_sql_name(model)} "
    f"WHERE service IS NOT NULL AND service NOT IN ('National', 'International') GROUP BY service"
    for model in ("stage_route_months", "dim_route")
))

NOT_NULL_VIOLATIONS_SQL = _star(" UNION ALL ".join(
    f"SELECT '{model}.{col}' AS assertion, count(*) FILTER (WHERE {col} IS NULL) AS nulls "
    f"FROM {_model_sql_name(model)}"
    for model, col in NOT_NULL_COLUMNS
))
