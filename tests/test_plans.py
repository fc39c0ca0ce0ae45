"""Physical plans: shuffles, broadcasts, pruning and no Python on the hot paths."""

from __future__ import annotations

from railpunct.plans import metrics, quality
from railpunct.plans.staging import stage_route_months


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def initial_plan(df) -> str:
    # The plan before adaptive execution re-plans it at run time.
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_dedups_before_the_key_shuffle_and_runs_no_python(spark, smallest):
    plan = initial_plan(stage_route_months(spark, smallest))
    # Copies collapse in a partial hash aggregate over integer file ranks; only
    # distinct versions are then shuffled by key for the latest-version window.
    assert "partial_min(file_rank" in plan
    assert "SortAggregate" not in plan
    assert "Exchange hashpartitioning(date#" in plan
    assert "Python" not in plan


def test_monthly_rate_is_one_staging_shuffle_and_one_partial_aggregate(spark, smallest):
    plan = initial_plan(metrics.punctuality_by_month_service(spark, smallest))
    assert "Exchange hashpartitioning(month_start" in plan
    assert "partial_sum" in plan


def test_row_checks_share_one_scan_per_table(spark, smallest):
    raw = quality.RawTables(spark, smallest)
    parts = quality._row_check_counts(raw)
    for part in parts:
        assert initial_plan(part).count("FileScan parquet") == 1


def test_distinct_sketch_skips_the_row_dedup_shuffle(spark, smallest):
    plan = initial_plan(quality.approx_distinct_profile(spark, smallest))
    assert "approx_count_distinct" in plan
    # Only the per-column sketch merge shuffles; no distinct over whole rows.
    assert plan.count("Exchange hashpartitioning") == 1
