"""Finding history and row counts between files, against rows worked out by hand."""

from __future__ import annotations

from railpunct.plans.findings import finding_runs
from railpunct.sources.feeds import INTERCITES_ROUTE, TGV_NATIONAL, TGV_ROUTE
from tests.test_rules import feed_rows, tgv

FILES = [f"tgv-route-punctuality/2026-0{i}-01.csv" for i in range(1, 6)]


def test_findings_open_close_and_come_back(spark):
    # Made up: per file, the planned trains of one route-month. Null stands for a file without it.
    planned = {"2021-01": ["0", "0", "5", "0", "0"], "2021-02": ["0", None, "0", "5", "5"], "2021-03": [None, "-1", "-1", None, "5"]}
    rows = [tgv(date=date, file=file, nb_train_prevu=n) for date, values in planned.items() for file, n in zip(FILES, values) if n]
    rows.append(tgv(date="2021-01", file=FILES[0], nb_train_prevu="5"))  # a second row for the same month
    found = {(r.check_no, r.date, r.opened_file[-9:-7], r.closed_file and r.closed_file[-9:-7], r.outcome, r.action) for r in finding_runs(TGV_ROUTE, feed_rows(spark, rows)).collect()}
    assert found == {
        (4, "2021-01", "01", "03", "corrected", "Fix"), (4, "2021-01", "04", None, "open", "Fix"),
        (4, "2021-02", "01", "02", "dropped", "Fix"), (4, "2021-02", "03", "04", "corrected", "Fix"),
        (5, "2021-03", "02", "04", "dropped", "Fix"),
    }


def test_findings_name_their_series_and_action(spark):
    rows = [{"snapshot_file": FILES[0], "date": "2021-01", "depart": "LYON-PART-DIEU", "arrivee": "NICE", "taux_de_regularite": "101"}]
    found = {(r.check_no, r.table_name, r.series, r.action) for r in finding_runs(INTERCITES_ROUTE, feed_rows(spark, rows, INTERCITES_ROUTE)).collect()}
    assert found == {(23, "intercites_route_monthly", "LYON-PART-DIEU → NICE", "Fix"), (27, "intercites_route_monthly", "LYON-PART-DIEU → NICE", "Test")}
    rows = [{"snapshot_file": FILES[0], "date": "2021-01", "regularite_composite": "-1"}]
    assert [(r.check_no, r.series) for r in finding_runs(TGV_NATIONAL, feed_rows(spark, rows, TGV_NATIONAL)).collect()] == [(29, "all")]
