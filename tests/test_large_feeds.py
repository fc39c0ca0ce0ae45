"""Plans over feeds too large to broadcast: rows never meet by file, of which there are few."""

from __future__ import annotations

import pytest

from railpunct.operators.versions import FIRST_FILE, newest_versions
from railpunct.sources.feeds import TGV_ROUTE, read_feed


@pytest.fixture()
def large_feed(spark, smallest):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield read_feed(spark, smallest, TGV_ROUTE)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")



def test_newest_of_known_versions_moves_only_what_is_read(spark, scratch):
    columns = {FIRST_FILE: "a", "_row_hash": "b", "date": "2026-01", "trains": "1", "comment": "none"}
    spark.createDataFrame([tuple(columns.values())], [*columns]).write.parquet(f"{scratch}/versions")
    newest = newest_versions(spark.read.parquet(f"{scratch}/versions"), ["date"]).select("trains")
    assert "comment" not in newest._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in newest.collect()] == [("1",)]
