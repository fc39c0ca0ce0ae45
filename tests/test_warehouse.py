"""Mart builds: publish on success, keep the previous build readable on failure."""

from __future__ import annotations

import os

import pytest


def test_quality_report_is_written_with_the_profile(spark, smallest, scratch):
    from railpunct.plans import quality
    from tests.reference import assert_same_rows, rows_of

    folder = os.path.join(scratch, "quality")
    written = quality.publish_quality_report(spark, smallest, folder)
    assert_same_rows(rows_of(written), rows_of(quality.quality_report(spark, smallest)))
    assert spark.read.parquet(os.path.join(folder, "table_profile")).count() == 6
