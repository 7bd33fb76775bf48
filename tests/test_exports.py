"""Exported files: exact text, final names, empty inputs; entities of saved pages."""

from __future__ import annotations

import datetime as dt

import pytest

from holdscope.plans import feed_jobs
from tests.support import data_dir


@pytest.mark.parametrize("job", ["report_dates", "change_report", "top_gainers", "listing_changes", "top_movers"])
def test_reports_without_a_snapshot_are_empty(spark, tmp_path, job):
    source = data_dir("sf0.001")
    feed = spark.read.parquet(f"{source}/feed_rows.parquet")
    feed.limit(0).write.parquet(str(tmp_path / "feed_rows.parquet"))
    spark.read.parquet(f"{source}/security_list.parquet").write.parquet(str(tmp_path / "security_list.parquet"))
    assert getattr(feed_jobs, job)(spark, str(tmp_path)).count() == 0
