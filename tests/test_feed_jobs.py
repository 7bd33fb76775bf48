"""Feed and name-list jobs against their reference SQL, on clean and on odd tables."""

from __future__ import annotations

import pytest

from holdscope.plans import feed_jobs, feed_sql
from support import compare_rows, data_dir, duck, duck_rows, spark_rows

JOBS = sorted(name[:-4].lower() for name in dir(feed_sql) if name.endswith("_SQL") and not name.startswith("_"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    got = spark_rows(getattr(feed_jobs, name)(spark, folder))
    want = duck_rows(con, getattr(feed_sql, name.upper() + "_SQL"))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def test_every_sql_has_a_job():
    assert all(hasattr(feed_jobs, n) for n in JOBS)
    assert len(JOBS) >= 27


def test_change_report_reads_only_two_files(spark, capsys):
    """The newest-snapshot jobs pass the two newest files' names to the Parquet scan."""
    snap, dates = feed_jobs.snapshot_newest(spark, data_dir("sf0.01"), 2)
    snap.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(file_name" in plan
    assert "SortAggregate" not in plan
    assert dates.count() == 2


def test_snapshot_ignores_row_order_and_partitioning(spark):
    """The same feed rows, shuffled into a different number of partitions, give the same snapshot."""
    from pyspark.sql import functions as F

    from holdscope.operators import snapshot
    from holdscope.sources import feed

    folder = data_dir("odd")
    rows = spark.read.parquet(f"{folder}/feed_rows.parquet")
    shuffled = rows.withColumn("_k", F.rand(11)).repartition(7, "_k").drop("_k")
    a = snapshot.normalize_feed(feed.rows_of_latest_files(rows))
    b = snapshot.normalize_feed(feed.rows_of_latest_files(shuffled))
    assert compare_rows(spark_rows(a), spark_rows(b)) is None
