"""Causes, rarity and consequences of weekly changes, and the versioned store, against plain Python."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from holdscope.operators import signals, versions
from holdscope.plans import feed_jobs, feed_sql
from tests.support import compare_rows, data_dir, duck, spark_rows


@pytest.fixture(scope="module")
def store(spark):
    """Folder, rows by security and date, dates, names, reports and trend of a set of tables."""
    folder = data_dir("odd")
    rows = defaultdict(dict)
    for r in feed_jobs.snapshot_all(spark, folder).collect():
        rows[r["stock_id"], r["date"]][r["level"]] = (r["holders"], r["shares"])
    trend = {(r["stock_id"], r["date"]): r["pct_100"] for r in feed_jobs.concentration_trend(spark, folder).collect()
             if r["pct_100"] is not None}
    names = {r["stock_id"]: r["stock_name"] for r in feed_jobs.security_names(spark, folder).collect()}
    reports = feed_jobs.change_report_all_weeks(spark, folder).collect()
    return folder, rows, sorted({d for _, d in rows}), names, reports, trend


def test_change_drivers(spark, store):
    folder, rows, _, _, reports, _ = store
    want = []
    for r in reports:
        now, before = rows[r["stock_id"], r["date"]], rows.get((r["stock_id"], r["prev_date"]), {})
        t, t0 = now.get(17, (None, None))[1], before.get(17, (None, None))[1]
        for tier, first in ((100, 10), (400, 12), (1000, 15)):
            if r[f"diff_{tier}"] is None:
                continue
            held = [[x[k] for k in range(first, 16) if k in x] for x in (now, before)]
            effects = (None,) * 3
            if t and t0 and not any(None in pair for side in held for pair in side):
                (h, s), (h0, s0) = ([sum(pair[i] for pair in side) for i in (0, 1)] for side in held)
                came = (h - h0) * s0 / h0 if h0 else s - s0
                effects = (100 * came / t, 100 * (s - h * s0 / h0) / t if h0 else 0.0, 100 * (s0 / t - s0 / t0))
                assert sum(effects) == pytest.approx(r[f"diff_{tier}"], abs=1e-9)
            want.append((r["date"], r["stock_id"], tier, r["prev_date"], r["stock_name"], r[f"diff_{tier}"], *effects))
    assert want and compare_rows(spark_rows(feed_jobs.change_drivers(spark, folder)), want) is None


def test_unusual_moves(spark, store):
    folder, _, weeks, names, _, trend = store
    want = []
    for code, name in names.items():
        steps = {n: trend[code, weeks[n]] - trend[code, weeks[n - 1]] for n in range(1, len(weeks))
                 if (code, weeks[n]) in trend and (code, weeks[n - 1]) in trend}
        for n, change in steps.items():
            past = [steps[k] for k in range(n - 26, n) if k in steps]
            if len(past) >= 13:
                usual = statistics.median(past)
                spread = statistics.median(abs(x - usual) for x in past)
                if abs(change - usual) > max(5 * spread, 1e-9):
                    want.append((weeks[n], code, name, change, usual, spread,
                                 (change - usual) / spread if spread >= 1e-9 else None))
    assert want and compare_rows(spark_rows(feed_jobs.unusual_moves(spark, folder)), want) is None


def test_report_backtest(spark, store):
    folder, _, weeks, _, reports, trend = store
    want = []
    for day in sorted({r["date"] for r in reports}):
        for horizon in (1, 4, 12):
            n = weeks.index(day) + horizon
            if n >= len(weeks):
                continue
            later = [(r["rank"], trend[r["stock_id"], weeks[n]] - trend[r["stock_id"], day]) for r in reports
                     if r["date"] == day and (r["stock_id"], day) in trend and (r["stock_id"], weeks[n]) in trend]
            top = [x for rank, x in later if rank <= 20]
            a, b = (statistics.fmean(x) if x else None for x in (top, [x for _, x in later]))
            want.append((day, horizon, weeks[n], len(top), a, len(later), b, None if a is None else a - b))
    assert want and compare_rows(spark_rows(feed_jobs.report_backtest(spark, folder)), want) is None


def test_versions_give_the_store_at_any_moment(spark, store, tmp_path):
    folder = store[0]
    path = str(tmp_path / "versions")
    got = feed_jobs.snapshot_versions(spark, folder, path)
    rows = got.collect()
    assert len({(*r[:3], r["valid_from"]) for r in rows}) == len(rows)
    assert compare_rows([tuple(r[:6]) for r in rows if r["valid_to"] is None],
                        spark_rows(feed_jobs.snapshot_all(spark, folder))) is None
    # Versions that follow each other at once differ.
    after = {(*r[:3], r["valid_from"]): r[3:6] for r in rows}
    assert not [r for r in rows if after.get((*r[:3], r["valid_to"])) == r[3:6]]
    # Moments at which a value was corrected, and the ones just before them.
    con = duck(folder)
    moments = sorted({r["valid_to"] for r in rows if r["valid_to"]})
    assert moments
    for moment in {moments[0], moments[len(moments) // 2], moments[-1]}:
        con.execute("CREATE OR REPLACE VIEW feed_rows AS SELECT * FROM read_parquet("
                    f"'{folder}/feed_rows.parquet') WHERE landed_at <= TIMESTAMP '{moment}'")
        want = con.execute(feed_sql.FEED_TO_SNAPSHOT_SQL).fetchall()
        assert compare_rows(spark_rows(versions.read_as_of(spark, path, moment)), want) is None


def test_medians_are_worked_out_once(spark):
    """Filters and scores use the medians again without sorting again (made-up series)."""
    trend = spark.createDataFrame([("1", "2026-01-02", 5.0)], "stock_id string, date string, pct_100 double").selectExpr(
        "stock_id", "date(date) date", "pct_100")
    names = spark.createDataFrame([("1", "one")], "stock_id string, stock_name string")
    plan = signals.unusual_moves(trend, trend.select("date"), names)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_sort(") + plan.count("sort_array(") == 2
