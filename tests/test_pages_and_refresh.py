"""Saved pages and the incremental history refresh against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

import bruteforce as ref
from holdscope.plans import feed_sql, history_jobs
from support import compare_rows, data_dir, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def raw(folder):
    p = duckdb.sql(f"SELECT page_id, stock_id, query_date, fetched_at, html FROM '{folder}/history_pages.parquet'"
                   ).fetchall()
    files = duckdb.sql(f"SELECT path, written_at, content FROM '{folder}/history_files.parquet'").fetchall()
    return p, ref.load(files)[0]


def _ref_page_rows(p):
    return ref.page_rows([(r[0], r[1], r[2], r[4]) for r in p])


def _num(text, whole):
    return ref._num(text, whole)


def _expected_refresh(p, stored_rows, incremental=True):
    main = [r for r in stored_rows if ref.in_main(r["path"]) and r["date"] is not None]
    stored_pairs = {(r["stock_id"], r["date"]) for r in main}
    newest = max(p, key=lambda r: (r[3], r[0]))
    offered = sorted({d for pid, d in ref.page_dates([(newest[0], newest[1], newest[2], newest[4])])})
    codes = {r[1] for r in p}
    missing = {(c, d) for c in codes for d in offered if (c, d) not in stored_pairs}
    fetched = {r[0]: r[3] for r in p}
    best = {}
    for r in main:
        k = (r["stock_id"], r["date"], r["band_label"])
        order = (0, dt.datetime(1900, 1, 1), -1, r["line_no"], r["path"])
        if k not in best or order > best[k][0]:
            best[k] = (order, (r["seq"], r["holders"], r["shares"], r["pct"], "stored"))
    for r in _ref_page_rows(p):
        if incremental and (r["stock_id"], r["date"]) not in missing:
            continue
        k = (r["stock_id"], r["date"], r["band_label"])
        order = (1, fetched[r["page_id"]], r["page_id"], r["row_no"], "")
        vals = (_num(r["seq"], True), _num(r["holders"], True), _num(r["shares"], True), _num(r["pct"], False),
                "page")
        if k not in best or order > best[k][0]:
            best[k] = (order, vals)
    return missing, [(*k, *v) for k, (_, v) in best.items()]


def test_missing_and_refresh(spark, folder, raw):
    p, stored_rows = raw
    missing, want = _expected_refresh(p, stored_rows)
    assert compare_rows(spark_rows(history_jobs.missing_history(spark, folder)), list(missing)) is None
    got = spark_rows(history_jobs.history_refresh(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)
    _, want_full = _expected_refresh(p, stored_rows, incremental=False)
    got = spark_rows(history_jobs.history_full_refetch(spark, folder))
    assert compare_rows(got, want_full) is None, compare_rows(got, want_full)


def _metric_rows(rows):
    return [(*k, *(v for name, v in m.items() if name != "raw")) for k, m in ref.metrics(rows).items()]


def test_watchlist_and_refreshed_metrics(spark, folder, raw):
    p, stored_rows = raw
    watch = {r[1] for r in duck_rows(duck(folder), feed_sql.WATCHLIST_CODES_SQL)}
    main = [r for r in stored_rows if ref.in_main(r["path"]) and r["date"] is not None]
    want = _metric_rows([r for r in main if r["stock_id"] in watch])
    got = spark_rows(history_jobs.watchlist_metrics(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)

    refreshed = _expected_refresh(p, stored_rows)[1]
    got = spark_rows(history_jobs.watchlist_history_refresh(spark, folder))
    want = [r for r in refreshed if r[0] in watch]
    assert compare_rows(got, want) is None, compare_rows(got, want)

    names = ("stock_id", "date", "band_label", "seq", "holders", "shares", "pct")
    want = _metric_rows([dict(zip(names, r)) for r in refreshed])
    got = spark_rows(history_jobs.refreshed_history_metrics(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def test_export_roundtrip_keeps_codes(spark, folder):
    got = spark_rows(history_jobs.history_export_roundtrip(spark, folder))
    want = spark_rows(history_jobs.refresh_frame(spark, folder).drop("source"))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def test_band_label_profile(spark, folder, raw):
    p, stored_rows = raw
    labels = Counter([r["band_label"] for r in stored_rows] + [r["band_label"] for r in _ref_page_rows(p)])
    want = [(lab, ref.lower_bound(lab), ref.is_summary(lab), n) for lab, n in labels.items()]
    got = spark_rows(history_jobs.band_label_profile(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)
