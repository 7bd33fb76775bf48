"""History files: loading, metrics and audits against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as ref
from holdscope.operators import history
from holdscope.plans import history_jobs
from holdscope.sources import history_files
from support import compare_rows, data_dir, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def reference(folder):
    import duckdb

    files = duckdb.sql(f"SELECT path, written_at, content FROM '{folder}/history_files.parquet'").fetchall()
    return ref.load(files)


def _main(rows):
    return [r for r in rows if ref.in_main(r["path"]) and r["date"] is not None]


def test_history_load(spark, folder, reference):
    rows, _, _ = reference
    want = [tuple(r[c] for c in history_files.LOADED_COLUMNS) for r in rows]
    got = spark_rows(history_jobs.history_load(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def test_quarantine_and_profile(spark, folder, reference):
    _, problems, profiles = reference
    got = spark_rows(history_jobs.history_quarantine(spark, folder))
    assert compare_rows(got, list(problems.items())) is None
    got = spark_rows(history_jobs.history_file_profile(spark, folder))
    want = [(p, *v) for p, v in profiles.items()]
    assert compare_rows(got, want) is None, compare_rows(got, want)


@pytest.mark.parametrize("as_written", [False, True])
def test_history_metrics(spark, folder, reference, as_written):
    rows, _, _ = reference
    m = ref.metrics(_main(rows), as_written)
    want = [(k[0], k[1], v["pct_100"], v["pct_400"], v["pct_1000"], v["holder_pct_100"], v["holder_pct_400"],
             v["holder_pct_1000"], v["total_holders"]) for k, v in m.items()]
    job = history_jobs.history_metrics_as_written if as_written else history_jobs.history_metrics
    got = spark_rows(job(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def test_metric_audits(spark, folder, reference):
    rows, _, _ = reference
    m = ref.metrics(_main(rows))
    per = defaultdict(list)
    for (sid, d), v in m.items():
        per[sid].append((d, v))
    over = [(sid, *[any(v["raw"][t] is not None and v["raw"][t] > 100 for _, v in vs) for t in ("100", "400", "1000")])
            for sid, vs in per.items()]
    assert compare_rows(spark_rows(history_jobs.over_100_audit(spark, folder)), over) is None
    silent = [(sid, len(vs)) for sid, vs in per.items() if sum(v["pct_100"] for _, v in vs) == 0]
    assert compare_rows(spark_rows(history_jobs.no_signal_audit(spark, folder)), silent) is None
    rng = []
    for sid, vs in per.items():
        p400 = [v["pct_400"] for _, v in vs if v["pct_400"] is not None]
        p100 = [v["pct_100"] for _, v in vs if v["pct_100"] is not None]
        rng.append((sid, min(p400) - 2 if p400 else None, max(p100) + 2 if p100 else None))
    assert compare_rows(spark_rows(history_jobs.series_range(spark, folder)), rng) is None
    mid = [(k[0], k[1], None if v["pct_400"] is None or v["pct_1000"] is None else v["pct_400"] - v["pct_1000"])
           for k, v in m.items()]
    assert compare_rows(spark_rows(history_jobs.mid_tier_share(spark, folder)), mid) is None
    dates = [dt.date(2026, 3, 6), dt.date(2026, 3, 13)]
    look = []
    for sid in per:
        for d in dates:
            v = m.get((sid, d))
            if v is None:
                look.append((sid, d, False, None, None, None, None))
            else:
                md = None if v["pct_400"] is None or v["pct_1000"] is None else v["pct_400"] - v["pct_1000"]
                look.append((sid, d, True, v["pct_100"], v["pct_400"], v["pct_1000"], md))
    assert compare_rows(spark_rows(history_jobs.date_lookup(spark, folder)), look) is None
    chart = []
    for (sid, d), v in m.items():
        if sid in {s for s, _ in silent}:
            continue
        chart += [(sid, d, "pct_100", v["pct_100"]), (sid, d, "pct_400", v["pct_400"]),
                  (sid, d, "total_holders", float(v["total_holders"]))]
    assert compare_rows(spark_rows(history_jobs.history_chart_series(spark, folder)), chart) is None


def test_row_listings(spark, folder, reference):
    rows, _, _ = reference
    bad = [(r["path"], r["line_no"], r["date_text"]) for r in rows if r["date"] is None]
    assert compare_rows(spark_rows(history_jobs.history_bad_dates(spark, folder)), bad) is None
    stored = {(r["stock_id"], r["date"]) for r in _main(rows)}
    assert compare_rows(spark_rows(history_jobs.stored_dates(spark, folder)), list(stored)) is None
    mismatch = defaultdict(set)
    import re
    for r in rows:
        m = re.search(r"(^|/)([^/]+)_history\.csv$", r["path"])
        if m and r["stock_id"] is not None and r["stock_id"] != m.group(2):
            mismatch[(r["path"], m.group(2))].add(r["stock_id"])
    want = [(p, c, sorted(v)) for (p, c), v in mismatch.items()]
    assert compare_rows(spark_rows(history_jobs.history_code_mismatch(spark, folder)), want) is None


def test_store_merge(spark, folder, reference):
    rows, _, _ = reference
    best = {}
    for r in rows:
        if r["date"] is None:
            continue
        k = (r["stock_id"], r["date"], r["band_label"])
        order = (r["written_at"], r["path"], r["line_no"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    want = [(*k, r["seq"], r["holders"], r["shares"], r["pct"], r["path"]) for k, (_, r) in best.items()]
    got = spark_rows(history_jobs.history_store_merge(spark, folder))
    assert compare_rows(got, want) is None, compare_rows(got, want)


def _distinct_main(rows):
    seen, out = set(), []
    for r in _main(rows):
        k = (r["stock_id"], r["date"], r["seq"], r["band_label"], r["holders"], r["shares"], r["pct"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def test_published_and_consistency(spark, folder, reference):
    rows, _, _ = reference
    groups = defaultdict(list)
    for r in _distinct_main(rows):
        groups[(r["stock_id"], r["date"])].append(r)
    pvc, cons = [], []
    for k, rs in groups.items():
        label = [ref.ALL_WS.sub("", r["band_label"] or "") for r in rs]
        totals = [r for r, lab in zip(rs, label) if "合計" in lab]
        tier = [r for r in rs if ref.lower_bound(r["band_label"]) >= 100001]
        if len(totals) == 1 and totals[0]["shares"] not in (None, 0) and tier:
            pub = float(sum((r["pct"] or 0) for r in tier))
            comp = sum((r["shares"] or 0) for r in tier) / totals[0]["shares"] * 100
            pvc.append((*k, pub, comp, comp - pub))
        bands = [r for r in rs if ref.lower_bound(r["band_label"]) > 0]
        adj = [r for r, lab in zip(rs, label) if "調整" in lab]
        if len(totals) == 1:
            t = totals[0]
            ts = t["shares"] or 0
            hg = (t["holders"] or 0) - sum(r["holders"] or 0 for r in bands)
            sg = ts - sum(r["shares"] or 0 for r in bands) - sum(r["shares"] or 0 for r in adj)
            bad = 0
            for r in bands:
                if ts != 0 and int((r["pct"] or 0) * 100) != ((r["shares"] or 0) * 10000) // ts:
                    bad += 1
            cons.append((*k, len(bands), hg, sg, bad))
        else:
            cons.append((*k, len(bands), None, None, None))
    got = spark_rows(history_jobs.published_vs_computed(spark, folder))
    assert compare_rows(got, pvc) is None, compare_rows(got, pvc)
    got = spark_rows(history_jobs.history_consistency_audit(spark, folder))
    assert compare_rows(got, cons) is None, compare_rows(got, cons)


def test_golden_week(spark):
    """Values worked out by hand for one week of an invented security with 200 million shares and 7,300 holders."""
    week = {  # band: holders, million shares, percent
        "1-999": (2000, 1, "0.50"), "1,000-5,000": (4000, 9, "4.50"), "5,001-10,000": (500, 4, "2.00"),
        "10,001-15,000": (240, 3, "1.50"), "15,001-20,000": (140, 2.5, "1.25"), "20,001-30,000": (100, 2.5, "1.25"),
        "30,001-40,000": (60, 2, "1.00"), "40,001-50,000": (20, 1, "0.50"), "50,001-100,000": (70, 5, "2.50"),
        "100,001-200,000": (40, 6, "3.00"), "200,001-400,000": (30, 8, "4.00"), "400,001-600,000": (20, 10, "5.00"),
        "600,001-800,000": (10, 7, "3.50"), "800,001-1,000,000": (10, 9, "4.50"), "1,000,001以上": (60, 130, "65.00"),
        "合　計": (7300, 200, "100.00")}
    lines = ["date,序,持股/單位數分級,人數,股數/單位數,占集保庫存數比例 (%),stock_id"]
    for seq, (band, (holders, millions, pct)) in enumerate(week.items(), 1):
        lines.append(f'20260717,{seq},"{band}","{holders:,}","{int(millions * 1e6):,}",{pct},00X9')
    content = ("\ufeff" + "\n".join(lines) + "\n").encode("utf-8")
    files = spark.createDataFrame([("history/00X9_history.csv", dt.datetime(2026, 7, 18), bytearray(content))],
                                  "path string, written_at timestamp_ntz, content binary")
    rows = history.main_store_rows(history_files.history_load(files))
    m = history.history_metrics(rows).collect()[0]
    assert (m.pct_100, m.pct_400, m.pct_1000) == pytest.approx((85, 78, 65))
    assert m.total_holders == 7300
    assert (m.holder_pct_100, m.holder_pct_400, m.holder_pct_1000) == pytest.approx(
        (170 / 73, 100 / 73, 60 / 73))
    # As written, the total row counts too, and every band but the first is a large one.
    w = history.history_metrics(rows, as_written=True).collect()[0]
    assert w.total_holders == 14600
    assert w.holder_pct_100 == w.holder_pct_400 == w.holder_pct_1000 == pytest.approx(5300 / 146)


def test_header_variants_and_encodings(spark):
    """Reordered columns, CP950 bytes, CRLF, a missing percent column and undecodable bytes (made up)."""
    head = "stock_id,date,序,持股/單位數分級,人數,股數/單位數,占集保庫存數比例 (%)"
    body = '000560,2026-07-17,15,"1,000,001以上",1,"1,000,000",100.00'
    cp950 = (head + "\r\n" + body + "\r\n").encode("cp950")
    no_pct = "date,序,持股/單位數分級,人數,股數/單位數,stock_id\n20260717,1,1-999,1,1,x\n".encode("utf-8")
    junk = bytes([0xFF, 0xFE, 0xFA, 0x80, 0x81])
    files = spark.createDataFrame(
        [("history/000560_history.csv", dt.datetime(2026, 7, 18), bytearray(cp950)),
         ("history/x_history.csv", dt.datetime(2026, 7, 18), bytearray(no_pct)),
         ("history/bad_history.csv", dt.datetime(2026, 7, 18), bytearray(junk))],
        "path string, written_at timestamp_ntz, content binary")
    loaded = history_files.history_load(files).collect()
    assert len(loaded) == 1
    r = loaded[0]
    assert (r.stock_id, r.date, r.seq, r.band_label, r.holders, r.shares, float(r.pct)) == (
        "000560", dt.date(2026, 7, 17), 15, "1,000,001以上", 1, 1000000, 100.0)
    q = dict(history_files.history_quarantine(files).collect())
    assert q == {"history/x_history.csv": "missing_column", "history/bad_history.csv": "undecodable"}
    prof = {p: (e, le, n) for p, e, le, n in history_files.history_file_profile(files).collect()}
    assert prof["history/000560_history.csv"] == ("cp950", "crlf", 1)
    assert prof["history/bad_history.csv"] == (None, None, None)
    # Single holder at exactly 100%: every tier is 100 and no audit fires.
    m = history.history_metrics(history.main_store_rows(history_files.history_load(files))).collect()[0]
    assert (m.pct_100, m.pct_400, m.pct_1000, m.total_holders, m.holder_pct_100) == (100.0, 100.0, 100.0, 1, 100.0)
    assert not any(history.over_100_audit(history_files.history_load(files).where(F.col("date").isNotNull()))
                   .collect()[0][1:])


def test_metrics_for_ids(spark):
    folder = data_dir("sf0.01")
    every = spark_rows(history_jobs.history_metrics(spark, folder))
    chosen = spark_rows(history_jobs.history_metrics_for_ids(spark, folder, [" 1041 ", "1"]))
    assert compare_rows(chosen, [r for r in every if r[0] in ("1041", "1")]) is None
    assert history_jobs.history_metrics_for_ids(spark, folder, ["000001"]).count() == 0
