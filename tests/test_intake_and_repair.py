"""Folders with unusable files, and damaged history rows against plain Python (files and figures made up)."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from holdscope.operators import repair
from holdscope.plans import history_jobs
from tests.support import compare_rows, data_dir, spark_rows

FEED = "資料日期,證券代號,持股分級,人數,股數,占集保庫存數比例%\n"
HISTORY = "date,序,持股/單位數分級,人數,股數/單位數,占集保庫存數比例 (%),stock_id\n"
NEITHER = b"\xff\xff\xff\n"
FILES = {
    "a/stock_dist_20260703.csv": FEED + "20260703,0001,15,1,5,1.00\n20260703,0001,17,1,5,1.00\n20260703,Y1,17,1,5,1.00\n",
    "b/stock_dist_20260703.csv": FEED + "20260703,0001,17,2,6,1.00\n",
    "b/stock_dist_20260710.csv": FEED + "2026071x,0001,17,2,6,1.00\n20260710,0001,15,2,6,1.00\n",
    "b/stock_dist_20260717.csv": FEED.replace("股數,", "") + "20260717,0001,17,2,1.00\n",
    "b/stock_dist_20260724.csv": NEITHER,
    "b/stock_dist_20260731.csv": FEED,
    "b/stock_dist_20260731.csv.bak": FEED,
    "b/stock_dist_2026.csv": NEITHER,
    "c/0001_history.csv": HISTORY + '20260703,1,1-999,"1,000",5,1.00,1\n\n20260703,2,"1,000-5,000",1,5,1.00,1\n',
    "c/0002_history.csv": HISTORY.replace("人數", "x") + "20260703,1,1-999,1,5,1.00,2\n",
    "c/0003_history.csv": NEITHER,
    "c/0004_history.csv": HISTORY,
    "c/0005_history.csv": "",
    "stock_list.csv": "stock_id,stock_name\n 0001,one\n0001,two\n,none\n0002,\n",
    "d/stock_list.csv": "code\n0001\n",
    "d/e/readme.txt": "",
}


def repaired(rows: list) -> list:
    """The repair rules as loops over loaded rows."""
    files, kept = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["line_no"]):
        files[r["path"]].append(r)
    for path, lines in files.items():
        named = re.search(r"([^/]+)_history\.csv$", path)
        totals, own = {}, []
        for r, after in zip(lines, [*lines[1:], None], strict=True):
            code, day = named[1] if named else r["stock_id"], r["date"]
            if day is None and after and None not in (r["seq"], after["seq"]) and after["seq"] == r["seq"] + 1:
                day = after["date"]
            if day is not None:
                own.append((code, day, r))
                if "合計" in "".join((r["band_label"] or "").split()):
                    totals[code, day] = r["shares"]
        for code, day, r in own:
            total = totals.get((code, day))
            fits = bool(total) and None not in (r["shares"], r["pct"]) and int(r["pct"] * 100) == (
                abs(r["shares"]) * 10000 // total * (1 if r["shares"] >= 0 else -1))
            kept[code, day, r["band_label"]].append((r["written_at"], path, fits, r["line_no"], r))
    out = []
    for key, found in kept.items():
        best = max(found, key=lambda x: x[:4])
        figures = {(x[4]["holders"], x[4]["shares"], x[4]["pct"]) for x in found if x[:2] == best[:2]}
        r = best[4]
        out.append((*key, r["seq"], r["holders"], r["shares"], r["pct"], r["stock_id"] != key[0], r["date"] is None,
                    len(figures) > 1))
    return out


def test_repaired_store(spark, tmp_path):
    folder = data_dir("odd")
    got = history_jobs.history_store_repair(spark, folder, str(tmp_path))
    assert compare_rows(spark_rows(got), repaired(history_jobs.loaded(spark, folder).collect())) is None
    assert (tmp_path / "000001_history.csv").read_bytes().startswith(b"\xef\xbb\xbf")


def test_repair_of_dates_and_conflicts(spark):
    day, at = dt.date(2026, 7, 3), dt.datetime(2026, 7, 5)
    shape = ("path string, line_no long, stock_id string, date date, band_label string, seq int, holders long, shares long, "
             "pct string, written_at timestamp_ntz")
    rows = [("0007_history.csv", n, "7", d, label, seq, 1, shares, pct, at) for n, (d, label, seq, shares, pct) in enumerate([
        (None, "1-999", 1, 50, "5.00"), (day, "1,000-5,000", 2, 333, "33.30"), (day, "1,000-5,000", 2, 400, "33.30"),
        (None, "lost", 9, 1, "0.10"), (day, "差異數調整", 3, -5, "-0.50"), (day, "合　計", 4, 1000, "100.00"),
        (None, "last", 5, 1, None)])]
    rows.append(("other.csv", 1, None, day, None, None, None, None, None, at))
    loaded = spark.createDataFrame(rows, shape).selectExpr("* except (pct)", "cast(pct as decimal(9,2)) pct")
    got = spark_rows(repair.repaired_history(loaded))
    assert compare_rows(got, repaired(loaded.collect())) is None
    by_label = {r[2]: r for r in got}
    assert by_label["1-999"][-2] and by_label["1,000-5,000"][5] == 333 and by_label["1,000-5,000"][-1]
    assert "lost" not in by_label and "last" not in by_label
