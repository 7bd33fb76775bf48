"""Snapshot CSV files: exported files read back, and files in other encodings and column orders."""

from __future__ import annotations

import datetime as dt
from holdscope.sources.snapshot_files import read_snapshot_files


def test_encodings_orders_and_file_dates(spark, tmp_path):
    """Made-up snapshot files: CP950 with Chinese headers in another order, UTF-8 with BOM, no date column."""
    year = tmp_path / "2026"
    year.mkdir()
    cp950 = ("人數,證券代號,持股分級,持有股數,占集保庫存數比例\r\n"
             '12,000560,15,"1,200,000",60.00\r\n3,000560,17,2000000,100.00\r\n')
    (year / "stock_dist_20260717.csv").write_bytes(cp950.encode("cp950"))
    bom = "﻿stock_id,date,level,holders,shares,pct\n1033A,2026-07-10,15,4,1.2E7,64.04\n"
    (year / "stock_dist_20260710.csv").write_bytes(bom.encode("utf-8"))
    rows = sorted(tuple(r) for r in read_snapshot_files(spark, str(tmp_path)).collect())
    assert [(r[0], r[1], r[2], r[3], r[4], float(r[5])) for r in rows] == [
        ("000560", dt.date(2026, 7, 17), 15, 12, 1200000, 60.0),
        ("000560", dt.date(2026, 7, 17), 17, 3, 2000000, 100.0),
        ("1033A", dt.date(2026, 7, 10), 15, 4, 12000000, 64.04),
    ]
