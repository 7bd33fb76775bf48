"""Column helpers on edge cases, and the partition-spread ranking against row_number."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdscope.functions import (
    band_lower_bound,
    cap_percent,
    floor_div,
    format_percent,
    is_summary_label,
    parse_date,
    parse_percent,
    parse_whole,
    raise_to,
    trim_ws,
)
from holdscope.operators.ranking import rank_rows, top_n, top_n_per_group


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


def test_strict_dates_name_the_text_that_is_none(spark):
    assert _one(spark, lambda c: parse_date(c, strict=True), ["20260717", None, " "]) == [dt.date(2026, 7, 17), None, None]
    with pytest.raises(Exception, match="unreadable date: 20260230"):
        _one(spark, lambda c: parse_date(c, strict=True), ["20260717", "20260230"])


def test_band_lower_bound(spark):
    got = _one(spark, band_lower_bound, ["1-999", "400,001-600,000", "1,000,001以上", "合　計", None,
                                         "差異數調整（說明4）"])
    assert got == [1, 400001, 1000001, 0, 0, 0]


def test_parse_numbers(spark):
    whole = _one(spark, lambda c: parse_whole(c, strip_commas=True),
                 ["1,749", "1.2E7", "-0.00", "", "abc", "12.5", " 7 ", "1.234500E7", None, "--"])
    assert whole == [1749, 12000000, 0, None, None, None, 7, 12345000, None, None]
    kept_commas = _one(spark, parse_whole, ["1,749", "5"])
    assert kept_commas == [None, 5]
    pct = _one(spark, parse_percent, ["0.35", "64.04", "0.125", "-0.00", "N/A"])
    assert [None if p is None else float(p) for p in pct] == [0.35, 64.04, None, 0.0, None]


def test_dates_and_trim(spark):
    assert _one(spark, parse_date, ["20260717", "2026-07-17", "20260230", " 20260717 ", "2026717"]) == [
        dt.date(2026, 7, 17), dt.date(2026, 7, 17), None, dt.date(2026, 7, 17), None]
    # Tab, no-break and full-width spaces around, a full-width space inside (made-up values).
    assert _one(spark, trim_ws, ["\t1049", " 1023  ", "　合　計　", "x"]) == ["1049", "1023", "合　計", "x"]


def test_summary_labels(spark):
    df = spark.createDataFrame([("合　計",), ("合計",), ("差異數調整（說明4）",), ("1-999",), (None,)], "v string")
    loose = [r[0] for r in df.select(is_summary_label("v")).collect()]
    strict = [r[0] for r in df.select(is_summary_label("v", ignore_whitespace=False)).collect()]
    assert loose == [True, True, True, False, None]
    assert strict == [False, True, True, False, None]


def test_caps_order_and_format(spark):
    df = spark.createDataFrame([(101.5, 99.0, 100.0), (None, 50.0, 60.0), (40.0, None, 10.0)],
                               "a double, b double, c double")
    capped = [r[0] for r in df.select(cap_percent("a")).collect()]
    assert capped == [100.0, None, 40.0]
    raised = [r[0] for r in df.select(raise_to("b", "c")).collect()]
    assert raised == [100.0, 60.0, None]
    fmt = spark.createDataFrame([(3.005342,), (-0.4397,), (0.0,), (None,)], "v double")
    assert [r[0] for r in fmt.select(format_percent("v")).collect()] == ["3.01%", "-0.44%", "0.00%", None]
    fd = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (10 ** 15 * 9, 7)], "a long, b long")
    assert [r[0] for r in fd.select(floor_div("a", "b")).collect()] == [3, -4, -4, None, (10 ** 15 * 9) // 7]


@pytest.mark.parametrize("groups", [0, 1, 5])
def test_rank_rows_matches_row_number(spark, groups):
    rnd = random.Random(7 + groups)
    rows = [(i, rnd.choice([None, rnd.randint(-50, 50) / 7.0]), f"g{rnd.randint(0, max(groups - 1, 0))}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v double, g string").repartition(13)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    group = ["g"] if groups else []
    got = {r["id"]: r["rank"] for r in rank_rows(df, order, group).collect()}
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_top_n_helpers(spark):
    df = spark.createDataFrame([(i, float(i % 17), f"g{i % 3}") for i in range(200)], "id long, v double, g string")
    order = [F.col("v").desc(), F.col("id").asc()]
    top = [(r["rank"], r["id"]) for r in top_n(df, order, 5).collect()]
    assert [r for r, _ in sorted(top)] == [1, 2, 3, 4, 5]
    assert [i for _, i in sorted(top)] == [16, 33, 50, 67, 84]
    per = top_n_per_group(df, ["g"], order, 3).collect()
    assert len(per) == 9 and max(r["rank"] for r in per) == 3


def test_csv_fields(spark):
    from holdscope.sources.history_files import csv_fields

    lines = [',2026-07-10,7,,"1,234","a ""q"""', "a,b,", '"",x', "solo", ""]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(csv_fields(F.col("v"))).collect()]
    assert got == [[None, "2026-07-10", "7", None, "1,234", 'a "q"'], ["a", "b", None], ["", "x"], ["solo"],
                   [None]]


def test_numbers_are_read_alike_with_and_without_white_space(spark):
    """Plain text takes a shorter way, which must give what the trimmed text gives."""
    whole = {"12": 12, "12.0": 12, "1.2E7": 12_000_000, "12.7": None, "--": None, "+5": 5, "-7": -7, "": None,
             "1,000": None, "9223372036854775808": None}
    percent = {"0.10": "0.10", "0.105": None, "5": "5.00", "12.3": "12.30", "-1.25": "-1.25", ".50": "0.50",
               "1.E5": "100000.00", "1e1": "10.00", "12345678.00": None, "N.A.": None, "": None}
    for read, wanted in ((parse_whole, whole), (parse_percent, percent)):
        for edges in ("{}", " {}", "{}\t", "\u3000{}\u00a0"):
            rows = spark.createDataFrame([(n, edges.format(t)) for n, t in enumerate(wanted)], "n int, t string")
            got = [r[0] for r in rows.orderBy("n").select(read("t").cast("string")).collect()]
            assert got == [None if v is None else str(v) for v in wanted.values()], edges
