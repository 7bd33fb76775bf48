"""Jobs that read reports and stores over time, against plain Python and against reports run at earlier moments."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from holdscope.operators import changes, weekly
from holdscope.plans import feed_jobs, feed_sql, history_jobs
from tests.support import compare_rows, data_dir, duck, spark_rows

FOLDERS = ["odd", "sf0.01"]
DAYS = [dt.date(2026, 7, 3) + dt.timedelta(7 * n) for n in range(8)]


@pytest.fixture(params=FOLDERS, scope="module")
def folder(request):
    return data_dir(request.param)


def streaks(series: dict, weeks: list) -> list:
    """(code, start, end, rises, start share, end share) of each run of rises; series: code -> date -> share."""
    found = []
    for code, values in series.items():
        start = None
        for before, now in zip([None, *weeks], [*weeks, None]):
            a, b = values.get(before), values.get(now)
            rises = a is not None and b is not None and b - a > 1e-9
            if rises and start is None:
                start = before
            if not rises and start is not None:
                found.append((code, start, before, weeks.index(before) - weeks.index(start), values[start],
                              values[before]))
                start = None
    return found


def test_streaks_end_at_gaps_nulls_and_standstills(spark):
    shares = {"gap": [1, 2, None, 4, 5, 6, 7, 8], "null": [1.0, 2, "null", 3, 4, 4, 5, 1], "still": [3] * 8,
              "up": range(8), "unlisted": range(8)}
    rows = [(code, day, None if v == "null" else float(v)) for code, vs in shares.items()
            for day, v in zip(DAYS, vs) if v is not None]
    trend = spark.createDataFrame(rows, "stock_id string, date date, pct_100 double")
    names = spark.createDataFrame([(c, f"{c} name") for c in shares if c != "unlisted"], "stock_id string, stock_name string")
    got = weekly.accumulation_streaks(trend, trend, names).collect()
    series = {c: {d: v for code, d, v in rows if code == c} for c in shares if c != "unlisted"}
    want = [(c, f"{c} name", a, b, n, x, y, y - x, b == DAYS[-1]) for c, a, b, n, x, y in streaks(series, DAYS)]
    assert len(want) == 6 and compare_rows([tuple(r) for r in got], want) is None


def test_streaks_of_the_store(spark, folder):
    names = {r["stock_id"]: r["stock_name"] for r in feed_jobs.security_names(spark, folder).collect()}
    weeks = sorted({r["date"] for r in feed_jobs.snapshot_all(spark, folder).select("date").distinct().collect()})
    series = defaultdict(dict)
    for r in feed_jobs.concentration_trend(spark, folder).collect():
        if r["stock_id"] in names:
            series[r["stock_id"]][r["date"]] = r["pct_100"]
    want = [(c, names[c], a, b, n, x, y, y - x, b == weeks[-1]) for c, a, b, n, x, y in streaks(series, weeks)]
    assert compare_rows(spark_rows(feed_jobs.accumulation_streaks(spark, folder)), want) is None


def test_false_changes(spark, folder):
    shares = defaultdict(dict)
    for r in feed_jobs.snapshot_all(spark, folder).collect():
        shares[r["stock_id"], r["date"]][r["level"]] = r["shares"]

    def band(code, day):
        of = shares[code, day]
        total = sum(of.get(k) or 0 for k in range(1, 16))
        return 100 * sum(of.get(k) or 0 for k in range(10, 16)) / total if total else None

    want = []
    for r in feed_jobs.change_report_all_weeks(spark, folder).collect():
        bad = [not shares[r["stock_id"], day].get(17) for day in (r["date"], r["prev_date"])]
        if r["diff_100"] is not None and any(bad):
            now, before = band(r["stock_id"], r["date"]), band(r["stock_id"], r["prev_date"])
            want.append((r["date"], r["prev_date"], r["stock_id"], r["stock_name"], r["rank"], r["diff_100"],
                         "both" if all(bad) else "current" if bad[0] else "previous",
                         None if now is None or before is None else now - before))
    assert want and compare_rows(spark_rows(feed_jobs.false_change_audit(spark, folder)), want) is None


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_revisions_equal_reports_run_at_the_time(spark, name):
    """The whole report job, as SQL, on what had landed when each date's first file did."""
    folder = data_dir(name)
    con = duck(folder)
    columns = "SELECT date, stock_id, rank, diff_100 FROM"
    final = {r[:2]: r[2:] for r in con.execute(f"{columns} ({feed_sql.CHANGE_REPORT_ALL_WEEKS_SQL})").fetchall()}
    catalog = [r for r in feed_jobs.feed.feed_file_catalog(spark.read.parquet(f"{folder}/feed_rows.parquet")).collect()
               if r["date"]]
    first = {}
    for day in {d for d, _ in final}:
        moment = min(r["landed_at"] for r in catalog if r["date"] == day)
        con.execute("CREATE OR REPLACE VIEW feed_rows AS SELECT * FROM read_parquet("
                    f"'{folder}/feed_rows.parquet') WHERE landed_at <= TIMESTAMP '{moment}'")
        rows = con.execute(f"{columns} ({feed_sql.CHANGE_REPORT_ALL_WEEKS_SQL}) WHERE date = DATE '{day}'").fetchall()
        first |= {r[:2]: r[2:] for r in rows}
    want = []
    for key in first.keys() | final.keys():
        (rank, diff), (last_rank, last_diff) = (x.get(key, (None, None)) for x in (first, final))
        same = diff == last_diff or None not in (diff, last_diff) and abs(diff - last_diff) <= 1e-9
        if rank != last_rank or not same:
            want.append((*key, rank, last_rank, diff, last_diff))
    assert want and compare_rows(spark_rows(feed_jobs.report_revisions(spark, folder)), want) is None


def test_backfill_keeps_the_feeds_values(spark, folder, tmp_path):
    from tests.bruteforce import lower_bound

    bounds = [1, 1000, 5001, 10001, 15001, 20001, 30001, 40001, 50001, 100001, 200001, 400001, 600001, 800001, 1000001]
    fed = {tuple(r[:3]): tuple(r[3:]) for r in feed_jobs.snapshot_all(spark, folder).collect()}
    codes = {k[0] for k in fed}
    more = {}
    for r in history_jobs.refresh_frame(spark, folder).orderBy("band_label").collect():
        label = r["band_label"]
        if r["stock_id"] in codes and label is not None:
            total = "合計" in "".join(label.split())
            level = 17 if total else dict(zip(bounds, range(1, 16))).get(lower_bound(label))
            if level:
                more[r["stock_id"], r["date"], level] = (r["holders"], r["shares"], r["pct"])
    want = []
    for key in fed.keys() | more.keys():
        own, other = fed.get(key, (None,) * 3), more.get(key, (None,) * 3)
        mended = any(a is None and b is not None for a, b in zip(own, other))
        want.append((*key, *[b if a is None else a for a, b in zip(own, other)],
                     "history" if key not in fed else "mended" if mended else "feed"))
    got = history_jobs.snapshot_backfill(spark, folder, str(tmp_path))
    assert compare_rows(spark_rows(got), want) is None
    assert list((tmp_path / "rows").glob("year=*/date=*/*.parquet"))


def test_refresh_runs_add_only_what_was_missing(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    held = {}
    for r in sorted(history_jobs.main_rows(spark, folder).collect(), key=lambda r: (r["line_no"], r["path"])):
        held[r["stock_id"], r["date"], r["band_label"]] = (r["seq"], r["holders"], r["shares"], r["pct"], None)
    saved = spark.read.parquet(f"{folder}/history_pages.parquet")
    page_rows = history_jobs.pages.typed_page_rows(history_jobs.pages.page_rows(saved))
    runs = defaultdict(list)
    for r in sorted(page_rows.collect(), key=lambda r: (r["fetched_at"], r["page_id"], r["row_no"])):
        if r["date"] is not None:
            runs[r["fetched_at"].date() - dt.timedelta(r["fetched_at"].weekday())].append(r)
    for week in sorted(runs):
        before = {k[:2] for k in held}
        for r in runs[week]:
            if (r["stock_id"], r["date"]) not in before:
                held[r["stock_id"], r["date"], r["band_label"]] = (r["seq"], r["holders"], r["shares"], r["pct"], week)
    got = history_jobs.history_refresh_runs(spark, folder, store)
    assert compare_rows(spark_rows(got), [(*k, *v) for k, v in held.items()]) is None
    # The last run again: no file is touched.
    files = {p: (p.stat().st_mtime_ns, p.stat().st_ino) for p in (tmp_path / "store").glob("*.csv")}
    last = page_rows.where(f"date is not null and date_trunc('week', fetched_at) = '{max(runs)}'")
    history_jobs.refresh_run(spark, last, store, max(runs))
    assert {p: (p.stat().st_mtime_ns, p.stat().st_ino) for p in (tmp_path / "store").glob("*.csv")} == files


def test_weekly_run_equals_its_stages_and_can_be_repeated(spark, tmp_path):
    folder = data_dir("sf0.01")
    report = {r["stock_id"]: r for r in feed_jobs.change_report_frame(spark, folder).collect()}
    codes = [c for c, r in report.items() if r["rank"] <= 10]
    rows = history_jobs.refresh_frame(spark, folder, codes=codes)
    metrics = defaultdict(list)
    for r in history_jobs.history.history_metrics(rows).collect():
        metrics[r["stock_id"]].append(tuple(r[1:]))
    want = [(r["rank"], c, r["stock_name"], r["curr_100"], r["diff_100"], *m) for c, r in report.items()
            if r["rank"] <= 10 for m in metrics.get(c, [(None,) * 8])]

    def stored():
        files = [p for p in tmp_path.rglob("*.csv") if "_staged" not in str(p)]
        return {p.name if p.parent.name == "history" else p.parent.name: p.read_bytes() for p in files}

    assert compare_rows(spark_rows(history_jobs.weekly_run(spark, folder, str(tmp_path))), want) is None
    first = stored()
    assert {f"{c}_history.csv" for c in metrics} | {"report"} == set(first)
    assert compare_rows(spark_rows(history_jobs.weekly_run(spark, folder, str(tmp_path))), want) is None
    assert stored() == first


def test_history_files_keep_every_label(spark, tmp_path):
    """Labels with quotes, commas, backslashes and line ends (made up) survive two writes and reads."""
    labels = ['a"b', '"', 'x,"y"', "back\\slash\\", "two\nlines", 'end "quoted"\n', "400,001-600,000", "合　計", "plain"]
    rows = [("000001", DAYS[0], label.strip(), n, n, 1000 * n, None) for n, label in enumerate(labels)]
    table = spark.createDataFrame(
        rows, "stock_id string, date date, band_label string, seq int, holders long, shares long, pct decimal(9,2)")
    for n in range(2):
        history_jobs.exports.write_history_csv(table, str(tmp_path / str(n)))
        table = history_jobs.read_history_store(spark, str(tmp_path / str(n))).select(*table.columns)
        assert compare_rows(spark_rows(table), rows) is None, n


def test_feed_jobs_pick_files_without_a_sort(spark):
    plan = feed_jobs.feed.feed_file_catalog(spark.read.parquet(f"{data_dir('sf0.001')}/feed_rows.parquet"))
    assert "SortAggregate" not in plan._jdf.queryExecution().executedPlan().toString()
    assert set(changes.REPORT_TYPES) == set(changes.REPORT_COLUMNS)
