"""Stores that last between runs: the streamed snapshot store, the snapshot store and the history store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from holdscope.operators import history, snapshot
from holdscope.plans import feed_jobs, history_jobs
from holdscope.sources import feed
from holdscope.streaming import snapshot_stream
from tests.support import data_dir

DAY = "landing/{0}/stock_dist_20260717.csv"


def _line(file, n, day, code, level="1", landed=1, shares="10"):
    """A made-up feed line."""
    return (file, n, day, code, level, "1", shares, "0.5", "h", dt.datetime(2026, 7, 18, landed))


def _batch_result(spark, lines):
    rows = spark.createDataFrame(lines, snapshot_stream.FEED_SCHEMA)
    winners = feed.latest_files(feed.feed_file_catalog(rows))
    return sorted(snapshot.normalize_feed(feed.rows_of_latest_files(rows, winners)).collect())


def test_stream_takes_files_in_parts_and_clears_emptied_dates(spark, tmp_path):
    a, b, other = DAY.format("a"), DAY.format("b"), "x/stock_dist_20260710.csv"
    batches = [
        # The second part of a file starts with a line without a date, and is landed first.
        [_line(a, 3, None, "2330"), _line(a, 4, "20260717", "2317"), _line(other, 1, "20260710", "2330")],
        [_line(a, 1, "20260717", "0050"), _line(a, 2, "20260717", "00A")],
        [_line("x/notes.csv", 1, "20260717", "9999")],
        # A newer file of the date holds bonds only, so the date has no snapshot.
        [_line(b, 1, "20260717", "Y1", landed=2)],
        # A late file that landed before the others changes nothing.
        [_line("x/stock_dist_20260711.csv", 1, "20260710", "1101", landed=0)],
        # The newer file's remaining part brings the date back.
        [_line(b, 2, "20260717", "2330", landed=2, shares="77")],
    ]
    store, seen, sizes = str(tmp_path / "store"), [], []
    for n, lines in enumerate(batches):
        seen += lines
        # A batch is replayed after a failure.
        for _ in range(2 if n == 3 else 1):
            snapshot_stream.merge_feed_batch(spark.createDataFrame(lines, snapshot_stream.FEED_SCHEMA), n, store)
        got = sorted(snapshot_stream.read_store(spark, store).collect())
        assert got == _batch_result(spark, seen), n
        sizes.append(len(got))
    assert sizes == [1, 5, 5, 1, 1, 2]
    assert snapshot_stream.stored_dates(spark, store) == [dt.date(2026, 7, 10), dt.date(2026, 7, 17)]


def _weeks(spark, weeks, codes, tasks):
    """Made-up feed rows: one file a week with the same codes, mixed over several tasks."""
    day = "date_format(date'2026-01-02' + 7 * cast(id % {0} AS int), 'yyyyMMdd')".format(weeks)
    return spark.range(0, weeks * codes, 1, tasks).selectExpr(
        f"concat('x/stock_dist_', {day}, '.csv') AS file_name", "id AS line_no", f"{day} AS data_date",
        f"cast(1000 + id div {weeks} AS string) AS code", "'1' AS level", "'5' AS holders", "'900' AS shares",
        "'0.10' AS pct", "'%' AS pct_header", "timestamp_ntz'2026-07-18 09:00:00' AS landed_at")


def test_landed_rows_are_stored_as_they_come(spark, tmp_path):
    """A batch of 10 files in 3 parts is stored in 3 files, not dealt out by day first."""
    snapshot_stream.merge_feed_batch(_weeks(spark, 10, 30, 3), 0, str(tmp_path))
    assert len(list((tmp_path / "landed").rglob("*.parquet"))) == 3
    assert snapshot_stream.read_store(spark, str(tmp_path)).count() == 300


def test_landed_rows_are_stored_with_their_cells_read(spark, tmp_path):
    """Rebuilding a date reads no codes, levels or counts from text again; files of other names give no snapshot."""
    lines = [_line(DAY.format("a"), 1, "20260717", "\u30000050 ", " 17", shares="1.2E3"),
             _line(DAY.format("a"), 2, " 20260717", "2330", shares="--"),
             _line(DAY.format("b") + ".bak", 1, "20260717", "9999", landed=2)]
    snapshot_stream.merge_feed_batch(spark.createDataFrame(lines, snapshot_stream.FEED_SCHEMA), 0, str(tmp_path))
    landed = spark.read.parquet(str(tmp_path / "landed")).where("file_name LIKE '%.csv'").orderBy("line_no")
    assert [tuple(r) for r in landed.select("stock_id", "level", "shares").collect()] == [
        ("0050", 17, 1200), ("2330", 1, None)]
    assert sorted(snapshot_stream.read_store(spark, str(tmp_path)).collect()) == _batch_result(spark, lines)


def test_quick_merges_leave_few_files_however_many_shuffle_partitions(spark, tmp_path, monkeypatch):
    """Each date lies in some files, and in one after packing; large dates take more."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = _weeks(spark, 3, 200, 2)
        snapshot_stream.merge_feed_batch(rows, 0, str(tmp_path / "quick"), packed=False)
        monkeypatch.setattr(snapshot_stream, "ROWS_PER_FILE", 80)
        snapshot_stream.merge_feed_batch(rows, 0, str(tmp_path / "large"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    large = snapshot_stream.snapshot_store(spark, str(tmp_path / "large")).files()
    assert all(1 < r["files"] <= 3 for r in large.collect())
    held = sorted(snapshot_stream.read_store(spark, str(tmp_path / "quick")).collect())
    packed = snapshot_stream.compact_store(spark, str(tmp_path / "quick"))
    files = packed.select("files_before", "files_after").distinct().collect()
    assert all(1 < r["files_before"] <= 4 and r["files_after"] == 1 for r in files)
    assert sorted(packed.drop("files_before", "files_after").collect()) == held and len(held) == 600


def test_snapshot_store_forgets_emptied_dates(spark, tmp_path):
    for file, code, left in (("a", "2330", 1), ("b", "Y1", 0)):
        rows = spark.createDataFrame([_line(DAY.format(file), 1, "20260717", code)], snapshot_stream.FEED_SCHEMA)
        winners = feed.latest_files(feed.feed_file_catalog(rows))
        snap = snapshot.normalize_feed(feed.rows_of_latest_files(rows, winners))
        feed_jobs.write_snapshot_store(snap, winners, str(tmp_path))
        assert feed_jobs.read_snapshot_store(spark, str(tmp_path)).count() == left


def test_newest_dates_skip_files_without_rows(spark):
    files = {f"x/stock_dist_2026070{n}.csv": "2330" if n in (1, 3) else "Y1" for n in range(1, 8)}
    rows = spark.createDataFrame([_line(f, 1, f[-12:-4], c) for f, c in files.items()], snapshot_stream.FEED_SCHEMA)
    winners = feed.latest_files(feed.feed_file_catalog(rows), count_kept=False).persist()
    for newest, k, want in ((True, 2, [3, 1]), (False, 1, [1]), (True, 3, [3, 1])):
        found = feed_jobs.kept_winners(rows, winners, k, newest)
        assert [r["date"].day for r in found] == want


def test_history_store_lasts(spark, tmp_path):
    """The store holds every security; the same pages again replace no file."""
    folder, store = data_dir("sf0.01"), tmp_path / "store"
    first = history_jobs.start_history_store(spark, folder, str(store))
    files = {p: p.stat().st_mtime_ns for p in store.glob("*_history.csv")}
    assert {p.name for p in files} == {f"{r[0]}_history.csv" for r in first.select("stock_id").distinct().collect()}
    pages = spark.read.parquet(f"{folder}/history_pages.parquet")
    again = history_jobs.update_history_store(spark, pages, str(store))
    assert sorted(again.drop("source").collect(), key=str) == sorted(first.drop("source").collect(), key=str)
    assert {p: p.stat().st_mtime_ns for p in store.glob("*_history.csv")} == files
    # With every page taken as fresh, only securities that have pages are replaced.
    history_jobs.update_history_store(spark, pages, str(store), incremental=False)
    changed = {p.name for p, t in files.items() if p.stat().st_mtime_ns != t}
    assert changed and changed <= {f"{r[0]}_history.csv" for r in pages.select("stock_id").distinct().collect()}
    assert len(changed) < len(files)


def test_feed_agreement(spark):
    """One difference of each kind, a band on one side only, and a date on one side only (made-up values)."""
    day, later = dt.date(2026, 7, 17), dt.date(2026, 7, 24)
    stored = [("2330", day, "1-999", 1, 10, Decimal("0.10")), ("2330", day, "1,000-5,000", 2, 20, Decimal("0.20")),
              ("2330", day, "5,001-10,000", 3, 30, None), ("2330", day, "1,000,001以上", 4, 40, Decimal("0.40")),
              ("2330", day, "10,001-15,000", 5, 50, None), ("2330", day, "合　計", 9, 99, None),
              ("0050", later, "1-999", 1, 1, None), (None, day, "1-999", 1, 1, None)]
    fed = [("2330", day, 1, 7, 10, Decimal("0.10")), ("2330", day, 2, 2, 21, Decimal("0.20")),
           ("2330", day, 3, 3, 30, Decimal("0.30")), ("2330", day, 15, 4, 40, Decimal("0.40")),
           ("2330", day, 17, 1, 1, None), ("0050", day, 1, 1, 1, None), (None, day, 1, 1, 1, None)]
    values = "holders bigint, shares bigint, pct decimal(9,2)"
    got = history.feed_agreement(
        spark.createDataFrame(stored, f"stock_id string, date date, band_label string, {values}"),
        spark.createDataFrame(fed, f"stock_id string, date date, level int, {values}"))
    assert [tuple(r) for r in got.collect()] == [("2330", day, 4, 1, 1, 1)]


def test_rows_of_a_store_are_copied_with_their_dates(spark, tmp_path):
    """Dates need not be counted before the rows are written (made-up rows)."""
    rows = spark.sql("SELECT '01' stock_id, date'2026-07-03' + 7 * id date, 15 level, 1L holders, 2L shares, "
                     "CAST(1 AS decimal(9,2)) pct FROM (SELECT CAST(id AS int) id FROM range(3))")
    feed_jobs.write_snapshot_store(rows, None, str(tmp_path))
    assert len(feed_jobs.stored_snapshot_dates(spark, str(tmp_path))) == 3
    assert sorted(feed_jobs.read_snapshot_store(spark, str(tmp_path)).collect()) == sorted(rows.collect())
