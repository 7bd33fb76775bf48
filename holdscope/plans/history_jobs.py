"""Jobs over stored history files and saved history pages.

Stored history has two stores: the main one under ``history/`` and the
watchlist backfill under ``watch_history/``.  Metrics, audits and the
refresh read the main store; loading, merging and data-quality listings
cover both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.operators import changes, concentration, history, ingest, repair
from holdscope.plans import feed_jobs
from holdscope.session import run_folder
from holdscope.sources import exports, history_files, pages
from holdscope.sources.tables import HISTORY_FILES, HISTORY_PAGES, read_table

DEFAULT_LOOKUP_DATES = (dt.date(2026, 3, 6), dt.date(2026, 3, 13))


def loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_files.history_load(read_table(spark, tables_dir, HISTORY_FILES))


def main_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.main_store_rows(loaded(spark, tables_dir))


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_metrics(main_rows(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY_PAGES)


# ---- loading and file audits ------------------------------------------------

def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded(spark, tables_dir).select(*history_files.LOADED_COLUMNS)


def history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_files.history_quarantine(read_table(spark, tables_dir, HISTORY_FILES))


def history_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_files.history_file_profile(read_table(spark, tables_dir, HISTORY_FILES))


def history_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_files.history_code_mismatch(loaded(spark, tables_dir))


def history_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_bad_dates(loaded(spark, tables_dir))


def stored_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.stored_dates(main_rows(spark, tables_dir))


def history_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_store_merge(loaded(spark, tables_dir))


def history_feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where stored history and the market feed hold the same security and date: bands whose values differ."""
    return history.feed_agreement(history_store_merge(spark, tables_dir), feed_jobs.snapshot_all(spark, tables_dir))


# ---- metrics ----------------------------------------------------------------

def history_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir)


def history_metrics_for_ids(spark: SparkSession, tables_dir: str, ids, as_written: bool = False) -> DataFrame:
    """History metrics of chosen codes only, matched exactly as text after trimming the requested ids."""
    wanted = sorted({str(i).strip() for i in ids if i is not None})
    rows = main_rows(spark, tables_dir).where(F.col("stock_id").isin(wanted))
    return history.history_metrics(rows, as_written=as_written)


def history_metrics_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_metrics(main_rows(spark, tables_dir), as_written=True)


def over_100_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.over_100_audit(main_rows(spark, tables_dir))


def no_signal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.no_signal_audit(metrics(spark, tables_dir))


def series_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.series_range(metrics(spark, tables_dir))


def date_lookup(spark: SparkSession, tables_dir: str, dates=DEFAULT_LOOKUP_DATES) -> DataFrame:
    return history.date_lookup(metrics(spark, tables_dir), dates)


def mid_tier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.mid_tier_share(metrics(spark, tables_dir))


def published_vs_computed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.published_vs_computed(main_rows(spark, tables_dir))


def history_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_consistency_audit(main_rows(spark, tables_dir))


def history_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_chart_series(metrics(spark, tables_dir))


def watchlist_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History metrics of the change report's top ten codes, matched exactly as text."""
    # At most ten codes, by construction.
    watch = feed_jobs.watchlist_codes(spark, tables_dir).select("stock_id")
    return metrics(spark, tables_dir).join(F.broadcast(watch), "stock_id", "left_semi")


# ---- pages ------------------------------------------------------------------

def page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_rows(_pages(spark, tables_dir)).select(*pages.PAGE_ROW_COLUMNS)


def page_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.page_dates(_pages(spark, tables_dir))


def band_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = loaded(spark, tables_dir).select("band_label").unionByName(
        pages.page_rows(_pages(spark, tables_dir)).select("band_label"))
    return history.band_label_profile(labels)


# ---- refresh ----------------------------------------------------------------

def missing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _pages(spark, tables_dir)
    offered = ingest.newest_page_offer(p, pages.page_dates(p))
    return ingest.missing_history(p.select("stock_id"), offered, main_rows(spark, tables_dir))


def _merged(p: DataFrame, stored: DataFrame, incremental: bool, codes: list[str] | None) -> DataFrame:
    """``stored`` upserted with the rows of pages ``p`` (of missing pairs only when ``incremental``)."""
    rows = pages.typed_page_rows(pages.page_rows(p))
    if codes is not None:
        stored = stored.where(F.col("stock_id").isin(codes))
        rows = rows.where(F.col("stock_id").isin(codes))
    if incremental:
        offered = ingest.newest_page_offer(p, pages.page_dates(p))
        todo = ingest.missing_history(p.select("stock_id"), offered, stored)
        rows = ingest.pages_for_pairs(rows, todo)
    return ingest.upsert_history(stored, rows)


def refresh_frame(spark: SparkSession, tables_dir: str, incremental: bool = True,
                  codes: list[str] | None = None) -> DataFrame:
    """Stored main-store rows upserted with page rows (not written)."""
    return _merged(_pages(spark, tables_dir), main_rows(spark, tables_dir), incremental, codes)


def start_history_store(spark: SparkSession, tables_dir: str, store: str, incremental: bool = True,
                        codes: list[str] | None = None) -> DataFrame:
    """Begin a history store, one CSV file per security, and refresh it from the saved pages.

    Every security's stored rows are written once; the refresh then rewrites
    only those that gain page rows.
    """
    stored = main_rows(spark, tables_dir)
    if codes is not None:
        stored = stored.where(F.col("stock_id").isin(codes))
    stored = stored.checkpoint()
    exports.write_history_csv(ingest.upsert_history(stored), store)
    merged = _merged(_pages(spark, tables_dir), stored, incremental, codes).checkpoint()
    _rewrite_touched(merged, store)
    return merged


def _rewrite_touched(merged: DataFrame, store: str) -> None:
    touched = merged.where(F.col("source") == "page").select("stock_id").distinct()
    exports.write_history_csv(merged.join(touched, "stock_id", "left_semi"), store)


def read_history_store(spark: SparkSession, store: str, more: tuple[str, ...] = ()) -> DataFrame:
    """A history store's rows, read by the loading rules of stored files; ``more`` names its other columns."""
    return history_files.history_load(exports.read_files_as_history_input(spark, store), more)


def update_history_store(spark: SparkSession, saved_pages: DataFrame, store: str, incremental: bool = True) -> DataFrame:
    """Merge saved pages into a history store that ``start_history_store`` began.

    Only files of securities that gain page rows are replaced, so a second run
    with the same pages changes nothing.  Pairs still missing are found again
    by the next run.
    """
    stored = read_history_store(spark, store).where(F.col("date").isNotNull())
    merged = _merged(saved_pages, stored, incremental, None).checkpoint()
    _rewrite_touched(merged, store)
    return merged


def history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return start_history_store(spark, tables_dir, run_folder(spark, "history-store"))


def history_full_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return start_history_store(spark, tables_dir, run_folder(spark, "history-store"), incremental=False)


def watchlist_history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = [r["stock_id"] for r in feed_jobs.watchlist_codes(spark, tables_dir).collect()]
    return start_history_store(spark, tables_dir, run_folder(spark, "history-store"), codes=codes)


def refreshed_history_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_metrics(refresh_frame(spark, tables_dir))


def history_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed history -> one CSV per security in the stored layout -> read back by the loading rules."""
    root = run_folder(spark, "history-export")
    exports.write_history_csv(refresh_frame(spark, tables_dir), root)
    return read_history_store(spark, root).select("stock_id", "date", "band_label", "seq", "holders", "shares", "pct")


def start_run_store(stored: DataFrame, store: str) -> None:
    """Begin a store for ``refresh_run``: every security's rows, one CSV file each, stamped with no run."""
    rows = ingest.upsert_history(stored).withColumn("run_week", F.lit(None).cast("date"))
    exports.write_history_csv(rows, store, ["run_week"])


def read_run_store(spark: SparkSession, store: str) -> DataFrame:
    rows = read_history_store(spark, store, ("run_week",)).where("date is not null")
    return rows.select("stock_id", "date", "band_label", "seq", "holders", "shares", "pct",
                       F.col("run_week").cast("date").alias("run_week"))


def refresh_run(spark: SparkSession, page_rows: DataFrame, store: str, week: dt.date) -> None:
    """One refresh of a lasting store: add the dates of typed page rows that it did not hold when the run began.

    What the store holds is never replaced.  A date whose pages gave no rows
    stays open for later runs.  Only securities that gain rows are rewritten,
    each in one step and stamped in its own file, so a run that was stopped is
    simply run again, and one that is repeated changes nothing.
    """
    held = read_run_store(spark, store)
    new = page_rows.join(held.select("stock_id", "date").distinct(), ["stock_id", "date"], "left_anti")
    new = ingest.upsert_history(None, new).withColumn("run_week", F.lit(week)).drop("source").checkpoint()
    if new.isEmpty():
        return
    kept = held.join(new.select("stock_id").distinct(), "stock_id", "left_semi")
    exports.write_history_csv(kept.unionByName(new), store, ["run_week"])


def history_refresh_runs(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One refresh run per calendar week of saved pages, oldest first, on one lasting store."""
    store = store or run_folder(spark, "history-runs")
    start_run_store(main_rows(spark, tables_dir), store)
    rows = pages.typed_page_rows(pages.page_rows(_pages(spark, tables_dir))).where("date is not null")
    rows = rows.withColumn("week", F.date_trunc("week", "fetched_at").cast("date")).checkpoint()
    # One entry per week in which pages were saved.
    for week in sorted(r["week"] for r in rows.select("week").distinct().collect()):
        refresh_run(spark, rows.where(F.col("week") == week).drop("week"), store, week)
    return read_run_store(spark, store)


def history_store_repair(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Both history stores as one clean store, one CSV file per security, and what was mended."""
    store = store or run_folder(spark, "repaired-history")
    exports.write_history_csv(repair.repaired_history(loaded(spark, tables_dir)), store, repair.REPAIR_FLAGS)
    return read_history_store(spark, store, repair.REPAIR_FLAGS).select(
        "stock_id", "date", "band_label", "seq", "holders", "shares", "pct",
        *[F.col(c).cast("boolean").alias(c) for c in repair.REPAIR_FLAGS])


# ---- feed and history together ----------------------------------------------

def snapshot_backfill(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Complete the snapshot store from stored history and saved pages; written by year and date."""
    store = store or run_folder(spark, "completed-snapshots")
    full = ingest.complete_snapshot(feed_jobs.feed_to_snapshot(spark, tables_dir), refresh_frame(spark, tables_dir))
    feed_jobs.write_snapshot_store(full, None, store)
    return feed_jobs.read_snapshot_store(spark, store, more=("source",))


def weekly_run(spark: SparkSession, tables_dir: str, folder: str | None = None, n: int = 10) -> DataFrame:
    """The whole weekly run, each stage working from what the one before it stored below ``folder``.

    ``snapshots`` holds the snapshot store, ``report`` the ranked change report as
    one CSV file, and ``history`` the refreshed history of the ``n`` top-ranked
    codes, one CSV file each.  Returns those codes with their weekly metrics; a
    code without history has one row of nulls.  A second run on the same input
    stores the same data.
    """
    folder = (folder or run_folder(spark, "weekly-run")).rstrip("/")
    feed_jobs.feed_to_snapshot(spark, tables_dir, f"{folder}/snapshots")
    newest = feed_jobs.stored_snapshot_dates(spark, f"{folder}/snapshots")[-2:]
    snap = feed_jobs.read_snapshot_store(spark, f"{folder}/snapshots", newest)
    dates = spark.createDataFrame([(d,) for d in newest], "date date")
    exports.write_report_csv(changes.change_report(
        concentration.concentration_panel(snap), dates, feed_jobs.names(spark, tables_dir)), f"{folder}/report")
    watch = exports.read_report_csv(spark, f"{folder}/report", changes.REPORT_TYPES).where(F.col("rank") <= n)
    # At most n rows.
    watch = watch.select("rank", "stock_id", "stock_name", "curr_100", "diff_100").checkpoint()
    codes = [r["stock_id"] for r in watch.collect()]
    start_history_store(spark, tables_dir, f"{folder}/history", codes=codes)
    found = history.history_metrics(read_history_store(spark, f"{folder}/history"))
    return watch.join(found.where(F.col("stock_id").isin(codes)), "stock_id", "left").select(
        "rank", "stock_id", "stock_name", "curr_100", "diff_100", *history.METRIC_COLUMNS[1:])
