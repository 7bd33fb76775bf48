"""Jobs over the landed market feed and the name list.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  Jobs that need only the newest snapshots first reduce
the feed to its per-file catalog, pick the few files that matter, and pass
their names to the scan as a filter, so the other dates' rows are never
parsed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.operators import changes, concentration, signals, snapshot, versions, weekly
from holdscope.operators.joins import measured_broadcast
from holdscope.session import run_folder
from holdscope.sources import exports, feed, securities
from holdscope.sources.tables import FEED_ROWS, SECURITY_LIST, read_table

DEFAULT_TREND_IDS = ("000001",)
DEFAULT_MOVERS_LEVEL = 12
DEFAULT_MOVERS_N = 10


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_ROWS)


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return securities.security_names(read_table(spark, tables_dir, SECURITY_LIST))


def winning_files(spark: SparkSession, tables_dir: str, count_kept: bool = True) -> DataFrame:
    """The file that counts for each snapshot date, computed once and checkpointed (one row per date).

    Without ``count_kept`` there is no ``n_kept``, and no code or level is
    read to find the files.
    """
    winners = feed.latest_files(feed.feed_file_catalog(_feed(spark, tables_dir)), count_kept)
    return measured_broadcast(winners)[0]


def kept_winners(feed_rows: DataFrame, winners: DataFrame, k: int, newest: bool = True) -> list:
    """The ``k`` newest (or oldest) winning files that keep at least one snapshot row.

    Candidates are looked at from that end, twice as many each time, until
    ``k`` are found; normally the first look is enough.
    """
    order = F.desc("date") if newest else F.asc("date")
    found, left, look = [], winners, k
    while len(found) < k and (some := left.orderBy(order).limit(look).collect()):
        kept = feed.files_with_rows(feed_rows, [r["file_name"] for r in some])
        found += [r for r in some if r["file_name"] in kept]
        last = F.lit(some[-1]["date"])
        left = winners.where(F.col("date") < last if newest else F.col("date") > last)
        look *= 2
    return found[:k]


def snapshot_dates(winners: DataFrame) -> DataFrame:
    """Snapshot dates: one row per date whose latest file keeps a row."""
    return feed.snapshot_dates(winners)


def snapshot_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed snapshot over every date, lazily (not written)."""
    rows = feed.rows_of_latest_files(_feed(spark, tables_dir), winning_files(spark, tables_dir))
    return snapshot.normalize_feed(rows)


def _snapshot_of(spark: SparkSession, tables_dir: str, winners: DataFrame,
                 chosen: list) -> tuple[DataFrame, DataFrame]:
    picked: dict[str, date] = {r["file_name"]: r["date"] for r in chosen}
    rows = feed.rows_of_files(_feed(spark, tables_dir), picked)
    dates = winners.where(F.col("file_name").isin(list(picked))).select("date")
    return snapshot.normalize_feed(rows), dates


def snapshot_newest(spark: SparkSession, tables_dir: str, k: int = 2) -> tuple[DataFrame, DataFrame]:
    """The typed snapshot of the ``k`` newest dates only, and those dates.

    The newest winning files (at most ``k``) are picked first and their names
    filtered at the scan, so other dates are never parsed.
    """
    winners = winning_files(spark, tables_dir, count_kept=False)
    return _snapshot_of(spark, tables_dir, winners, kept_winners(_feed(spark, tables_dir), winners, k))


def snapshot_span(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed snapshot of the oldest and newest dates only, and those dates."""
    winners, rows = winning_files(spark, tables_dir, count_kept=False), _feed(spark, tables_dir)
    ends = kept_winners(rows, winners, 1, newest=False) + kept_winners(rows, winners, 1)
    return _snapshot_of(spark, tables_dir, winners, ends)


# ---- snapshot store ---------------------------------------------------------

def _write_partitions(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def write_snapshot_store(snap: DataFrame, winners: DataFrame | None, store: str) -> None:
    """Write snapshot rows partitioned by year and date; a rerun replaces only the dates it carries.

    The rebalance hint lets adaptive execution pack each date into few files
    of the advisory size, splitting dates that are large.  The dates of
    ``winners`` are written beside the rows, so that a date whose newest file
    keeps no row any more is known to be empty.  Without ``winners`` the rows are
    written as they lie, for those that come from a store already, and their
    dates are counted in what was written.
    """
    store = store.rstrip("/")
    out = snap.withColumn("year", F.year("date"))
    if winners is not None:
        out = out.hint("rebalance", "year", "date")
    _write_partitions(out.sortWithinPartitions("year", "date"), f"{store}/rows", "year", "date")
    if winners is None:
        written = snap.sparkSession.read.schema("year int, date date").parquet(f"{store}/rows")
        winners = written.groupBy("date").agg(F.count(F.lit(1)).alias("n_kept"))
    # One short row per date.
    _write_partitions(winners.select("date", "n_kept").coalesce(1), f"{store}/dates", "date")


def stored_snapshot_dates(spark: SparkSession, store: str) -> list[date]:
    """The dates that a snapshot store holds, oldest first (one a week, so a short list)."""
    dates = spark.read.schema("n_kept bigint, date date").parquet(f"{store.rstrip('/')}/dates")
    return sorted(r["date"] for r in feed.snapshot_dates(dates).collect())


def read_snapshot_store(spark: SparkSession, store: str, dates: list[date] | None = None,
                        more: tuple[str, ...] = ()) -> DataFrame:
    """Read the snapshot store, or some of its dates; partition values keep their declared types.

    ``more`` names text columns that the store has besides.
    """
    schema = "stock_id string, level int, holders bigint, shares bigint, pct decimal(9,2), year int, date date"
    held = stored_snapshot_dates(spark, store) if dates is None else dates
    df = spark.read.schema(", ".join([schema, *[f"{c} string" for c in more]])).parquet(f"{store.rstrip('/')}/rows")
    return df.where(F.col("date").isin(held)).select(*snapshot.SNAPSHOT_COLUMNS, *more)


def feed_to_snapshot(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Landed feed files -> typed weekly snapshot store (written), read back from the store."""
    store = store or run_folder(spark, "snapshot-store")
    winners = winning_files(spark, tables_dir)
    rows = feed.rows_of_latest_files(_feed(spark, tables_dir), winners)
    write_snapshot_store(snapshot.normalize_feed(rows), winners, store)
    return read_snapshot_store(spark, store)


def snapshot_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot -> per-date CSV files with BOM under year folders -> read back and typed."""
    out = run_folder(spark, "snapshot-csv")
    exports.write_snapshot_csv(snapshot_all(spark, tables_dir), out)
    return exports.read_snapshot_csv(spark, out)


# ---- feed audits ------------------------------------------------------------

def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.feed_conflicts(_feed(spark, tables_dir))


def feed_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.feed_value_audit(_feed(spark, tables_dir))


def feed_file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.feed_file_discovery(_feed(spark, tables_dir))


def snapshot_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.snapshot_consistency_audit(snapshot_all(spark, tables_dir))


# ---- name list --------------------------------------------------------------

def security_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names(spark, tables_dir)


def name_list_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return securities.name_list_duplicates(read_table(spark, tables_dir, SECURITY_LIST))


# ---- concentration ----------------------------------------------------------

def concentration_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.concentration_panel(snapshot_all(spark, tables_dir))


def concentration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.concentration_trend(snapshot_all(spark, tables_dir))


def concentration_trend_for_ids(spark: SparkSession, tables_dir: str, ids=DEFAULT_TREND_IDS) -> DataFrame:
    """The trend of chosen codes; the code filter is applied to the feed before parsing."""
    wanted = sorted({str(i).strip() for i in ids if i is not None})
    raw = feed.rows_of_latest_files(_feed(spark, tables_dir), winning_files(spark, tables_dir))
    # Codes are compared after trimming, so the filter runs on the trimmed code.
    raw = raw.where(feed.feed_stock_id().isin(wanted))
    return concentration.concentration_trend(snapshot.normalize_feed(raw))


def holder_count_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders per large-holder tier and their share of all holders, per security and snapshot date."""
    return concentration.holder_count_trend(snapshot_all(spark, tables_dir))


def holder_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder counts between the two newest snapshots, ranked by the largest fall in holders."""
    snap, dates = snapshot_newest(spark, tables_dir, 2)
    return changes.holder_count_changes(concentration.holder_count_trend(snap), dates, names(spark, tables_dir))


def latest_tier_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.latest_tier_values(concentration_trend(spark, tables_dir))


def tier_and_total_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.tier_and_total_shares(snapshot_all(spark, tables_dir))


def trend_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.chart_series(concentration_trend(spark, tables_dir), concentration.PCT_COLUMNS)


# ---- change reports ---------------------------------------------------------

def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dates = snapshot_newest(spark, tables_dir, 2)
    return changes.report_dates(dates)


def change_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked change report between the two newest snapshots (not exported)."""
    snap, dates = snapshot_newest(spark, tables_dir, 2)
    panel = concentration.concentration_panel(snap)
    return changes.change_report(panel, dates, names(spark, tables_dir))


def change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change report, also exported as one CSV file with header and BOM in rank order."""
    report = change_report_frame(spark, tables_dir)
    exports.write_report_csv(report, run_folder(spark, "change-report"))
    return report


def report_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change report -> one CSV with BOM -> read back as text and converted to the report's types."""
    path = run_folder(spark, "change-report")
    exports.write_report_csv(change_report_frame(spark, tables_dir), path)
    return exports.read_report_csv(spark, path, changes.REPORT_TYPES)


def top_report_rows(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The first ``n`` change-report rows by rank, without ranking the whole report."""
    snap, dates = snapshot_newest(spark, tables_dir, 2)
    return changes.top_report_rows(concentration.concentration_panel(snap), dates, names(spark, tables_dir), n)


def top_gainers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return changes.top_gainers(top_report_rows(spark, tables_dir, n))


def watchlist_codes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return changes.watchlist_codes(top_report_rows(spark, tables_dir, n))


def watchlist_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = [r["stock_id"] for r in watchlist_codes(spark, tables_dir).collect()]
    return concentration_trend_for_ids(spark, tables_dir, codes)


def change_report_all_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners = winning_files(spark, tables_dir)
    snap = snapshot.normalize_feed(feed.rows_of_latest_files(_feed(spark, tables_dir), winners))
    return changes.change_report_all_weeks(concentration.concentration_panel(snap), snapshot_dates(winners),
                                           names(spark, tables_dir))


def weekly_top_gainers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    winners = winning_files(spark, tables_dir)
    snap = snapshot.normalize_feed(feed.rows_of_latest_files(_feed(spark, tables_dir), winners))
    return changes.weekly_top(concentration.concentration_panel(snap), snapshot_dates(winners),
                              names(spark, tables_dir), n)


def _movers(spark: SparkSession, tables_dir: str, min_level: int, n: int, absolute: bool,
            span: str) -> DataFrame:
    tier = changes.movers_tier(min_level)
    if span == "latest":
        snap, dates = snapshot_newest(spark, tables_dir, 2)
        pairs = changes.newest_pair(dates)
    else:
        snap, dates = snapshot_span(spark, tables_dir)
        pairs = changes.span_pair(dates)
    panel = concentration.concentration_panel(snap, (tier,))
    return changes.top_movers(panel, pairs, names(spark, tables_dir), n, absolute, tier=tier.name)


def top_movers(spark: SparkSession, tables_dir: str, min_level: int = DEFAULT_MOVERS_LEVEL,
               n: int = DEFAULT_MOVERS_N) -> DataFrame:
    return _movers(spark, tables_dir, min_level, n, absolute=False, span="latest")


def top_movers_absolute(spark: SparkSession, tables_dir: str, min_level: int = DEFAULT_MOVERS_LEVEL,
                        n: int = DEFAULT_MOVERS_N) -> DataFrame:
    return _movers(spark, tables_dir, min_level, n, absolute=True, span="latest")


def top_movers_all_span(spark: SparkSession, tables_dir: str, min_level: int = DEFAULT_MOVERS_LEVEL,
                        n: int = DEFAULT_MOVERS_N) -> DataFrame:
    return _movers(spark, tables_dir, min_level, n, absolute=False, span="all")


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap, dates = snapshot_newest(spark, tables_dir, 2)
    return changes.listing_changes(snap, dates, names(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap, dates = snapshot_newest(spark, tables_dir, 1)
    return changes.listing_coverage(snap, dates, names(spark, tables_dir))



# ---- reports over time ------------------------------------------------------

def _snapshot_and_dates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    winners = winning_files(spark, tables_dir)
    return snapshot.normalize_feed(feed.rows_of_latest_files(_feed(spark, tables_dir), winners)), snapshot_dates(winners)


def accumulation_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of weekly rises in large holders' share, to see where they keep buying."""
    snap, dates = _snapshot_and_dates(spark, tables_dir)
    return weekly.accumulation_streaks(concentration.concentration_trend(snap), dates, names(spark, tables_dir))


def false_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes in the weekly reports that a missing total made up, with what the bands show."""
    return weekly.false_changes(*_snapshot_and_dates(spark, tables_dir), names(spark, tables_dir))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What files that landed later changed in each weekly report, for back-tests without later knowledge."""
    rows = _feed(spark, tables_dir)
    catalog, _ = measured_broadcast(feed.feed_file_catalog(rows))
    files = weekly.report_files(catalog).checkpoint()
    # Each file is read once, however many reports it is in.
    wanted, _ = measured_broadcast(files.select("file_name", "date").distinct())
    snap = snapshot.normalize_feed(rows.join(wanted, "file_name"), ["file_name"])
    panel = concentration.concentration_panel(snap, version=["file_name"])
    return weekly.report_revisions(panel, files, names(spark, tables_dir))


def snapshot_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The snapshot store with every earlier version of its rows, written date by date and read back."""
    store = store or run_folder(spark, "snapshot-versions")
    rows = _feed(spark, tables_dir)
    files = versions.landings(feed.feed_file_catalog(rows)).checkpoint()
    # One short row per date.
    dates = [r["date"] for r in files.select("date").distinct().collect()]
    versions.version_store(spark, store).replace(versions.snapshot_versions(rows, files), dates)
    return versions.read_versions(spark, store)


# ---- what changes mean ------------------------------------------------------

def change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why large holders' share changed each week: holders, their holdings or the total."""
    return signals.change_drivers(*_snapshot_and_dates(spark, tables_dir), names(spark, tables_dir))


def unusual_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly changes that are out of the ordinary for the security itself, as alerts."""
    winners = winning_files(spark, tables_dir)
    listed, _ = measured_broadcast(names(spark, tables_dir))
    # Only listed codes can give an alert, so others are left out before anything is shuffled or parsed.
    rows = feed.rows_of_latest_files(_feed(spark, tables_dir), winners).join(
        listed.select(F.col("stock_id").alias("listed")), feed.feed_stock_id() == F.col("listed"), "left_semi")
    trend = concentration.concentration_trend(snapshot.normalize_feed(rows))
    return signals.unusual_moves(trend, snapshot_dates(winners), listed)


def report_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the weekly ranking tells anything about the weeks after it."""
    return signals.report_backtest(*_snapshot_and_dates(spark, tables_dir), names(spark, tables_dir))
