"""What the weekly change reports show when read over time.

* ``accumulation_streaks``: how long large holders keep adding to a security.
* ``false_changes``: changes that come from a missing total, not from trading.
* ``report_revisions``: what files that landed later changed in each report.

A week is a snapshot date market-wide; a security that is missing on one
breaks its own series there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdscope.functions.measures import percent_of
from holdscope.operators.changes import compare_dates, consecutive_date_pairs, report_order
from holdscope.operators.concentration import tier_sums
from holdscope.operators.joins import measured_broadcast
from holdscope.operators.ranking import rank_rows

# Shares are ratios of doubles; smaller differences are no change.
NO_CHANGE = 1e-9


def accumulation_streaks(trend: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Every longest run of weekly rises in a listed security's over-100-lot share.

    A missing week, a null, a standstill or a fall ends a run.  ``start_date``
    is the week before the first rise; ``ongoing`` runs reach the newest week.
    """
    # One row per snapshot date.
    weeks = dates.select("date").distinct().withColumn("week", F.row_number().over(Window.orderBy("date")))
    weeks, n_weeks = measured_broadcast(weeks)
    own = Window.partitionBy("stock_id").orderBy("week")
    steps = trend.join(names.select("stock_id", "stock_name"), "stock_id").join(weeks, "date").select(
        "stock_id", "stock_name", "date", "week", "pct_100", F.lag("week").over(own).alias("before"),
        F.lag("date").over(own).alias("from_date"), F.lag("pct_100").over(own).alias("from_pct"))
    rises = steps.where((F.col("before") == F.col("week") - 1) & (F.col("pct_100") - F.col("from_pct") > NO_CHANGE))
    # Weeks that follow each other are as far ahead of their number among the rises.
    runs = rises.withColumn("run", F.col("week") - F.row_number().over(own)).groupBy("stock_id", "stock_name", "run").agg(
        F.min("from_date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_rises"), F.min_by("from_pct", "week").alias("start_pct"),
        F.max_by("pct_100", "week").alias("end_pct"), (F.max("week") == n_weeks).alias("ongoing"))
    return runs.select("stock_id", "stock_name", "start_date", "end_date", "n_rises", "start_pct", "end_pct",
                       (F.col("end_pct") - F.col("start_pct")).alias("rise"), "ongoing")


def false_changes(snapshot: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Report rows whose change rests on a total that is missing, null or 0 on either date.

    The report counts such a share as 0.  ``band_diff_100`` is the change that
    the bands themselves show, null where they sum to 0.
    """
    sums = tier_sums(snapshot)
    usable = F.coalesce(F.col("total_reported"), F.lit(0)) != 0
    shares = sums.where("present_100").select(
        "stock_id", "date", F.when(usable, percent_of("shares_100", "total_reported")).otherwise(0.0).alias("share"),
        (~usable).cast("int").alias("bad"), percent_of("shares_100", "band_sum").alias("band"))
    rows = compare_dates(shares, consecutive_date_pairs(dates), names, ["share", "bad", "band"], prefix="")
    ranked = rank_rows(rows, report_order("diff_share"), group=["date"])
    now, before = F.col("curr_bad") == 1, F.col("prev_bad") == 1
    fault = F.when(now & before, "both").when(now, "current").when(before, "previous")
    return ranked.where(F.col("diff_share").isNotNull() & fault.isNotNull()).select(
        "date", "prev_date", "stock_id", "stock_name", "rank", F.col("diff_share").alias("diff_100"),
        fault.alias("fault"), F.col("diff_band").alias("band_diff_100"))


def report_files(catalog: DataFrame) -> DataFrame:
    """The two files behind each date's report: ``report`` (final, first), ``date, file_name, role``.

    ``final`` reports take the latest file of every date.  ``first`` reports
    take what had landed when the first file of the date did.  ``catalog`` has one row per
    landed file; the comparison stays among files of snapshot dates.
    """
    files = catalog.where(F.col("date").isNotNull()).select("date", "file_name", "landed_at", "n_kept")
    newest = F.max(F.struct("landed_at", "file_name", "n_kept"))

    def in_use(df: DataFrame, *key: str) -> DataFrame:
        return df.groupBy(*key, "date").agg(newest.alias("f")).where("f.n_kept > 0").select(
            *key, "date", F.col("f.file_name").alias("file_name"))

    final = in_use(files)
    pairs = consecutive_date_pairs(final)
    final = pairs.select(F.lit("final").alias("report"), F.col("date").alias("report_date"), F.explode(F.array(
        F.struct("date", F.lit("curr").alias("role")),
        F.struct(F.col("prev_date").alias("date"), F.lit("prev").alias("role")))).alias("x")).select(
        "report", "report_date", "x.date", "x.role").join(final, "date")
    # Every date's first landing, met with what had landed by then of it and of earlier dates.
    moments = pairs.select("date").join(files, "date").groupBy(F.col("date").alias("report_date")).agg(
        F.min("landed_at").alias("moment"))
    known = in_use(files.join(F.broadcast(moments), (F.col("landed_at") <= F.col("moment"))
                              & (F.col("date") <= F.col("report_date"))), "report_date")
    back = Window.partitionBy("report_date").orderBy(F.desc("date"))
    first = known.withColumn("n", F.row_number().over(back)).withColumn(
        "newest", F.max("date").over(Window.partitionBy("report_date"))).where(
        "n <= 2 and newest = report_date").withColumn("n_dates", F.count(F.lit(1)).over(
            Window.partitionBy("report_date"))).where("n_dates = 2").select(
        F.lit("first").alias("report"), "report_date", "date",
        F.when(F.col("n") == 1, "curr").otherwise("prev").alias("role"), "file_name")
    return final.select(*first.columns).unionByName(first)


def report_revisions(panel: DataFrame, files: DataFrame, names: DataFrame) -> DataFrame:
    """Securities whose rank or change differs between a date's first report and its final one.

    ``panel`` holds each file's shares (``file_name, stock_id, pct_100``) and
    ``files`` what ``report_files`` gives: every report is put together from one
    pass over the feed.
    """
    side, _ = measured_broadcast(files.select("report", "report_date", "role", "file_name"))
    values = panel.join(side, "file_name").join(names.select("stock_id"), "stock_id")
    rows = values.groupBy("report", "report_date", "stock_id").agg(
        F.max(F.when(F.col("role") == "curr", F.col("pct_100"))).alias("curr"),
        F.max(F.when(F.col("role") == "prev", F.col("pct_100"))).alias("prev")).where("curr is not null")
    ranked = rank_rows(rows.withColumn("diff_100", F.col("curr") - F.col("prev")), report_order(),
                       group=["report", "report_date"])
    both = ranked.groupBy(F.col("report_date").alias("date"), "stock_id").agg(*[
        F.max(F.when(F.col("report") == r, F.col(c))).alias(f"{r}_{c}") for c in ("rank", "diff_100")
        for r in ("first", "final")])
    same = F.col("first_diff_100").eqNullSafe(F.col("final_diff_100")) | F.coalesce(
        F.abs(F.col("first_diff_100") - F.col("final_diff_100")) <= NO_CHANGE, F.lit(False))
    return both.where(~same | ~F.col("first_rank").eqNullSafe(F.col("final_rank")))
