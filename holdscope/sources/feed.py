"""Landed market-wide feed files.

The feed arrives as one CSV file per data date under
``landing/<day>/<time>/stock_dist_<yyyyMMdd>.csv``.  A date may land many
times (re-downloads, late corrections) and stray copies such as ``.bak``
files sit beside the real ones.  Only names of the exact snapshot form count,
a file's date is the first cell of its lowest line, and for each date only the
latest-landed file is used.

Everything here reduces the feed to a per-file catalog (one row per file)
before touching the rows, so the large table is scanned, never shuffled by
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdscope.functions.bands import ADJUSTMENT_LEVEL
from holdscope.functions.text import parse_yyyymmdd, trim_ws
from holdscope.operators.joins import measured_broadcast

# Last path segment of a snapshot feed file: exactly stock_dist_ + 8 digits + .csv.
FEED_FILE_NAME = r"(^|/)stock_dist_(\d{8})\.csv$"

# Government bonds carry codes starting with this letter; they are not securities
# of interest for ownership concentration.
BOND_PREFIX = "Y"


def is_feed_file(file_name="file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.rlike(FEED_FILE_NAME)


def feed_level(c="level") -> Column:
    """Band level from its text: trimmed, integer digits only, else null."""
    level = F.col(c) if isinstance(c, str) else c
    return F.coalesce(level.try_cast("int"), trim_ws(level).try_cast("int"))


def feed_stock_id(c="code") -> Column:
    """Security code with surrounding Unicode white space removed."""
    return trim_ws(c)


def kept_in_snapshot(stock_id: Column, level: Column) -> Column:
    """Rows a snapshot keeps: not a bond, not the adjustment level."""
    return ~F.coalesce(stock_id.startswith(BOND_PREFIX), F.lit(False)) & ~level.eqNullSafe(ADJUSTMENT_LEVEL)


def first_day() -> Column:
    """Aggregate over a file's rows: the data date of its lowest line, eight digits, else null.

    The date is compared as a number: with text in it the aggregate would have to sort the feed.
    """
    text, number = trim_ws("data_date"), F.col("data_date").try_cast("int")
    day = F.coalesce(
        # Eight characters that make so large a number are eight digits, with nothing to trim.
        F.when((F.length("data_date") == 8) & (number >= 10_000_000), number),
        F.when((F.length(text) == 8) & ~text.startswith("+"), text.try_cast("int")))
    return F.lpad(F.min_by(day, "line_no").cast("string"), 8, "0")


def feed_file_catalog(feed_rows: DataFrame) -> DataFrame:
    """One row per landed file with the snapshot naming.

    Columns: file_name, date (the first line's data date), name_date (the date
    in the name), landed_at, n_lines (repeats counted) and n_kept (lines a
    snapshot keeps: not bonds, not adjustments).  One partial + final
    aggregate; the result has one row per file, so it stays small however
    large the files are.
    """
    kept = kept_in_snapshot(feed_stock_id(), feed_level())
    catalog = feed_rows.groupBy("file_name").agg(
        first_day().alias("first_day"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kept).alias("n_kept"),
    ).where(is_feed_file())
    return catalog.select(
        "file_name",
        parse_yyyymmdd("first_day").alias("date"),
        F.try_to_date(F.regexp_extract("file_name", FEED_FILE_NAME, 2), "yyyyMMdd").alias("name_date"),
        "landed_at", "n_lines", "n_kept",
    )


def latest_files(catalog: DataFrame, count_kept: bool = True) -> DataFrame:
    """The file that counts for each date: greatest landed_at, then greatest file_name."""
    columns = ["landed_at", "file_name"] + ["n_kept"] * count_kept
    best = catalog.where(F.col("date").isNotNull()).groupBy("date").agg(F.max(F.struct(*columns)).alias("w"))
    return best.select("date", *(F.col(f"w.{c}").alias(c) for c in columns))


def files_with_rows(feed_rows: DataFrame, files: list[str]) -> set[str]:
    """Those of a few named files of which a snapshot keeps a row; only their codes and levels are read."""
    kept = kept_in_snapshot(feed_stock_id(), feed_level())
    rows = feed_rows.where(F.col("file_name").isin(files)).where(kept)
    return {r["file_name"] for r in rows.select("file_name").distinct().collect()}


def snapshot_dates(winners: DataFrame) -> DataFrame:
    """Dates that have a snapshot: their latest file keeps at least one row."""
    return winners.where(F.col("n_kept") > 0).select("date")


def rows_of_latest_files(feed_rows: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Feed rows of the file that counts for each date, with a ``date`` column added.

    The winners table has one row per date; it is measured and broadcast, so
    the feed is streamed past it without a shuffle.
    """
    if winners is None:
        winners = latest_files(feed_file_catalog(feed_rows))
    side, _ = measured_broadcast(winners.select("file_name", "date"))
    return feed_rows.join(side, "file_name")


def rows_of_files(feed_rows: DataFrame, file_dates: dict[str, object]) -> DataFrame:
    """Feed rows of a few named files, with their dates; the names reach the scan as a filter."""
    names = list(file_dates)
    if not names:
        return feed_rows.where(F.lit(False)).withColumn("date", F.lit(None).cast("date"))
    mapping = F.create_map(*[x for name in names for x in (F.lit(name), F.lit(file_dates[name]))])
    return (feed_rows.where(F.col("file_name").isin(names))
            .withColumn("date", mapping[F.col("file_name")].cast("date")))
