"""Typed weekly snapshots built from the landed feed, and their audits.

A snapshot row is ``(stock_id, date, level, holders, shares, pct)``: one
security's holders and shares in one band on one date.  The snapshot is
hash-partitioned by ``(stock_id, date)``; that single shuffle serves the
key de-duplication and every later per-security-date aggregate, which then
run without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdscope.functions.bands import TOP_BAND_LEVEL, TOTAL_LEVEL
from holdscope.functions.measures import floor_div
from holdscope.functions.text import parse_percent, parse_whole, trim_ws
from holdscope.operators.joins import measured_broadcast
from holdscope.sources.feed import (
    feed_file_catalog,
    feed_level,
    feed_stock_id,
    is_feed_file,
    kept_in_snapshot,
)

SNAPSHOT_COLUMNS = ["stock_id", "date", "level", "holders", "shares", "pct"]
SNAPSHOT_KEY = ["stock_id", "date", "level"]


def typed_feed(rows: DataFrame) -> DataFrame:
    """Feed rows (with a ``date`` column) as typed snapshot candidates, bonds and adjustments dropped.

    Codes are trimmed before the bond filter, counts and percents are read
    leniently (whole-valued integer, decimal or scientific text; anything
    else null).  ``line_no`` and ``file_name`` are kept for de-duplication.
    """
    typed = rows.select(
        "file_name", "line_no", "date",
        feed_stock_id().alias("stock_id"),
        feed_level().alias("level"),
        parse_whole("holders").alias("holders"),
        parse_whole("shares").alias("shares"),
        parse_percent("pct").alias("pct"),
    )
    return typed.where(kept_in_snapshot(F.col("stock_id"), F.col("level")))


def normalize_feed(rows: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """Rows of the files that count (one file per date) as the typed snapshot.

    With several files per date, ``version`` names the columns that tell them
    apart; they are kept, and each file gives a snapshot of its own.

    One row per ``(stock_id, date, level)``; when a key repeats in the file the
    highest line wins.  Unlisted codes, zero totals and securities without a
    total row all stay.  Each value is taken with its own ``max_by`` over
    fixed-width types, so the de-duplication is a hash aggregate with a
    map-side partial step rather than a sort.
    """
    # Only the key (code, level) is read before the shuffle; counts are parsed
    # after it, spread over all shuffle partitions.
    keyed = rows.select("line_no", "date", *version, feed_stock_id().alias("stock_id"), feed_level().alias("level"),
                        "holders", "shares", "pct")
    keyed = keyed.where(kept_in_snapshot(F.col("stock_id"), F.col("level"))).repartition("stock_id", "date")
    typed = keyed.select("line_no", "date", *version, "stock_id", "level",
                         parse_whole("holders").alias("holders"), parse_whole("shares").alias("shares"),
                         parse_percent("pct").alias("pct"))
    return highest_lines(typed, version)


def highest_lines(typed: DataFrame, version: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot key (and ``version``) of typed feed rows: the values of its highest line."""
    latest = typed.groupBy(*SNAPSHOT_KEY, *version).agg(
        *[F.max_by(c, "line_no").alias(c) for c in ("holders", "shares", "pct")])
    return latest.select(*SNAPSHOT_COLUMNS, *version)


def feed_conflicts(feed_rows: DataFrame) -> DataFrame:
    """Snapshot keys whose landed files disagree, over every file with the snapshot naming.

    ``n_files`` counts files carrying the key, ``n_versions`` the distinct
    (holders, shares, pct) triples, null being a value of its own.
    """
    catalog = feed_file_catalog(feed_rows).where(F.col("date").isNotNull()).select("file_name", "date")
    side, _ = measured_broadcast(catalog)
    rows = feed_rows.where(is_feed_file()).join(side, "file_name")
    typed = typed_feed(rows)
    # Sets stay as small as the number of times a date landed.
    per_key = typed.groupBy(*SNAPSHOT_KEY).agg(
        F.size(F.collect_set("file_name")).cast("bigint").alias("n_files"),
        F.size(F.collect_set(F.struct("holders", "shares", "pct"))).cast("bigint").alias("n_versions"),
    )
    return per_key.where(F.col("n_versions") > 1)


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def feed_value_audit(feed_rows: DataFrame) -> DataFrame:
    """Per landed file: lines, blank and unreadable cells, scientific notation and repeated lines.

    A repeated line is an exact copy of another, and copies share their file
    and line number, so lines are counted per ``(file_name, line_no)`` with
    the cell checks done before the shuffle: only small flags cross it, and
    the per-file sums are partial aggregates.
    """
    shares = F.col("shares")
    blank_s = _blank(shares)
    flags = feed_rows.select(
        "file_name", "line_no",
        _blank(F.col("holders")).cast("int").alias("blank_h"),
        blank_s.cast("int").alias("blank_s"),
        (~blank_s & parse_whole(shares).isNull()).cast("int").alias("bad_s"),
        (~blank_s & shares.rlike("[Ee]")).cast("int").alias("sci_s"),
    )
    per_line = flags.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in ("blank_h", "blank_s", "bad_s", "sci_s")])
    n = F.col("copies")
    per_file = per_line.groupBy("file_name").agg(
        F.sum(n).alias("n_lines"),
        F.sum(n * F.col("blank_h")).alias("blank_holders"),
        F.sum(n * F.col("blank_s")).alias("blank_shares"),
        F.sum(n * F.col("bad_s")).alias("bad_shares"),
        F.sum(n * F.col("sci_s")).alias("sci_shares"),
        F.sum(n - 1).alias("dup_lines"),
    )
    return per_file.select("file_name", *[F.col(c).cast("bigint") for c in
                                          ["n_lines", "blank_holders", "blank_shares", "bad_shares",
                                           "sci_shares", "dup_lines"]])


def feed_file_discovery(feed_rows: DataFrame) -> DataFrame:
    """Landed files whose names follow the exact snapshot naming, with the date in the name."""
    catalog = feed_file_catalog(feed_rows)
    return catalog.where(F.col("name_date").isNotNull()).select(
        "file_name", F.col("name_date").alias("file_date"), "landed_at", "n_lines")


def snapshot_consistency_audit(snapshot: DataFrame) -> DataFrame:
    """Per security-date: bands against the published total, and percents against truncated shares."""
    level = F.col("level")
    band = level.between(1, TOP_BAND_LEVEL)
    total = level == TOTAL_LEVEL
    agg = snapshot.groupBy("stock_id", "date").agg(
        F.count_if(band).alias("n_levels"),
        F.max(F.when(total, F.coalesce("holders", F.lit(0)))).alias("t_holders"),
        F.max(F.when(total, F.col("shares"))).alias("t_shares"),
        F.sum(F.when(band, F.coalesce("holders", F.lit(0))).otherwise(0)).alias("b_holders"),
        F.sum(F.when(band, F.coalesce("shares", F.lit(0))).otherwise(0)).alias("b_shares"),
        F.collect_list(F.when(band, F.struct(F.coalesce("shares", F.lit(0)).alias("s"), F.col("pct").alias("p"))))
        .alias("bands"),
    )
    usable = F.col("t_shares").isNotNull() & (F.col("t_shares") != 0)
    bad = F.size(F.filter("bands", lambda x: x["p"].isNull() | (
        (x["p"] * 100).cast("bigint") != floor_div(x["s"] * 10000, F.col("t_shares")))))
    return agg.select(
        "stock_id", "date", F.col("n_levels").cast("bigint").alias("n_levels"),
        F.when(usable, F.coalesce("t_holders", F.lit(0)) - F.col("b_holders")).cast("bigint").alias("holders_gap"),
        F.when(usable, F.col("t_shares") - F.col("b_shares")).cast("bigint").alias("shares_gap"),
        F.when(usable, bad).cast("bigint").alias("pct_bad"),
    )
