"""Snapshot CSV files kept on disk, one file per data date.

Teams that kept snapshots as CSV files (``<year>/stock_dist_<yyyyMMdd>.csv``,
UTF-8 with a byte-order mark or the legacy CP950 code page, headers in
Chinese or English, columns in any order) can load them here and run every
snapshot job on the result.  Each file is one row of a ``binaryFile`` scan;
decoding, line splitting and per-file header resolution reuse the history
file machinery, so files with different column orders are never bound by
position to each other's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdscope.functions.text import parse_date, parse_percent, parse_whole, trim_ws
from holdscope.operators.snapshot import SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from holdscope.sources.history_files import cell_at, csv_fields, decode_files, first_index, split_lines

# Date carried by a snapshot file name: stock_dist_ + yyyyMMdd + .csv.
SNAPSHOT_FILE_DATE = r"(^|/)stock_dist_(\d{8})\.csv$"
_CELLS = ("code", "date", "level", "holders", "shares", "pct")


def resolve_snapshot_header(header: Column) -> dict[str, Column]:
    """Positions of the snapshot columns in a trimmed header, first match each.

    Code: contains ``stock_id`` or ``證券代號``; date: contains ``date`` in any
    case; level: ``持股分級`` or ``level``; holders: ``人數`` or ``holders``;
    shares: ``股數`` but not ``比例``, or ``shares``; percent: ``比例`` or ``pct``.
    """
    return {
        "code": first_index(header, lambda h: h.contains("stock_id") | h.contains("證券代號")),
        "date": first_index(header, lambda h: F.lower(h).contains("date")),
        "level": first_index(header, lambda h: h.contains("持股分級") | (h == "level")),
        "holders": first_index(header, lambda h: h.contains("人數") | (h == "holders")),
        "shares": first_index(header, lambda h: (h.contains("股數") & ~h.contains("比例")) | (h == "shares")),
        "pct": first_index(header, lambda h: h.contains("比例") | (h == "pct")),
    }


def snapshot_file_cells(files: DataFrame) -> DataFrame:
    """One row per data line of every decodable file with code, level and shares columns, as text."""
    decoded = decode_files(files).where(F.col("text").isNotNull())
    lines = split_lines(F.col("text"))
    header = F.transform(csv_fields(F.element_at(lines, 1)), lambda h: trim_ws(h))
    with_header = decoded.select("path", "written_at", header.alias("header"),
                                 F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("body"))
    pos = resolve_snapshot_header(F.col("header"))
    positioned = with_header.select("*", *[p.alias(f"i_{k}") for k, p in pos.items()]).where(
        (F.col("i_code") > 0) & (F.col("i_level") > 0) & (F.col("i_shares") > 0))
    body = F.filter(F.transform("body", lambda ln: F.regexp_replace(ln, "\r$", "")), lambda ln: F.length(ln) > 0)
    per_line = F.transform(F.transform(body, csv_fields), lambda f: F.struct(
        *[cell_at(f, F.col(f"i_{k}")).alias(k) for k in _CELLS]))
    exploded = positioned.select("path", "written_at", F.posexplode(per_line).alias("pos", "cells"))
    return exploded.select("path", "written_at", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                           *[F.col(f"cells.{k}").alias(k) for k in _CELLS])


def read_snapshot_files(spark: SparkSession, root: str, name_glob: str = "*.csv") -> DataFrame:
    """Typed snapshot rows from CSV files below ``root``.

    The date comes from the date column when present, else from the file
    name.  Thousands separators are allowed in counts.  One row per
    ``(stock_id, date, level)``: the most recently written file wins, then
    the highest line.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", name_glob).load(root)
             .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("written_at"), "content"))
    cells = snapshot_file_cells(files)
    name_date = F.try_to_date(F.regexp_extract("path", SNAPSHOT_FILE_DATE, 2), "yyyyMMdd")
    typed = cells.select(
        trim_ws("code").alias("stock_id"),
        F.coalesce(parse_date("date"), name_date).alias("date"),
        trim_ws("level").try_cast("int").alias("level"),
        parse_whole("holders", strip_commas=True).alias("holders"),
        parse_whole("shares", strip_commas=True).alias("shares"),
        parse_percent("pct", strip_commas=True).alias("pct"),
        F.struct("written_at", "path", "line_no").alias("_order"),
    ).where(F.col("date").isNotNull()).repartition("stock_id", "date")
    latest = typed.groupBy(*SNAPSHOT_KEY).agg(
        F.max_by(F.struct("holders", "shares", "pct"), "_order").alias("v"))
    return latest.select(*SNAPSHOT_KEY, "v.holders", "v.shares", "v.pct").select(*SNAPSHOT_COLUMNS)
