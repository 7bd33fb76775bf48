"""One clean history out of stored files with damaged codes, dates and repeated rows.

Spreadsheet programs cut the leading zeros of codes, some dates cannot be
read, date blocks were written twice, and bands have a second row with other
figures.  A file's name still has its code, the line below an unreadable date
often has the same one, and a row whose percent fits its shares is the right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdscope.functions.bands import is_total_label
from holdscope.sources.history_files import CODE_FILE

REPAIR_FLAGS = ("code_mended", "date_mended", "conflict")


def repaired_history(loaded: DataFrame) -> DataFrame:
    """One row per security, date and band label of typed history rows, with what was mended.

    An unreadable date takes that of the file's next line if that is the next
    band of a block; otherwise the row is left out.  The latest-written file that
    holds a row wins.  Within it a row whose percent is its share of the
    total, cut to two decimals, beats others, and then the last line.
    ``conflict`` tells that the file had other figures too.
    """
    named = F.regexp_extract("path", CODE_FILE, 2)
    code = F.when(named != "", named).otherwise(F.col("stock_id"))
    # A file is one security's, so its rows fit one task.
    lines = Window.partitionBy("path").orderBy("line_no")
    follows = F.lead("seq").over(lines) == F.col("seq") + 1
    date = F.coalesce("date", F.when(follows, F.lead("date").over(lines)))
    rows = loaded.select(
        "path", "written_at", "line_no", code.alias("stock_id"), date.alias("date"), "band_label", "seq", "holders", "shares",
        "pct", (~code.eqNullSafe(F.col("stock_id"))).alias("code_mended"),
        F.col("date").isNull().alias("date_mended")).where(F.col("date").isNotNull())
    block = Window.partitionBy("path", "stock_id", "date")
    total = F.max(F.when(is_total_label("band_label"), F.struct("line_no", "shares"))).over(block)["shares"]
    rows = rows.withColumn("total", total.cast("decimal(20,0)"))
    # Whole-number division cuts towards zero.
    cut = F.expr("CASE WHEN total <> 0 THEN (CAST(shares AS decimal(20,0)) * 10000) DIV total END")
    rows = rows.withColumn("fits", F.coalesce((F.col("pct") * 100).cast("bigint") == cut, F.lit(False)))
    figures = F.struct("holders", "shares", "pct")
    best = F.max(F.struct("fits", "line_no", "seq", "holders", "shares", "pct", "code_mended", "date_mended"))
    in_file = rows.groupBy("stock_id", "date", "band_label", "written_at", "path").agg(
        best.alias("best"), (~F.min(figures).eqNullSafe(F.max(figures))).alias("conflict"))
    newest = in_file.groupBy("stock_id", "date", "band_label").agg(
        F.max(F.struct("written_at", "path", "best", "conflict")).alias("v"))
    return newest.select("stock_id", "date", "band_label", *[f"v.best.{c}" for c in (
        "seq", "holders", "shares", "pct", "code_mended", "date_mended")], "v.conflict")
