"""The securities name list.

The list comes as CSV lines of code and display name.  Codes may carry
surrounding spaces or tabs, a code may be listed twice (the later line is the
current name) and a stray header line may sit in the body; it is kept, as it
cannot be told from a code by shape alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.functions.text import trim_ws
from holdscope.sources.history_files import csv_fields, decode_files, first_index, split_lines


def _trimmed(security_list: DataFrame) -> DataFrame:
    sid = trim_ws("stock_id")
    return security_list.select(sid.alias("stock_id"), "stock_name", "line_no").where(
        F.col("stock_id").isNotNull() & (F.col("stock_id") != ""))


def security_names(security_list: DataFrame) -> DataFrame:
    """One current name per code: the line with the highest line number wins; names kept as written."""
    latest = _trimmed(security_list).groupBy("stock_id").agg(
        F.max_by(F.struct("stock_name", "line_no"), "line_no").alias("v"))
    return latest.select("stock_id", "v.stock_name", F.col("v.line_no").cast("bigint").alias("line_no"))


def name_list_duplicates(security_list: DataFrame) -> DataFrame:
    """Codes listed on more than one line, with their distinct names and the name that wins."""
    per_code = _trimmed(security_list).groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("stock_name").alias("n_names"),
        F.max_by("stock_name", "line_no").alias("current_name"),
    )
    return per_code.where(F.col("n_lines") > 1).select(
        "stock_id", F.col("n_lines").cast("bigint"), F.col("n_names").cast("bigint"), "current_name")


def parsed_name_lists(files: DataFrame) -> DataFrame:
    """Name-list files (``path, written_at, content``) decoded, with the places of code and name and the data lines.

    The code's header is ``stock_id`` or has ``代號``, the name's is ``stock_name`` or has ``名稱``.
    """
    lines = split_lines(F.col("text"))
    header = F.transform(csv_fields(F.element_at(lines, 1)), lambda h: trim_ws(h))
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return decode_files(files).select("path", "text", header.alias("header"), body.alias("body")).select(
        "path", "text", "body", first_index(F.col("header"), lambda h: (h == "stock_id") | h.contains("代號")).alias("i_code"),
        first_index(F.col("header"), lambda h: (h == "stock_name") | h.contains("名稱")).alias("i_name"))


def name_list_problems(parsed: DataFrame) -> DataFrame:
    """``path, reason`` of unusable name lists: undecodable, or without a code or name column."""
    reason = F.when(F.col("text").isNull(), "undecodable").when(
        (F.col("i_code") == 0) | (F.col("i_name") == 0), "missing_column")
    return parsed.select("path", reason.alias("reason")).where("reason is not null")


def name_list_rows(parsed: DataFrame) -> DataFrame:
    """``path, line_no, stock_id, stock_name`` of every data line of usable lists, text as written; the header is line 1."""
    usable = parsed.where("text is not null and i_code > 0 and i_name > 0")
    rows = usable.select("path", "i_code", "i_name", F.posexplode("body").alias("pos", "line"))
    rows = rows.where("line <> ''").withColumn("cells", csv_fields(F.col("line")))
    return rows.select("path", (F.col("pos") + 2).cast("bigint").alias("line_no"),
                       F.try_element_at("cells", F.col("i_code")).alias("stock_id"),
                       F.try_element_at("cells", F.col("i_name")).alias("stock_name"))
