"""Stored per-security history files, read from their raw bytes.

Each input row is one whole CSV file.  Files come in UTF-8 with or without a
byte-order mark, in the legacy CP950 code page, or undecodable; line ends are
LF or CRLF; column order and presence vary (some put ``stock_id`` first, some
lack the percent column).  Decoding, line splitting, header resolution and
CSV field parsing are built-in expressions over each file's row; only files
that are not valid UTF-8 pass through a small Arrow-batched decoder.  A file
is one task's row, so nothing is shuffled and work spreads with the files.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdscope.functions.text import parse_date, parse_percent, parse_whole, trim_ws
from holdscope.session import ship_package

_BOM_HEX = "EFBBBF"

LOADED_COLUMNS = ["path", "line_no", "stock_id", "date", "date_text", "seq", "band_label", "holders",
                  "shares", "pct", "written_at"]


def _cp950_text(content: pd.Series) -> pd.Series:
    """Decode bytes as CP950; null when they are not valid CP950."""
    def one(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("cp950")
        except UnicodeDecodeError:
            return None
    return content.map(one)


# Marked non-deterministic only so the optimizer evaluates it once per file
# instead of copying it into pushed-down filters.
decode_cp950 = F.pandas_udf(_cp950_text, T.StringType()).asNondeterministic()


def decode_files(history_files: DataFrame) -> DataFrame:
    """``path, written_at, encoding, text``: UTF-8 if valid, else CP950 if valid, else null.

    Only files that are not valid UTF-8 reach the Python decoder; the rest
    are decoded in the JVM.
    """
    ship_package(history_files.sparkSession)
    valid = F.is_valid_utf8("content")
    utf8 = history_files.where(valid).select(
        "path", "written_at",
        F.when(F.hex(F.substring("content", 1, 3)) == _BOM_HEX, "utf-8-bom").otherwise("utf-8").alias("encoding"),
        F.regexp_replace(F.decode("content", "UTF-8"), "^﻿", "").alias("text"))
    legacy = history_files.where(~valid).select("path", "written_at", decode_cp950("content").alias("text"))
    legacy = legacy.select("path", "written_at", F.when(F.col("text").isNotNull(), "cp950").alias("encoding"), "text")
    return utf8.unionByName(legacy)


# A quoted field that runs on over a line end, and a record with such fields.
_BROKEN_FIELD = r'(^|[,\n])"(?:[^"\n]++|"")*+\n'
_RECORD = r'(?:[^"\n]++|"(?:[^"]++|"")*+"?)++'


def split_lines(text: Column) -> Column:
    """Records of a text, LF or CRLF, without their line ends; a quoted field may hold line ends of its own.

    Few files have such a field; only those take the slower way, which leaves out empty lines.
    """
    return F.when(text.rlike(_BROKEN_FIELD), F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0))).otherwise(
        F.split(text, "\r?\n"))


# A comma and the field after it: a quoted field (doubled quotes inside) or
# unquoted text up to the next comma.
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line: Column) -> Column:
    """CSV fields of one line, as an array of text.

    One regular-expression pass per line.  The line gets a leading comma so
    every field is matched together with the comma before it (no empty
    matches, so an empty first field is kept).  Quoted fields lose their
    quotes and doubled quotes inside them become single; an empty unquoted
    field is null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(raw, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
        F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"'),
    ).when(x != "", x))


def first_index(header: Column, pred) -> Column:
    """1-based position of the first header cell matching ``pred``; 0 when none does."""
    return F.array_position(F.transform(header, lambda h: F.coalesce(pred(h), F.lit(False))), True).cast("int")


def resolve_header(header: Column) -> dict[str, Column]:
    """Positions of the known columns in a trimmed header, first match each.

    date: contains ``date`` in any case, else column 1; band: ``持股`` or ``級``;
    holders: ``人數`` or ``股東``; shares: ``股數`` but not ``比例``; pct: ``比例``;
    seq: ``序``; code: exactly ``stock_id``.
    """
    date_i = first_index(header, lambda h: F.lower(h).contains("date"))
    return {
        "date": F.when(date_i > 0, date_i).otherwise(F.lit(1)),
        "band": first_index(header, lambda h: h.contains("持股") | h.contains("級")),
        "holders": first_index(header, lambda h: h.contains("人數") | h.contains("股東")),
        "shares": first_index(header, lambda h: h.contains("股數") & ~h.contains("比例")),
        "pct": first_index(header, lambda h: h.contains("比例")),
        "seq": first_index(header, lambda h: h.contains("序")),
        "code": first_index(header, lambda h: h == "stock_id"),
    }


def parsed_files(history_files: DataFrame) -> DataFrame:
    """Decoded files with their header positions and data lines (one row per file)."""
    decoded = decode_files(history_files)
    lines = split_lines(F.col("text"))
    header = F.transform(csv_fields(F.element_at(lines, 1)), lambda h: trim_ws(h))
    pos = resolve_header(F.col("header"))
    with_header = decoded.select(
        "path", "written_at", "encoding", "text",
        F.when(F.col("text").isNotNull(), header).alias("header"),
        F.when(F.col("text").isNotNull(), F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))))
        .alias("body"),
        F.when(F.col("text").isNotNull(), F.col("text").rlike("^[^\n]*\r\n")).alias("crlf"),
    )
    return with_header.select("*", *[p.alias(f"i_{k}") for k, p in pos.items()])


def file_problems(parsed: DataFrame) -> DataFrame:
    """``path, reason``: undecodable files, or headers lacking band, holders or percent."""
    reason = (F.when(F.col("text").isNull(), "undecodable")
              .when((F.col("i_band") == 0) | (F.col("i_holders") == 0) | (F.col("i_pct") == 0), "missing_column"))
    return parsed.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def history_quarantine(history_files: DataFrame) -> DataFrame:
    """History files that cannot be loaded, with the reason."""
    return file_problems(parsed_files(history_files))


def history_file_profile(history_files: DataFrame) -> DataFrame:
    """Per file: encoding, line ending of the first line, and non-empty lines after the header."""
    parsed = parsed_files(history_files)
    non_empty = F.size(F.filter("body", lambda ln: F.length(F.regexp_replace(ln, "\r$", "")) > 0))
    return parsed.select(
        "path", "encoding",
        F.when(F.col("text").isNotNull(), F.when(F.col("crlf"), "crlf").otherwise("lf")).alias("line_ending"),
        F.when(F.col("text").isNotNull(), non_empty).cast("bigint").alias("n_lines"))


def cell_at(fields: Column, index: Column) -> Column:
    """Trimmed cell at a 1-based position; null when the column is absent."""
    return F.when(index > 0, trim_ws(F.try_element_at(fields, index)))


_CELLS = ("date", "band", "holders", "shares", "pct", "seq", "code")


def history_cells(history_files: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty data line of every loadable file, cells as trimmed text.

    Columns named ``more`` in a file's header are kept too, null where a file lacks them.

    Each line is split into fields once, inside the array, before the rows
    are generated; later filters then only see plain text columns.
    """
    parsed = parsed_files(history_files)
    usable = parsed.where(F.col("text").isNotNull() & (F.col("i_band") > 0) & (F.col("i_holders") > 0)
                          & (F.col("i_pct") > 0))
    body = F.filter(F.transform("body", lambda ln: F.regexp_replace(ln, "\r$", "")), lambda ln: F.length(ln) > 0)
    per_line = F.transform(F.transform(body, csv_fields), lambda f: F.struct(
        *[cell_at(f, F.col(f"i_{k}")).alias(k) for k in _CELLS],
        *[cell_at(f, first_index(F.col("header"), lambda h, k=k: h == k)).alias(k) for k in more]))
    exploded = usable.select("path", "written_at", F.posexplode(per_line).alias("pos", "cells"))
    return exploded.select("path", "written_at", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                           *[F.col(f"cells.{k}").alias(k) for k in (*_CELLS, *more)])


def history_load(history_files: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Typed history rows, one per non-empty data line of every loadable file.

    Dates read as ``yyyyMMdd`` or ``yyyy-MM-dd`` (else null, ``date_text``
    keeping the trimmed cell); thousands separators are removed from numbers;
    counts take whole-valued text, percents at most two decimals.  Columns named
    ``more`` follow as text.
    """
    cells = history_cells(history_files, more)
    def blank(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return cells.select(
        "path", "line_no",
        blank("code").alias("stock_id"),
        parse_date("date").alias("date"),
        blank("date").alias("date_text"),
        parse_whole("seq", strip_commas=True, target="int").alias("seq"),
        F.col("band").alias("band_label"),
        parse_whole("holders", strip_commas=True).alias("holders"),
        parse_whole("shares", strip_commas=True).alias("shares"),
        parse_percent("pct", strip_commas=True).alias("pct"),
        "written_at",
        *[blank(c).alias(c) for c in more],
    )


# Paths of the main store: a ``history/`` folder (not ``watch_history/``).
MAIN_STORE = r"(^|/)history/[^/]+$"
# File names carrying the security code.
CODE_FILE = r"(^|/)([^/]+)_history\.csv$"


def in_main_store(path="path") -> Column:
    c = F.col(path) if isinstance(path, str) else path
    return c.rlike(MAIN_STORE)


def history_code_mismatch(loaded: DataFrame) -> DataFrame:
    """Files whose rows carry a code other than the one in the file name, with the differing codes."""
    rows = loaded.where(F.col("path").rlike(CODE_FILE)).select(
        "path", F.regexp_extract("path", CODE_FILE, 2).alias("path_code"), "stock_id")
    differing = rows.where(F.col("stock_id").isNotNull() & (F.col("stock_id") != F.col("path_code")))
    per_file = differing.groupBy("path", "path_code").agg(F.array_sort(F.collect_set("stock_id")).alias("written_codes"))
    return per_file
