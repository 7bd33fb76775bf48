"""Text cleaning, number and date parsing as Spark Columns.

Everything here is a built-in expression, so it stays inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: tabs, no-break space and U+3000 included.
_EDGE_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s"

# Precision used when reading numeric text; wide enough for share counts
# written in scientific notation and for two-decimal percents.
_NUMERIC = "decimal(38,10)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode White_Space characters: ASCII tab to carriage return, space,
# next line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# the ideographic (full-width) space.
WHITE_SPACE = ("\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680",
               "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006", "\u2007", "\u2008",
               "\u2009", "\u200a", "\u2028", "\u2029", "\u202f", "\u205f", "\u3000")


def has_edge_ws(c) -> Column:
    """True when the first or last character is white space (a cheap test, no regular expression)."""
    v = _col(c)
    return F.substring(v, 1, 1).isin(*WHITE_SPACE) | F.substring(v, -1, 1).isin(*WHITE_SPACE)


def trim_ws(c) -> Column:
    """Remove surrounding Unicode white space (Spark's ``trim`` only strips spaces).

    The regular expression runs only on values that start or end with white
    space; the rest pass through unchanged.
    """
    v = _col(c)
    return F.when(has_edge_ws(v), F.regexp_replace(v, _EDGE_WS, "")).otherwise(v)


def remove_ws(c) -> Column:
    """Remove every Unicode white-space character, inner ones included."""
    return F.regexp_replace(_col(c), _ANY_WS, "")


def blank_to_null(c) -> Column:
    """Trimmed text, with empty strings turned into null."""
    t = trim_ws(c)
    return F.when(t != "", t)


def _numeric_text(c, strip_commas: bool) -> Column:
    t = trim_ws(c)
    return F.replace(t, F.lit(","), F.lit("")) if strip_commas else t


def parse_decimal(c, strip_commas: bool = False) -> Column:
    """Lenient numeric text (integer, decimal or scientific) as a wide decimal, else null."""
    return _numeric_text(c, strip_commas).try_cast(_NUMERIC)


def parse_whole(c, strip_commas: bool = False, target: str = "bigint") -> Column:
    """Whole-valued numeric text (``12``, ``12.0``, ``1.2E7``) as an integer; anything else null.

    Plain integer text takes a direct cast; only other text is trimmed, and
    goes through the decimal reading if it has to.
    """
    t = _numeric_text(c, strip_commas)
    d = t.try_cast(_NUMERIC)
    return F.coalesce(_col(c).try_cast(target), t.try_cast(target), F.when(d == F.floor(d), d.try_cast(target)))


def parse_percent(c, strip_commas: bool = False) -> Column:
    """Numeric text with at most two decimals as decimal(9,2); anything else null.

    Text with its point before the last two characters cannot have more
    decimals, so it takes a direct cast.
    """
    d = parse_decimal(c, strip_commas)
    plain = F.when(F.substring(_col(c), -3, 1) == ".", _col(c).try_cast("decimal(9,2)"))
    return F.coalesce(plain, F.when(d == F.round(d, 2), d.try_cast("decimal(9,2)")))


def parse_yyyymmdd(c) -> Column:
    """``yyyyMMdd`` text as a date; impossible dates give null."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))


def parse_date(c, strict: bool = False) -> Column:
    """``yyyyMMdd`` or ISO ``yyyy-MM-dd`` text as a date, else null.

    With ``strict`` text that is no date stops the job with an error that names
    it; null and blank text stay null.
    """
    t = trim_ws(c)
    date = F.coalesce(
        F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd")),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
    )
    if not strict:
        return date
    return F.when(date.isNull() & (t != ""), F.raise_error(F.concat(F.lit("unreadable date: "), t)).cast("date")).otherwise(date)


def date_key(c) -> Column:
    """A date as compact ``yyyyMMdd`` text, the form used in file names."""
    return F.date_format(_col(c), "yyyyMMdd")


def format_percent(c) -> Column:
    """Two decimals and a ``%`` sign; null stays null (never ``nan%``)."""
    v = _col(c)
    return F.when(v.isNotNull(), F.format_string("%.2f%%", F.round(v, 2)))


def thousands(c) -> Column:
    """Whole number with thousands separators, as written in history files."""
    v = _col(c)
    return F.when(v.isNotNull(), F.format_number(v, 0))
