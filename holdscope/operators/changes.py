"""Change reports: who gained or lost large-holder share between snapshots.

"Previous" always means the previous distinct snapshot date market-wide,
never ``date - 7`` and never a security's own previous row: a security
missing on the previous date has no previous value even if it traded
earlier.  Date pairs are a small table (one row per snapshot date) joined to
the per-security panel, where the previous value is the row before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdscope.functions.bands import TIERS, Tier
from holdscope.functions.measures import point_change
from holdscope.operators.joins import measured_broadcast
from holdscope.operators.ranking import rank_rows, top_n, top_n_per_group

TIER_NAMES = [t.name for t in TIERS]
REPORT_COLUMNS = (["stock_id", "stock_name"] + [f"curr_{n}" for n in TIER_NAMES]
                  + [f"prev_{n}" for n in TIER_NAMES] + [f"diff_{n}" for n in TIER_NAMES] + ["rank"])
REPORT_TYPES = {c: "double" for c in REPORT_COLUMNS} | {"stock_id": "string", "stock_name": "string", "rank": "int"}


def consecutive_date_pairs(dates: DataFrame) -> DataFrame:
    """``(date, prev_date)`` for every distinct date but the oldest.

    ``dates`` holds one row per snapshot date (tens per year), so the window
    over it is tiny.
    """
    distinct = dates.select("date").distinct()
    w = Window.orderBy("date")
    return distinct.select("date", F.lag("date").over(w).alias("prev_date")).where(F.col("prev_date").isNotNull())


def newest_pair(dates: DataFrame) -> DataFrame:
    """The two newest distinct dates as one ``(date, prev_date)`` row, or no row."""
    return consecutive_date_pairs(dates).orderBy(F.desc("date")).limit(1)


def span_pair(dates: DataFrame) -> DataFrame:
    """The newest date against the oldest as one ``(date, prev_date)`` row; none with a single date."""
    span = dates.agg(F.max("date").alias("date"), F.min("date").alias("prev_date"))
    return span.where(F.col("date") > F.col("prev_date"))


def report_dates(dates: DataFrame) -> DataFrame:
    """Roles ``current`` and ``previous`` for the two newest distinct dates."""
    top2 = dates.select("date").distinct().orderBy(F.desc("date")).limit(2)
    ordered = top2.withColumn("_i", F.row_number().over(Window.orderBy(F.desc("date"))))
    return ordered.select(F.when(F.col("_i") == 1, "current").otherwise("previous").alias("role"), "date")


def compare_dates(panel: DataFrame, pairs: DataFrame, names: DataFrame | None,
                  tiers: Sequence[str] = TIER_NAMES, prefix: str = "pct_") -> DataFrame:
    """Current against previous values for every ``(date, prev_date)`` pair.

    One row per security with a value on ``date`` (and, when ``names`` is
    given, listed there), with ``curr_*``, ``prev_*`` and ``diff_*`` per tier;
    ``prev_*`` is null when the security has no value on ``prev_date``.
    ``panel`` holds no date between those of a pair, so a security's value on
    ``prev_date`` can only be its row before, and the panel is built once.
    The pairs table has one row per snapshot date; it is measured and
    broadcast when within the row limit.
    """
    side, _ = measured_broadcast(pairs)
    values = [F.col(f"{prefix}{t}").alias(t) for t in tiers]
    before = F.lag(F.struct("date", *values)).over(Window.partitionBy("stock_id").orderBy("date"))
    both = panel.select("date", "stock_id", F.struct(*values).alias("_now"), before.alias("_before")).join(side, "date")
    had = F.col("stock_id").isNotNull() & (F.col("_before.date") == F.col("prev_date"))
    both = both.select("date", "prev_date", "stock_id", *[F.col(f"_now.{t}").alias(f"curr_{t}") for t in tiers],
                       *[F.when(had, F.col(f"_before.{t}")).alias(f"prev_{t}") for t in tiers])
    if names is not None:
        both = both.join(names.select("stock_id", "stock_name"), "stock_id")
    else:
        both = both.withColumn("stock_name", F.lit(None).cast("string"))
    return both.select(
        "date", "prev_date", "stock_id", "stock_name",
        *[f"curr_{t}" for t in tiers], *[f"prev_{t}" for t in tiers],
        *[point_change(f"curr_{t}", f"prev_{t}").alias(f"diff_{t}") for t in tiers])


def report_order(by: str = "diff_100", absolute: bool = False) -> list[Column]:
    """Ranking order: the change descending (or its size), nulls last, ties by code."""
    key = F.abs(F.col(by)) if absolute else F.col(by)
    return [key.desc_nulls_last(), F.col("stock_id").asc()]


def change_report(panel: DataFrame, dates: DataFrame, names: DataFrame | None) -> DataFrame:
    """The change report between the two newest snapshot dates, ranked by the over-100-lot change."""
    rows = compare_dates(panel, newest_pair(dates), names)
    ranked = rank_rows(rows, report_order())
    return ranked.select(*REPORT_COLUMNS)


def change_report_all_weeks(panel: DataFrame, dates: DataFrame, names: DataFrame | None) -> DataFrame:
    """The change report for every pair of consecutive snapshot dates, ranked within each date."""
    rows = compare_dates(panel, consecutive_date_pairs(dates), names)
    ranked = rank_rows(rows, report_order(), group=["date"])
    return ranked.select("date", "prev_date", *REPORT_COLUMNS)


def weekly_top(panel: DataFrame, dates: DataFrame, names: DataFrame | None, n: int = 20) -> DataFrame:
    """The ``n`` biggest over-100-lot rises of every week, as numbers."""
    rows = compare_dates(panel, consecutive_date_pairs(dates), names)
    top = top_n_per_group(rows, ["date"], report_order(), n)
    return top.select("date", "rank", "prev_date", "stock_id", "stock_name", "prev_100", "curr_100", "diff_100")


def top_movers(panel_one_tier: DataFrame, pairs: DataFrame, names: DataFrame | None, n: int = 10,
               absolute: bool = False, tier: str = "x") -> DataFrame:
    """Top ``n`` securities by change of one tier between the pair's dates."""
    rows = compare_dates(panel_one_tier, pairs, names, tiers=[tier])
    rows = rows.select("stock_id", "stock_name", F.col(f"prev_{tier}").alias("prev_pct"),
                       F.col(f"curr_{tier}").alias("curr_pct"), F.col(f"diff_{tier}").alias("diff"))
    top = top_n(rows, report_order("diff", absolute), n)
    return top.select("rank", "stock_id", "stock_name", "prev_pct", "curr_pct", "diff")


def movers_tier(min_level: int) -> Tier:
    """A one-off tier from a caller-chosen band level up to the top band."""
    return Tier("x", int(min_level), 0)


def top_report_rows(panel: DataFrame, dates: DataFrame, names: DataFrame | None, n: int) -> DataFrame:
    """The first ``n`` rows of the change report in rank order, through the planner's top-k.

    Only ``n`` rows per task are kept before the final merge, so no full
    ranking of the report is needed.
    """
    rows = compare_dates(panel, newest_pair(dates), names)
    return top_n(rows, report_order(), n).select(*REPORT_COLUMNS)


def top_gainers(top_rows: DataFrame) -> DataFrame:
    """Report rows with the over-100-lot values formatted as percentages."""
    from holdscope.functions.text import format_percent

    return top_rows.select("rank", "stock_id", "stock_name",
                           *[format_percent(c).alias(c) for c in ["prev_100", "curr_100", "diff_100"]])


def watchlist_codes(top_rows: DataFrame) -> DataFrame:
    """The watchlist: the top-ranked codes, ordered by the ranking itself."""
    return top_rows.select("rank", "stock_id")


def date_roles(pair: DataFrame) -> DataFrame:
    """A ``(date, prev_date)`` pair as two rows ``(date, role)``, ready for an equi-join."""
    both = F.array(F.struct(F.col("date").alias("d"), F.lit("current").alias("role")),
                   F.struct(F.col("prev_date").alias("d"), F.lit("previous").alias("role")))
    return pair.select(F.explode(both).alias("x")).select(F.col("x.d").alias("date"), F.col("x.role").alias("role"))


def listing_changes(snapshot: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Codes present on exactly one of the two newest dates: ``new`` or ``gone``, and whether listed."""
    roles = date_roles(newest_pair(dates))
    # Two rows by construction (one date pair).
    present = snapshot.select("stock_id", "date").where(F.col("stock_id").isNotNull()).join(
        F.broadcast(roles), "date")
    per_code = present.groupBy("stock_id").agg(
        F.bool_or(F.col("role") == "current").alias("on_curr"),
        F.bool_or(F.col("role") == "previous").alias("on_prev"))
    changed = per_code.where(F.col("on_curr") != F.col("on_prev")).select(
        "stock_id", F.when(F.col("on_curr"), "new").otherwise("gone").alias("change"))
    listed = names.select("stock_id", F.lit(True).alias("listed"))
    return changed.join(listed, "stock_id", "left").select(
        "stock_id", "change", F.coalesce("listed", F.lit(False)).alias("listed"))


def listing_coverage(snapshot: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Newest snapshot's codes against the name list: ``unlisted`` traded codes and ``absent`` listed ones."""
    current = dates.agg(F.max("date").alias("d"))
    # ``current`` is a global aggregate: exactly one row.
    traded = (snapshot.where(F.col("stock_id").isNotNull())
              .join(F.broadcast(current), F.col("date") == F.col("d")).select("stock_id").distinct())
    t = traded.withColumn("traded", F.lit(True))
    n = names.select("stock_id").distinct().withColumn("named", F.lit(True))
    both = t.join(n, "stock_id", "full")
    return both.where(F.col("traded").isNull() | F.col("named").isNull()).select(
        "stock_id", F.when(F.col("named").isNull(), "unlisted").otherwise("absent").alias("status"))


HOLDER_MEASURES = ["total_holders", "holders_100", "holders_400", "holders_1000"]


def holder_count_changes(holder_trend: DataFrame, dates: DataFrame, names: DataFrame | None) -> DataFrame:
    """Holder counts on the two newest snapshot dates, per listed security, ranked by the largest fall.

    ``curr_*``/``prev_*``/``diff_*`` for all holders and each tier's holders;
    ``prev_*`` is null for a security absent on the previous date.  Rank 1 is
    the biggest drop in all holders (nulls last, ties by code).
    """
    rows = compare_dates(holder_trend, newest_pair(dates), names, HOLDER_MEASURES, prefix="")
    order = [F.col("diff_total_holders").asc_nulls_last(), F.col("stock_id").asc()]
    ranked = rank_rows(rows, order)
    return ranked.select("stock_id", "stock_name", *[f"{k}_{m}" for m in HOLDER_MEASURES
                                                     for k in ("curr", "prev", "diff")], "rank")
