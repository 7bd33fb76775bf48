"""What weekly changes in large holders' share mean: their causes, their rarity and what follows them.

* ``change_drivers``: holders who came or left, larger or smaller holdings, or another total.
* ``unusual_moves``: changes out of the ordinary for the security itself.
* ``report_backtest``: how the share of the top gainers moved afterwards.

Weeks are snapshot dates market-wide, numbered in order.  Everything about a
security is worked out beside its own rows, so its series is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdscope.functions.bands import TIERS, TOTAL_LEVEL, level_in_tier
from holdscope.functions.measures import percent_of, percent_or_zero
from holdscope.operators.changes import compare_dates, consecutive_date_pairs, report_order
from holdscope.operators.concentration import tier_sums
from holdscope.operators.joins import measured_broadcast
from holdscope.operators.ranking import rank_rows

# Differences between shares up to this size come from rounding.
NO_DIFFERENCE = 1e-9
BASELINE_WEEKS = 26
LEAST_BASELINE = 13
UNUSUAL_SPREADS = 5.0
HORIZONS = (1, 4, 12)
TOP_RANKS = 20


def numbered_weeks(dates: DataFrame) -> DataFrame:
    """``date, week``: snapshot dates numbered from 1; one row per date, so the window is tiny."""
    return dates.select("date").distinct().withColumn("week", F.row_number().over(Window.orderBy("date")))


def _tier_measures(snapshot: DataFrame) -> DataFrame:
    """Per security and date: each tier's share, shares, holders and number of unknown values, and the total."""
    level, in_total = F.col("level"), F.col("level") == TOTAL_LEVEL
    sums = [F.bool_or(F.coalesce(level_in_tier(level, TIERS[0]) | in_total, F.lit(False))).alias("present"),
            F.max(F.when(in_total, F.col("shares"))).cast("double").alias("total")]
    for t in TIERS:
        inside = level_in_tier(level, t)
        sums += [F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0)).cast("double").alias(f"{c}_{t.name}")
                 for c in ("shares", "holders")]
        sums.append(F.count_if(inside & (F.col("shares").isNull() | F.col("holders").isNull())).alias(f"unknown_{t.name}"))
    return snapshot.groupBy("stock_id", "date").agg(*sums).where("present").select(
        "*", *[percent_or_zero(f"shares_{t.name}", "total").alias(f"pct_{t.name}") for t in TIERS])


def change_drivers(snapshot: DataFrame, dates: DataFrame, names: DataFrame) -> DataFrame:
    """Every weekly change of the reports, per tier, split into its three causes.

    ``holders_effect`` is what holders who came or left make at the old average
    holding, ``size_effect`` what the changed average makes, ``total_effect``
    what another number of shares in total makes.  They add up to ``change``, and
    are null where a total or a value of the tier is unknown on either date.
    """
    columns = ["total", *[f"{c}_{t.name}" for t in TIERS for c in ("pct", "shares", "holders", "unknown")]]
    both = compare_dates(_tier_measures(snapshot), consecutive_date_pairs(dates), names, columns, prefix="")
    now, before = F.col("curr_total"), F.col("prev_total")

    def causes(tier: str) -> Column:
        s, s0, h, h0 = (F.col(f"{when}_{c}_{tier}") for c in ("shares", "holders") for when in ("curr", "prev"))
        known = (now != 0) & (before != 0) & (F.col(f"curr_unknown_{tier}") + F.col(f"prev_unknown_{tier}") == 0)
        average = F.try_divide(s0, h0)

        def effect(value: Column) -> Column:
            return F.when(known, 100 * value)

        return F.struct(
            F.lit(int(tier)).alias("tier"), F.col(f"diff_pct_{tier}").alias("change"),
            effect(F.try_divide(F.when(h0 == 0, s - s0).otherwise((h - h0) * average), now)).alias("holders_effect"),
            effect(F.when(h0 == 0, 0.0).otherwise(F.try_divide(s - h * average, now))).alias("size_effect"),
            effect(F.try_divide(s0, now) - F.try_divide(s0, before)).alias("total_effect"))

    rows = both.select("date", "stock_id", "prev_date", "stock_name",
                       F.explode(F.array(*[causes(t.name) for t in TIERS])).alias("x")).where("x.change is not null")
    return rows.select("date", "stock_id", "x.tier", "prev_date", "stock_name", "x.change", "x.holders_effect",
                       "x.size_effect", "x.total_effect")


def _median(values: Column) -> Column:
    """Median of an array of doubles; an even number takes the mean of the middle two."""
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    return F.get(F.transform(F.array(F.sort_array(values)), middle), 0)


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column worked out once for each row; a plain one is worked out again wherever a filter or list uses it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def unusual_moves(trend: DataFrame, dates: DataFrame, names: DataFrame, weeks: int = BASELINE_WEEKS,
                  least: int = LEAST_BASELINE, spreads: float = UNUSUAL_SPREADS) -> DataFrame:
    """Weekly changes far from what is usual for a listed security, judged by its own past alone.

    The baseline of a change is the security's changes in the ``weeks`` weeks
    before it, of which there must be ``least``.  ``usual`` is their median and
    ``spread`` their median distance from it; a change counts when it is more than
    ``spreads`` spreads away.  ``score`` is null where the baseline never moved.
    """
    side, _ = measured_broadcast(numbered_weeks(dates))
    own = Window.partitionBy("stock_id").orderBy("week")
    known = trend.where("pct_100 is not null").join(names.select("stock_id", "stock_name"), "stock_id").join(side, "date")
    steps = known.select("stock_id", "stock_name", "date", "week", F.when(
        F.lag("week").over(own) == F.col("week") - 1, F.col("pct_100") - F.lag("pct_100").over(own)).alias("change"))
    # At most one change a week, so the lists are short.
    past = steps.where("change is not null").withColumn(
        "past", F.collect_list("change").over(own.rangeBetween(-weeks, -1))).where(F.size("past") >= least)
    judged = _with_once(past, "usual", _median(F.col("past")))
    judged = _with_once(judged, "spread", _median(F.transform("past", lambda x: F.abs(x - F.col("usual")))))
    away = F.abs(F.col("change") - F.col("usual"))
    found = judged.where((away > spreads * F.col("spread")) & (away > NO_DIFFERENCE))
    score = F.when(F.col("spread") >= NO_DIFFERENCE, (F.col("change") - F.col("usual")) / F.col("spread"))
    return found.select("date", "stock_id", "stock_name", "change", "usual", "spread", score.alias("score"))


def report_backtest(snapshot: DataFrame, dates: DataFrame, names: DataFrame, horizons: Sequence[int] = HORIZONS,
                    top: int = TOP_RANKS) -> DataFrame:
    """How the share of each report's ``top`` ranks moved in the weeks after it, beside all its securities.

    One row per report and horizon (in weeks) that the store reaches.  Ranks are
    the report's own; later changes come from the trend, which sums the bands
    where a total is missing.  Securities without a share on both dates are left out.
    """
    weeks, _ = measured_broadcast(numbered_weeks(dates))
    own = Window.partitionBy("stock_id").orderBy("week")
    total = F.col("total_fallback")
    series = tier_sums(snapshot).join(weeks, "date").withColumn(
        "trend", F.when(total != 0, percent_of("shares_100", total)))
    # The value exactly so many weeks later, null where the security has none.
    series = series.select("*", *[(F.max("trend").over(own.rangeBetween(h, h)) - F.col("trend")).alias(f"later_{h}")
                                  for h in horizons])
    panel = series.where("present_100").select(
        "stock_id", "date", percent_or_zero("shares_100", "total_reported").alias("share"), *[f"later_{h}" for h in horizons])
    columns = ["share", *[f"later_{h}" for h in horizons]]
    rows = compare_dates(panel, consecutive_date_pairs(dates), names, columns, prefix="").select(
        "date", "stock_id", "diff_share", *[f"curr_later_{h}" for h in horizons])
    ranked = rank_rows(rows, report_order("diff_share"), group=["date"])
    each = ranked.select("date", "rank", F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"curr_later_{h}").alias("later")) for h in horizons])).alias("x"))
    first = F.when(F.col("rank") <= top, F.col("x.later"))
    means = each.groupBy("date", "x.horizon").agg(
        F.count(first).alias("n_top"), F.avg(first).alias("top_change"),
        F.count("x.later").alias("n_all"), F.avg("x.later").alias("all_change"))
    reached = weeks.select(F.col("date").alias("later_date"), F.col("week").alias("later_week"))
    means = means.join(weeks, "date").join(reached, F.col("later_week") == F.col("week") + F.col("horizon"))
    return means.select("date", "horizon", "later_date", "n_top", "top_change", "n_all", "all_change",
                        (F.col("top_change") - F.col("all_change")).alias("edge"))
