"""Large-holder concentration per security and snapshot date.

All measures come from one conditional aggregate over the snapshot, grouped
by ``(stock_id, date)``, the snapshot's own partitioning, so no shuffle is
added.  Two denominator policies exist side by side:

* reported total: the level-17 row; a missing, null or zero total makes the
  share 0 (the change report's rule);
* fallback total: the level-17 row when present, else the sum of the bands
  (the trend's rule); a zero total drops the date, a null total gives nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdscope.functions.bands import TIERS, TOP_BAND_LEVEL, TOTAL_LEVEL, Tier, level_in_tier
from holdscope.functions.measures import percent_of, percent_or_zero

PCT_COLUMNS = [f"pct_{t.name}" for t in TIERS]


def tier_sums(snapshot: DataFrame, tiers: tuple[Tier, ...] = TIERS, version: Sequence[str] = ()) -> DataFrame:
    """Per ``(stock_id, date)``: tier share sums and both totals, plus presence flags.

    Columns: ``shares_<tier>`` (nulls skipped, 0 when no value), ``has_total``,
    ``total_reported`` (level-17 shares or null), ``band_sum`` (levels 1-15,
    nulls skipped, 0 when none), ``total_fallback`` and ``in_tier_or_total``
    (a row at a tier level or the total exists, for each tier).  ``version``
    names columns that tell several snapshots of a date apart.
    """
    level, shares = F.col("level"), F.col("shares")
    is_total = level == TOTAL_LEVEL
    aggs = [F.coalesce(F.sum(F.when(level_in_tier(level, t), shares)), F.lit(0)).cast("bigint")
            .alias(f"shares_{t.name}") for t in tiers]
    aggs += [F.bool_or(F.coalesce(level_in_tier(level, t) | is_total, F.lit(False))).alias(f"present_{t.name}")
             for t in tiers]
    aggs += [
        F.bool_or(F.coalesce(is_total, F.lit(False))).alias("has_total"),
        F.max(F.when(is_total, shares)).alias("total_reported"),
        F.coalesce(F.sum(F.when(level.between(1, TOP_BAND_LEVEL), shares)), F.lit(0)).cast("bigint").alias("band_sum"),
    ]
    sums = snapshot.groupBy("stock_id", "date", *version).agg(*aggs)
    return sums.withColumn(
        "total_fallback",
        F.when(F.col("has_total"), F.col("total_reported")).otherwise(F.col("band_sum")).cast("bigint"))


def tier_and_total_shares(snapshot: DataFrame) -> DataFrame:
    """Tier share sums with the total under both denominator policies."""
    sums = tier_sums(snapshot)
    return sums.select("stock_id", "date", *[f"shares_{t.name}" for t in TIERS],
                       F.col("total_reported").cast("bigint").alias("total_reported"), "total_fallback")


def concentration_panel(snapshot: DataFrame, tiers: tuple[Tier, ...] = TIERS,
                        version: Sequence[str] = ()) -> DataFrame:
    """Tier share of the reported total for every security-date with a tier or total row.

    A missing, null or zero total gives 0, as the change report defines it.
    With several tiers a row is kept when it has a row in the widest tier or
    the total.
    """
    sums = tier_sums(snapshot, tiers, version)
    widest = min(tiers, key=lambda t: t.min_level)
    return sums.where(F.col(f"present_{widest.name}")).select(
        "stock_id", "date", *version,
        *[percent_or_zero(f"shares_{t.name}", "total_reported").alias(f"pct_{t.name}") for t in tiers])


def concentration_trend(snapshot: DataFrame) -> DataFrame:
    """Tier share per security-date with the fallback total.

    Every security-date in the snapshot appears, except those whose total is
    0; a null total gives null shares.
    """
    sums = tier_sums(snapshot)
    total = F.col("total_fallback")
    return sums.where(~total.eqNullSafe(0)).select(
        "stock_id", "date", *[percent_of(f"shares_{t.name}", total).alias(f"pct_{t.name}") for t in TIERS])


def holder_count_trend(snapshot: DataFrame) -> DataFrame:
    """Holders per tier and their share of all holders, per security-date of the snapshot.

    All holders: the level-17 row's holders when that row exists (null when
    its holders are null), else the sum of band holders (levels 1-15, nulls
    skipped).  Shares of holders are null when that total is 0 or null.
    """
    level, holders = F.col("level"), F.col("holders")
    is_total = level == TOTAL_LEVEL
    sums = snapshot.groupBy("stock_id", "date").agg(
        *[F.coalesce(F.sum(F.when(level_in_tier(level, t), holders)), F.lit(0)).cast("bigint")
          .alias(f"holders_{t.name}") for t in TIERS],
        F.bool_or(F.coalesce(is_total, F.lit(False))).alias("has_total"),
        F.max(F.when(is_total, holders)).alias("total_row"),
        F.coalesce(F.sum(F.when(level.between(1, TOP_BAND_LEVEL), holders)), F.lit(0)).alias("band_holders"),
    )
    total = F.when(F.col("has_total"), F.col("total_row")).otherwise(F.col("band_holders")).cast("bigint")
    out = sums.withColumn("total_holders", total)
    return out.select("stock_id", "date", "total_holders", *[f"holders_{t.name}" for t in TIERS],
                      *[percent_of(f"holders_{t.name}", "total_holders").alias(f"holder_pct_{t.name}")
                        for t in TIERS])


def latest_tier_values(trend: DataFrame) -> DataFrame:
    """Each security's tier shares on its own newest date, nulls included."""
    # One row per security-date, so each value is taken by its own max_by (a hash aggregate).
    return trend.groupBy("stock_id").agg(F.max("date").alias("date"),
                                         *[F.max_by(c, "date").alias(c) for c in PCT_COLUMNS])


def select_securities(df: DataFrame, ids) -> DataFrame:
    """Rows of the given codes, matched exactly as text after trimming the requested ids."""
    wanted = sorted({str(i).strip() for i in ids if i is not None})
    return df.where(F.col("stock_id").isin(wanted))


def chart_series(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long, chart-ready form: one row per key and series, the value as a double."""
    return df.unpivot(["stock_id", "date"], [F.col(c).cast("double").alias(c) for c in columns],
                      "series", "value")
