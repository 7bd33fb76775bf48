"""Weekly concentration and holder metrics from stored history, and their audits.

History rows are labelled bands (``400,001-600,000``) rather than level
numbers, plus a total row (``合　計``) and sometimes an adjustment row.
Tiers are picked by the band label's lower bound.  The metrics are one
conditional aggregate per ``(stock_id, date)``; the rows are hash-partitioned
on that key once, and the exact-repeat removal and the aggregate both run
on that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdscope.functions.bands import (
    BAND_LOWER_BOUNDS,
    TIERS,
    TOP_BAND_LEVEL,
    band_lower_bound,
    is_adjustment_label,
    is_summary_label,
    is_total_label,
)
from holdscope.functions.measures import cap_percent, floor_div, mid_tier, percent_or_zero, raise_to
from holdscope.sources.history_files import in_main_store

METRIC_COLUMNS = ["stock_id", "date", "pct_100", "pct_400", "pct_1000", "holder_pct_100", "holder_pct_400",
                  "holder_pct_1000", "total_holders"]
# Lower bounds the as-written analysis compares holder bands with: the tier
# levels 10, 12 and 15 instead of share counts.
AS_WRITTEN_HOLDER_BOUNDS = {"100": 10, "400": 12, "1000": 15}


def main_store_rows(loaded: DataFrame) -> DataFrame:
    """Loaded rows of the main store with a readable date."""
    return loaded.where(in_main_store() & F.col("date").isNotNull())


def raw_metrics(rows: DataFrame, as_written: bool = False) -> DataFrame:
    """Per ``(stock_id, date)``: uncapped tier percent sums, holder counts, total holders.

    Summary rows are dropped (white space ignored unless ``as_written``),
    exact repeats of ``(stock_id, date, band_label, holders, pct)`` count
    once, and only security-dates with a band from 100,001 shares up appear.
    """
    kept = rows.where(F.col("date").isNotNull())
    kept = kept.where(~F.coalesce(is_summary_label("band_label", ignore_whitespace=not as_written), F.lit(False)))
    distinct = (kept.select("stock_id", "date", "band_label", "holders", "pct")
                .repartition("stock_id", "date").distinct())
    lb = band_lower_bound("band_label")
    pct = F.coalesce(F.col("pct"), F.lit(0))
    holders = F.coalesce(F.col("holders"), F.lit(0))
    holder_bounds = AS_WRITTEN_HOLDER_BOUNDS if as_written else {t.name: t.lower_bound for t in TIERS}
    aggs = [F.sum(F.when(lb >= t.lower_bound, pct)).cast("double").alias(f"raw_pct_{t.name}") for t in TIERS]
    aggs += [F.sum(F.when(lb >= holder_bounds[t.name], holders).otherwise(0)).alias(f"holders_{t.name}")
             for t in TIERS]
    aggs += [F.sum(holders).cast("bigint").alias("total_holders"),
             F.bool_or(lb >= TIERS[0].lower_bound).alias("has_tier")]
    return distinct.groupBy("stock_id", "date").agg(*aggs).where(F.col("has_tier")).drop("has_tier")


def history_metrics(rows: DataFrame, as_written: bool = False) -> DataFrame:
    """The seven weekly metrics: tier percents capped at 100 and kept nested, holder shares, total holders."""
    raw = raw_metrics(rows, as_written)
    p100, p400, p1000 = (cap_percent(f"raw_pct_{n}") for n in ("100", "400", "1000"))
    p400 = raise_to(p400, p1000)
    p100 = raise_to(p100, p400)
    return raw.select(
        "stock_id", "date",
        p100.alias("pct_100"), p400.alias("pct_400"), p1000.alias("pct_1000"),
        *[percent_or_zero(f"holders_{t.name}", "total_holders").alias(f"holder_pct_{t.name}") for t in TIERS],
        "total_holders")


def over_100_audit(rows: DataFrame) -> DataFrame:
    """Per security: whether each tier's uncapped percent exceeds 100 on some date."""
    raw = raw_metrics(rows)
    return raw.groupBy("stock_id").agg(
        *[F.coalesce(F.bool_or(F.col(f"raw_pct_{t.name}") > 100), F.lit(False)).alias(f"over_{t.name}")
          for t in TIERS])


def no_signal_audit(metrics: DataFrame) -> DataFrame:
    """Securities whose over-100-lot percent sums to 0 over all their dates."""
    per = metrics.groupBy("stock_id").agg(F.sum("pct_100").alias("s"), F.count(F.lit(1)).alias("n_dates"))
    return per.where(F.coalesce(F.col("s"), F.lit(0.0)) == 0).select("stock_id", F.col("n_dates").cast("bigint"))


def series_range(metrics: DataFrame, pad: float = 2.0) -> DataFrame:
    """Chart range per security: lowest over-400 percent minus ``pad`` to highest over-100 plus ``pad``."""
    return metrics.groupBy("stock_id").agg(
        (F.min("pct_400") - pad).alias("axis_min"), (F.max("pct_100") + pad).alias("axis_max"))


def date_lookup(metrics: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Metrics of every security on each requested date, with a ``found`` flag; exact dates only.

    The requested dates are few, so they are generated per security rather
    than joined as a table.
    """
    wanted = F.array(*[F.lit(d).cast("date") for d in dates])
    requested = metrics.select("stock_id").distinct().select("stock_id", F.explode(wanted).alias("date"))
    found = metrics.select("stock_id", "date", F.lit(True).alias("found"), "pct_100", "pct_400", "pct_1000")
    both = requested.join(found, ["stock_id", "date"], "left")
    return both.select("stock_id", "date", F.coalesce("found", F.lit(False)).alias("found"),
                       "pct_100", "pct_400", "pct_1000", mid_tier("pct_400", "pct_1000").alias("mid_400_1000"))


def mid_tier_share(metrics: DataFrame) -> DataFrame:
    return metrics.select("stock_id", "date", mid_tier("pct_400", "pct_1000").alias("mid_400_1000"))


def history_chart_series(metrics: DataFrame) -> DataFrame:
    """Long table of over-100, over-400 and total holders, leaving out securities with no signal."""
    silent = no_signal_audit(metrics).select("stock_id")
    shown = metrics.join(silent, "stock_id", "left_anti")
    return shown.unpivot(["stock_id", "date"],
                         [F.col(c).cast("double").alias(c) for c in ("pct_100", "pct_400", "total_holders")],
                         "series", "value")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Main-store rows with exact repeats counted once, partitioned by security-date."""
    cols = ["stock_id", "date", "seq", "band_label", "holders", "shares", "pct"]
    return rows.select(*cols).repartition("stock_id", "date").distinct()


def published_vs_computed(rows: DataFrame) -> DataFrame:
    """Over-100-lot share from published percents against the one from shares, per history date."""
    d = distinct_rows(rows)
    lb = band_lower_bound("band_label")
    is_total = F.coalesce(is_total_label("band_label"), F.lit(False))
    tier = lb >= TIERS[0].lower_bound
    per = d.groupBy("stock_id", "date").agg(
        F.count_if(is_total).alias("n_total"),
        F.max(F.when(is_total, F.col("shares"))).alias("total_shares"),
        F.count_if(tier).alias("n_tier"),
        F.sum(F.when(tier, F.coalesce("pct", F.lit(0)))).cast("double").alias("published_100"),
        F.sum(F.when(tier, F.coalesce("shares", F.lit(0)))).alias("tier_shares"),
    )
    ok = (F.col("n_total") == 1) & F.col("total_shares").isNotNull() & (F.col("total_shares") != 0) & (
        F.col("n_tier") > 0)
    out = per.where(ok).select(
        "stock_id", "date", "published_100",
        percent_or_zero("tier_shares", "total_shares").alias("computed_100"))
    return out.withColumn("gap_100", F.col("computed_100") - F.col("published_100"))


def history_consistency_audit(rows: DataFrame) -> DataFrame:
    """Per history date: band holders and shares against the total row, percents against truncated shares."""
    d = distinct_rows(rows)
    lb = band_lower_bound("band_label")
    is_total = F.coalesce(is_total_label("band_label"), F.lit(False))
    is_adj = F.coalesce(is_adjustment_label("band_label"), F.lit(False))
    band = lb > 0
    holders = F.coalesce("holders", F.lit(0))
    shares = F.coalesce("shares", F.lit(0))
    per = d.groupBy("stock_id", "date").agg(
        F.count_if(band).alias("n_bands"),
        F.count_if(is_total).alias("n_total"),
        F.max(F.when(is_total, holders)).alias("t_holders"),
        F.max(F.when(is_total, shares)).alias("t_shares"),
        F.sum(F.when(band, holders).otherwise(0)).alias("b_holders"),
        F.sum(F.when(band, shares).otherwise(0)).alias("b_shares"),
        F.sum(F.when(is_adj, shares).otherwise(0)).alias("a_shares"),
        F.collect_list(F.when(band, F.struct(shares.alias("s"), F.coalesce("pct", F.lit(0)).alias("p"))))
        .alias("bands"),
    )
    one = F.col("n_total") == 1
    bad = F.size(F.filter("bands", lambda x: (x["p"] * 100).cast("bigint") != floor_div(x["s"] * 10000,
                                                                                        F.col("t_shares"))))
    return per.select(
        "stock_id", "date", F.col("n_bands").cast("bigint"),
        F.when(one, F.col("t_holders") - F.col("b_holders")).cast("bigint").alias("holders_gap"),
        F.when(one, F.col("t_shares") - F.col("b_shares") - F.col("a_shares")).cast("bigint").alias("shares_gap"),
        F.when(one, bad).cast("bigint").alias("pct_bad"))


def stored_dates(rows: DataFrame) -> DataFrame:
    """Distinct ``(stock_id, date)`` pairs the main store holds; any band marks the date as held."""
    return rows.where(F.col("date").isNotNull()).select("stock_id", "date").distinct()


def history_bad_dates(loaded: DataFrame) -> DataFrame:
    """Loaded lines of both stores whose date cannot be read."""
    return loaded.where(F.col("date").isNull()).select("path", "line_no", "date_text")


def history_store_merge(loaded: DataFrame) -> DataFrame:
    """Both stores as one history: per ``(stock_id, date, band_label)`` the later-written file wins.

    Ties on ``written_at`` go to the greater path; within a file the highest
    line wins.
    """
    rows = loaded.where(F.col("date").isNotNull())
    best = rows.groupBy("stock_id", "date", "band_label").agg(
        F.max_by(F.struct("seq", "holders", "shares", "pct", "path"),
                 F.struct("written_at", "path", "line_no")).alias("v"))
    return best.select("stock_id", "date", "band_label", "v.seq", "v.holders", "v.shares", "v.pct", "v.path")


def feed_agreement(merged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stored history against the snapshot, band by band, per security and date that both hold.

    ``n_compared`` counts levels on both sides, the other columns those whose
    values differ (a null differs from any number).  Where a history date
    spells one band in several ways, each spelling has to agree.
    """
    values = F.struct("holders", "shares", "pct")
    bound = band_lower_bound("band_label")
    level = F.array_position(F.array(*[F.lit(b).cast("bigint") for b in BAND_LOWER_BOUNDS]), bound).cast("int")
    stored = merged.where(bound > 0).select("stock_id", "date", level.alias("level"), values.alias("stored"),
                                            F.lit(None).alias("fed"))
    fed = snapshot.where(F.col("level").between(1, TOP_BAND_LEVEL)).select(
        "stock_id", "date", "level", F.lit(None).alias("stored"), values.alias("fed"))
    both = stored.unionByName(fed).where(F.col("stock_id").isNotNull()).repartition("stock_id", "date")
    levels = both.groupBy("stock_id", "date", "level").agg(
        F.collect_set("stored").alias("stored"), F.max("fed").alias("fed"))
    has_stored, has_fed = F.size("stored") > 0, F.col("fed").isNotNull()

    def differs(name: str) -> Column:
        return has_fed & F.exists("stored", lambda s: ~s[name].eqNullSafe(F.col("fed")[name]))

    per = levels.groupBy("stock_id", "date").agg(
        F.bool_or(has_stored).alias("_stored"), F.bool_or(has_fed).alias("_fed"),
        F.count_if(has_stored & has_fed).alias("n_compared"),
        *[F.count_if(differs(c)).alias(f"{c}_mismatch") for c in ("holders", "shares", "pct")])
    return per.where("_stored and _fed").drop("_stored", "_fed")


def band_label_profile(labels: DataFrame) -> DataFrame:
    """Every distinct band label (null as one) with its lower bound, summary flag and row count."""
    per = labels.groupBy("band_label").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.select("band_label", band_lower_bound("band_label").alias("lower_bound"),
                      F.coalesce(is_summary_label("band_label"), F.lit(False)).alias("is_summary"),
                      F.col("n_rows").cast("bigint"))
