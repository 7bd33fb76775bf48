"""Position-size bands and the large-holder tiers built on them.

A band is one of the fifteen position-size classes a security's holders are
counted in.  A tier is a band together with every band above it; the three
tiers used throughout are "over 100 lots", "over 400 lots" and "over 1,000
lots" (a lot is 1,000 shares).  The market feed numbers bands by level
(1-15, with 16 an adjustment row and 17 the total); history files and pages
label them with their share range instead, so a tier can be picked either by
minimum level or by the lower bound of the band's label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdscope.functions.text import remove_ws

# Band lower bounds in shares, by level 1-15 (level 15 is "1,000,001 and above").
BAND_LOWER_BOUNDS = (1, 1000, 5001, 10001, 15001, 20001, 30001, 40001, 50001,
                     100001, 200001, 400001, 600001, 800001, 1000001)

TOP_BAND_LEVEL = 15
ADJUSTMENT_LEVEL = 16
TOTAL_LEVEL = 17

# Words that mark summary rows in band labels: the total (合計) and the
# adjustment row (差異數調整).
TOTAL_WORD = "合計"
ADJUSTMENT_WORD = "調整"
# Suffix of the open-ended top band label ("1,000,001以上" = "and above").
AND_ABOVE = "以上"


@dataclass(frozen=True)
class Tier:
    """A large-holder tier: its column suffix, first level and lower bound in shares."""

    name: str
    min_level: int
    lower_bound: int


TIERS = (
    Tier("100", 10, 100001),
    Tier("400", 12, 400001),
    Tier("1000", 15, 1000001),
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_lower_bound(label) -> Column:
    """Lower bound in shares from a band label; 0 for summary rows, null or anything else.

    ``400,001-600,000`` gives 400001 and ``1,000,001以上`` gives 1000001: commas are
    removed and the text is cut before ``以上`` and before ``-``.
    """
    head = F.substring_index(F.substring_index(F.regexp_replace(_col(label), ",", ""), AND_ABOVE, 1), "-", 1)
    head = F.regexp_replace(head, r"(?U)^\s+|\s+$", "")
    return F.coalesce(F.when(head.rlike(r"^[+-]?\d{1,18}$"), head.try_cast("bigint")), F.lit(0).cast("bigint"))


def is_summary_label(label, ignore_whitespace: bool = True) -> Column:
    """True for total and adjustment rows.

    With ``ignore_whitespace`` (the default) white space is removed first, so a
    total spelt with a full-width space (``合　計``) is recognised; without it the
    label must contain the words exactly as written.
    """
    text = remove_ws(label) if ignore_whitespace else _col(label)
    return text.contains(TOTAL_WORD) | text.contains(ADJUSTMENT_WORD)


def is_total_label(label) -> Column:
    """True for the total row, white space ignored."""
    return remove_ws(label).contains(TOTAL_WORD)


def is_adjustment_label(label) -> Column:
    """True for the adjustment row, white space ignored."""
    return remove_ws(label).contains(ADJUSTMENT_WORD)


def band_level(label) -> Column:
    """Feed level of a band label: 1-15 by its lower bound, 17 for the total row, null for anything else."""
    bounds = F.array(*[F.lit(b).cast("bigint") for b in BAND_LOWER_BOUNDS])
    level = F.array_position(bounds, band_lower_bound(label)).cast("int")
    return F.when(F.coalesce(is_total_label(label), F.lit(False)), F.lit(TOTAL_LEVEL)).when(level > 0, level)


def level_in_tier(level, tier: Tier) -> Column:
    """Feed levels that belong to a tier: from its first level up to the top band."""
    return _col(level).between(tier.min_level, TOP_BAND_LEVEL)
