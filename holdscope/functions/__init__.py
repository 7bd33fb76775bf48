"""Column-level helpers; every one is a built-in Spark expression."""

from holdscope.functions.bands import (
    ADJUSTMENT_LEVEL,
    BAND_LOWER_BOUNDS,
    TIERS,
    TOP_BAND_LEVEL,
    TOTAL_LEVEL,
    Tier,
    band_lower_bound,
    is_adjustment_label,
    is_summary_label,
    is_total_label,
    level_in_tier,
)
from holdscope.functions.measures import (
    cap_percent,
    floor_div,
    mid_tier,
    percent_of,
    percent_or_zero,
    point_change,
    raise_to,
)
from holdscope.functions.text import (
    blank_to_null,
    date_key,
    format_percent,
    parse_date,
    parse_decimal,
    parse_percent,
    parse_whole,
    parse_yyyymmdd,
    remove_ws,
    thousands,
    trim_ws,
)

__all__ = [
    "ADJUSTMENT_LEVEL", "BAND_LOWER_BOUNDS", "TIERS", "TOP_BAND_LEVEL", "TOTAL_LEVEL", "Tier",
    "band_lower_bound", "is_adjustment_label", "is_summary_label", "is_total_label", "level_in_tier",
    "cap_percent", "floor_div", "mid_tier", "percent_of", "percent_or_zero", "point_change", "raise_to",
    "blank_to_null", "date_key", "format_percent", "parse_date", "parse_decimal", "parse_percent",
    "parse_whole", "parse_yyyymmdd", "remove_ws", "thousands", "trim_ws",
]
