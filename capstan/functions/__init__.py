"""Column functions: built-in Spark expressions, evaluated JVM-side."""

from capstan.functions.dates import (
    date_lit, days_in_month, hour_boundaries, month_start, parse_period, shifted_week,
    timestamp_lit, week_start_saturday, weekday_name,
)
from capstan.functions.columns import floor_at_zero, indicator, one_hot, weekday_indicators

__all__ = [
    "date_lit", "timestamp_lit", "weekday_name", "month_start", "days_in_month",
    "week_start_saturday", "shifted_week", "hour_boundaries", "parse_period",
    "floor_at_zero", "indicator", "one_hot", "weekday_indicators",
]
