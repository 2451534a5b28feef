"""Column -> Column building blocks, usable in batch and streaming plans."""

from weatherline.functions.conditions import (
    LEVEL_COLORS, LEVELS, WMO_DESCRIPTIONS, alert_color, alert_level, alert_message,
    celsius_to_fahrenheit, kmh_to_mph, level_of_rank, level_rank, weather_description,
)
from weatherline.functions.rounding import format_tenths, round_tenths
from weatherline.functions.timefmt import iso_timestamp, parse_iso_timestamp

__all__ = [
    "LEVEL_COLORS", "LEVELS", "WMO_DESCRIPTIONS", "alert_color", "alert_level", "alert_message",
    "celsius_to_fahrenheit", "kmh_to_mph", "level_of_rank", "level_rank", "weather_description",
    "format_tenths", "round_tenths", "iso_timestamp", "parse_iso_timestamp",
]
