"""Weather conditions as column expressions: unit conversions, code texts,
alert tiers, alert messages and display colours.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and work the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherline.functions.rounding import format_tenths, round_tenths

# WMO weather interpretation codes and their display texts (the 28 codes the
# dashboard knows; anything else is shown as "Unknown").
WMO_DESCRIPTIONS = {
    0: "Clear sky",
    1: "Mostly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snowfall",
    73: "Moderate snowfall",
    75: "Heavy snowfall",
    77: "Snow grains",
    80: "Rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Severe thunderstorm",
}
UNKNOWN_DESCRIPTION = "Unknown"

# Alert levels from mildest to worst.
LEVELS = ["normal", "advisory", "warning", "severe"]
LEVEL_RANK = {level: rank for rank, level in enumerate(LEVELS)}

# Display colour of each alert level; any other level is gray.
LEVEL_COLORS = {"severe": "red", "warning": "orange", "advisory": "blue"}
DEFAULT_COLOR = "gray"

# Alert thresholds. Every comparison is strict.
SEVERE_HOT, SEVERE_COLD, SEVERE_WIND, SEVERE_CODES = 45.0, -30.0, 100.0, (96, 99)
WARNING_HOT, WARNING_COLD, WARNING_WIND, WARNING_PRECIP, WARNING_CODES = 40.0, -20.0, 70.0, 10.0, (95,)
ADVISORY_HOT, ADVISORY_COLD, ADVISORY_WIND, ADVISORY_PRECIP = 35.0, -10.0, 50.0, 5.0

MPH_PER_KMH = 0.621371


def _finite(x: Column) -> Column:
    """NULL for NaN, so that a NaN measure matches no rule (as in Python)."""
    return F.nanvl(x, F.lit(None).cast("double"))


def celsius_to_fahrenheit(c: Column) -> Column:
    """``c * 9 / 5 + 32`` in doubles, in that order, rounded to one decimal."""
    return round_tenths(c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0))


def kmh_to_mph(kmh: Column) -> Column:
    """``kmh * 0.621371`` in doubles, rounded to one decimal."""
    return round_tenths(kmh * F.lit(MPH_PER_KMH))


def weather_description(code: Column) -> Column:
    """Text of a WMO code; NULL or an unlisted code gives 'Unknown'."""
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in WMO_DESCRIPTIONS.items())
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, code.cast("int")), F.lit(UNKNOWN_DESCRIPTION))


def alert_level(temp_c: Column, wind_kmh: Column, precip_mm: Column, code: Column) -> Column:
    """Highest tier any rule matches; NULL inputs match nothing."""
    t, w, p = _finite(temp_c), _finite(wind_kmh), _finite(precip_mm)
    severe = (t > SEVERE_HOT) | (t < SEVERE_COLD) | (w > SEVERE_WIND) | code.isin(*SEVERE_CODES)
    warning = ((t > WARNING_HOT) | (t < WARNING_COLD) | (w > WARNING_WIND)
               | (p > WARNING_PRECIP) | code.isin(*WARNING_CODES))
    advisory = (t > ADVISORY_HOT) | (t < ADVISORY_COLD) | (w > ADVISORY_WIND) | (p > ADVISORY_PRECIP)
    # A NULL comparison is not true, so coalesce each test to false.
    return (F.when(F.coalesce(severe, F.lit(False)), F.lit("severe"))
             .when(F.coalesce(warning, F.lit(False)), F.lit("warning"))
             .when(F.coalesce(advisory, F.lit(False)), F.lit("advisory"))
             .otherwise(F.lit("normal")))


def alert_message(city: Column, level: Column, description: Column,
                  temp_c: Column, wind_kmh: Column, precip_mm: Column) -> Column:
    """Header ``city: LEVEL - description`` then the reasons that apply.

    Reasons always use the advisory thresholds and metric units; numbers are
    written with one decimal. A NULL city is written 'Unknown'.
    """
    t, w, p = _finite(temp_c), _finite(wind_kmh), _finite(precip_mm)
    header = F.concat(F.coalesce(city, F.lit("Unknown")), F.lit(": "),
                      F.upper(level), F.lit(" - "), description)
    heat = F.when(t > ADVISORY_HOT, F.concat(F.lit("Extreme heat ("), format_tenths(t), F.lit("°C)")))
    cold = F.when(t < ADVISORY_COLD, F.concat(F.lit("Extreme cold ("), format_tenths(t), F.lit("°C)")))
    wind = F.when(w > ADVISORY_WIND, F.concat(F.lit("High winds ("), format_tenths(w), F.lit(" km/h)")))
    rain = F.when(p > ADVISORY_PRECIP,
                  F.concat(F.lit("Heavy precipitation ("), format_tenths(p), F.lit(" mm)")))
    # concat_ws skips the NULL parts, i.e. the reasons that do not apply.
    return F.concat_ws(" | ", header, heat, cold, wind, rain)


def alert_color(level: Column) -> Column:
    """Display colour of an alert level; gray for normal and anything else."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in LEVEL_COLORS.items()))
    return F.coalesce(F.try_element_at(lookup, level), F.lit(DEFAULT_COLOR))


def level_rank(level: Column) -> Column:
    """0 for normal up to 3 for severe, so that levels can be compared."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in LEVEL_RANK.items()))
    return F.try_element_at(lookup, level)


def level_of_rank(rank: Column) -> Column:
    """Inverse of :func:`level_rank`."""
    return F.element_at(F.array(*[F.lit(level) for level in LEVELS]), rank.cast("int") + F.lit(1))
