"""Dashboard views over the snapshot, history and alert tables.

Each view is a lazy DataFrame built from one published state of the tables, so
a refresh that builds several of them reads one consistent batch. Time windows
take an explicit ``as_of`` (``None`` means the current time). Two cutoff modes
exist: ``rolling`` keeps rows since ``as_of - N hours``; ``calendar_day``
keeps rows since UTC midnight of that cutoff's date, which is what a text
comparison of ISO stamps against a space-separated stamp returns.

City selections: ``None`` or an empty list keeps every city; otherwise the
exact texts listed (repeats change nothing). A DataFrame with a ``city``
column can be given too, and is applied as a semi join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherline.functions.conditions import alert_color
from weatherline.functions.timefmt import iso_timestamp, utc_day_start
from weatherline.schemas import ALERT_COLUMNS, HISTORY_COLUMNS, STORED_COLUMNS

RETENTION_HOURS = 24
ALERT_WINDOW_HOURS = 6
DEFAULT_HISTORY_HOURS = 6
HISTORY_HOUR_CHOICES = (1, 3, 6, 12, 24)

Cities = Iterable[str] | DataFrame | None

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The as-of instant as a timestamp column; naive values are UTC."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = (as_of - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def cutoff(as_of: dt.datetime | str | None, hours: float, mode: str = "rolling") -> Column:
    """``as_of - hours``, or UTC midnight of that instant's date in calendar mode."""
    start = as_of_column(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600.0))
    if mode == "rolling":
        return start
    if mode == "calendar_day":
        return utc_day_start(start)
    raise ValueError(f"unknown cutoff mode {mode!r}")


def select_cities(df: DataFrame, cities: Cities) -> DataFrame:
    """Rows of the chosen cities; no choice keeps every row."""
    if cities is None:
        return df
    if isinstance(cities, DataFrame):
        return df.join(cities.select("city").distinct(), "city", "left_semi")
    chosen = sorted(set(cities))
    if not chosen:
        return df
    return df.where(F.col("city").isin(chosen))


def retained(table: DataFrame, as_of=None, hours: float = RETENTION_HOURS) -> DataFrame:
    """Rows kept by retention: stamped at or after ``as_of - hours``, no upper bound."""
    return table.where(F.col("timestamp") >= cutoff(as_of, hours))


def history_window(history: DataFrame, as_of=None, hours: float = DEFAULT_HISTORY_HOURS,
                   cities: Cities = None, mode: str = "rolling") -> DataFrame:
    """History of the last ``hours``, oldest first (ties by city, then seq)."""
    rows = select_cities(history.where(F.col("timestamp") >= cutoff(as_of, hours, mode)), cities)
    return rows.select(*HISTORY_COLUMNS).orderBy("timestamp", "city", "seq")


def active_alerts(alerts: DataFrame, as_of=None, cities: Cities = None,
                  mode: str = "rolling", hours: float = ALERT_WINDOW_HOURS) -> DataFrame:
    """Alerts of the last six hours, newest first (ties by city, then seq)."""
    rows = select_cities(alerts.where(F.col("timestamp") >= cutoff(as_of, hours, mode)), cities)
    return rows.select(*ALERT_COLUMNS).orderBy(F.col("timestamp").desc(), "city", "seq")


def current_weather(snapshot: DataFrame, cities: Cities = None) -> DataFrame:
    """The snapshot, one row per city, by city in code point order."""
    return select_cities(snapshot, cities).select(*STORED_COLUMNS).orderBy("city")


# Display columns of the current-conditions table, in order: (source column
# in metric units, source column with the imperial switch, label in metric,
# label with the imperial switch). Precipitation and pressure stay metric.
TABLE_COLUMNS = [
    ("city", "city", "City", "City"),
    ("country", "country", "Country", "Country"),
    ("weather_description", "weather_description", "Condition", "Condition"),
    ("temperature_c", "temperature_f", "Temp (°C)", "Temp (°F)"),
    ("apparent_temperature_c", "apparent_temperature_f", "Feels Like (°C)", "Feels Like (°F)"),
    ("wind_speed_kmh", "wind_speed_mph", "Wind (km/h)", "Wind (mph)"),
    ("wind_gusts_kmh", "wind_gusts_mph", "Gusts (km/h)", "Gusts (mph)"),
    ("humidity_pct", "humidity_pct", "Humidity (%)", "Humidity (%)"),
    ("precipitation_mm", "precipitation_mm", "Precip (mm)", "Precip (mm)"),
    ("pressure_hpa", "pressure_hpa", "Pressure (hPa)", "Pressure (hPa)"),
    ("alert_level", "alert_level", "Alert", "Alert"),
]


def current_table(snapshot: DataFrame, use_fahrenheit: bool = False, cities: Cities = None) -> DataFrame:
    """The current-conditions table with display labels, in the chosen units.

    Columns missing from the input are skipped; rows are sorted by city.
    """
    present = set(snapshot.columns)
    picks = []
    for metric, imperial, metric_label, imperial_label in TABLE_COLUMNS:
        source, label = (imperial, imperial_label) if use_fahrenheit else (metric, metric_label)
        if source in present:
            picks.append(F.col(source).alias(label))
    rows = select_cities(snapshot, cities)
    return rows.orderBy("city").select(*picks)


def city_list(snapshot: DataFrame) -> DataFrame:
    """The snapshot's cities, sorted, for the city selector."""
    return snapshot.where(F.col("city").isNotNull()).select("city").distinct().orderBy("city")


def temperature_series(history_rows: DataFrame, use_fahrenheit: bool = False) -> DataFrame:
    """Per-city temperature points in history order, no resampling."""
    col = "temperature_f" if use_fahrenheit else "temperature_c"
    return history_rows.select("city", "timestamp", col)


def wind_series(history_rows: DataFrame, use_fahrenheit: bool = False) -> DataFrame:
    """Per-city wind points in km/h, or mph with the imperial switch."""
    col = "wind_speed_mph" if use_fahrenheit else "wind_speed_kmh"
    return history_rows.select("city", "timestamp", col)


def map_points(snapshot: DataFrame, cities: Cities = None) -> DataFrame:
    """Coordinates of the selected snapshot rows (not deduplicated)."""
    return select_cities(snapshot, cities).select("latitude", "longitude")


def comparison_unpivot(snapshot: DataFrame, cities: Cities = None,
                       use_fahrenheit: bool = False) -> DataFrame:
    """Wide to long: (city, Metric, Value) for temperature and humidity, NULLs kept."""
    temp = "temperature_f" if use_fahrenheit else "temperature_c"
    rows = select_cities(snapshot, cities).select("city", temp, "humidity_pct")
    return rows.unpivot("city", [temp, "humidity_pct"], "Metric", "Value")


def alert_feed(alert_rows: DataFrame) -> DataFrame:
    """Alert list entries: headline, message and colour, in the alerts' order."""
    headline = F.concat(F.upper("alert_level"), F.lit(" | "), F.coalesce(F.col("city"), F.lit("None")),
                        F.lit(" - "), iso_timestamp(F.col("timestamp")))
    return alert_rows.select("partition", "seq", headline.alias("headline"),
                             F.col("alert_message").alias("message"),
                             alert_color(F.col("alert_level")).alias("color"))


# ---------------------------------------------------------------------------
# Summary figures.
# ---------------------------------------------------------------------------

# Measures are summed as exact decimals of their shortest spelling, whole numbers
# apart from fractions, so means do not depend on partitioning or the order of
# sums. Decimals after the 26th do not count. From 1e21 on, neighbouring doubles
# are so far apart that tenths mean nothing; with one of them, the mean is that of
# the doubles.
_EXACT_BELOW = 1e21


def _mean_parts(values: Column) -> Column:
    """An aggregate of what :func:`_round_mean` needs."""
    exact = F.when(F.abs(values) < _EXACT_BELOW, values)
    small, large = (F.when(there, exact).cast(kind) for there, kind in (
        (F.abs(exact) < 1e12, "decimal(38,26)"), (F.abs(exact) >= 1e12, "decimal(38,5)")))
    whole = F.coalesce(F.floor(small).cast("decimal(38,0)"), F.floor(large).cast("decimal(38,0)"))
    part = F.coalesce((small - F.floor(small)).cast("decimal(27,26)"), (large - F.floor(large)).cast("decimal(27,26)"))
    return F.struct(F.sum(whole.cast("decimal(28,0)")).alias("whole"), F.sum(part).alias("part"),
                    F.count(exact).cast("decimal(12,0)").alias("n"), F.count(values).alias("every"), F.avg(values).alias("rough"))


def _round_mean(parts: str) -> Column:
    """The mean to one decimal, ties away from zero.

    Whole tenths of the mean first; what is left of the sum, less than eleven
    times the count, then decides how the last one is rounded.
    """
    tenths = f"CAST({parts}.whole * 10 AS DECIMAL(38,0)) div {parts}.n"
    rest = f"CAST({parts}.whole * 10 - ({tenths}) * {parts}.n AS DECIMAL(14,0)) + {parts}.part * 10"
    rest = f"CAST({rest} AS DECIMAL(38,24))"
    below = f"(({tenths}) < -11 OR ({tenths}) <= 11 AND ({tenths}) * {parts}.n + {rest} < 0)"
    half = f"CAST({rest} * 2 + IF({below}, -{parts}.n, {parts}.n) AS DECIMAL(38,23))"
    # Rounded up for means above zero and down for those below; div cuts towards zero.
    steps = f"CAST(IF({below}, CEIL({half} / ({parts}.n * 2)), FLOOR({half} / ({parts}.n * 2))) AS BIGINT)"
    exact = F.expr(f"CAST((({tenths}) + {steps}) / 10D AS DOUBLE)")
    return (F.when(F.col(parts)["every"] == 0, F.lit(None).cast("double"))
             .when(F.col(parts)["every"] == F.col(parts)["n"], exact)
             .otherwise(F.round(F.col(parts)["rough"], 1)))


def snapshot_stats(snapshot: DataFrame) -> DataFrame:
    """Six figures over the snapshot in one pass (partial + final aggregation)."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("city_count"),
        _mean_parts(F.col("temperature_c")).alias("_c"), _mean_parts(F.col("temperature_f")).alias("_f"),
        F.max("wind_speed_kmh").alias("_wk"), F.max("wind_speed_mph").alias("_wm"),
        F.count_if(F.col("alert_level") != F.lit("normal")).alias("active_alerts"),
    )
    return agg.select(
        F.col("city_count").cast("bigint").alias("city_count"),
        _round_mean("_c").alias("avg_temp_c"),
        _round_mean("_f").alias("avg_temp_f"),
        F.round(F.col("_wk"), 1).alias("max_wind_kmh"),
        F.round(F.col("_wm"), 1).alias("max_wind_mph"),
        F.coalesce(F.col("active_alerts"), F.lit(0)).cast("bigint").alias("active_alerts"),
    )


def history_count(history: DataFrame, as_of=None, hours: float = RETENTION_HOURS) -> DataFrame:
    """Rows of the retained history (data points); 0 when empty."""
    return retained(history, as_of, hours).agg(F.count(F.lit(1)).cast("bigint").alias("data_points"))


def kpi_summary(snapshot: DataFrame, history: DataFrame, as_of=None) -> DataFrame:
    """Snapshot figures and the history count as one row.

    Both inputs are one-row aggregates; they are stacked and folded by one
    more aggregation rather than joined.
    """
    stats = snapshot_stats(snapshot)
    count = history_count(history, as_of)
    stacked = stats.withColumn("data_points", F.lit(None).cast("bigint")).unionByName(
        count.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stats.schema.fields], "data_points"))
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def kpi_cards(summary: DataFrame, use_fahrenheit: bool = False) -> DataFrame:
    """Five labelled cards from the summary row, in the chosen unit system."""
    temp, temp_unit = ("avg_temp_f", " °F") if use_fahrenheit else ("avg_temp_c", " °C")
    wind, wind_unit = ("max_wind_mph", " mph") if use_fahrenheit else ("max_wind_kmh", " km/h")

    def measure(c: str, unit: str) -> Column:
        text = F.when(F.col(c).isNull(), F.lit("None")).otherwise(F.format_string("%.1f", F.col(c)))
        return F.concat(text, F.lit(unit))

    def card(position: int, label: str, value: Column) -> Column:
        return F.struct(F.lit(position).alias("position"), F.lit(label).alias("label"),
                        value.alias("value"))

    cards = F.array(
        card(1, "Cities Tracked", F.col("city_count").cast("string")),
        card(2, "Avg Temperature", measure(temp, temp_unit)),
        card(3, "Max Wind Speed", measure(wind, wind_unit)),
        card(4, "Active Alerts", F.col("active_alerts").cast("string")),
        card(5, "Data Points", F.col("data_points").cast("string")),
    )
    return summary.select(F.inline(cards)).orderBy("position")
