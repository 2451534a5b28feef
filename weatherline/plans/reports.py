"""Reports over a folder of landed tables: one function per report.

Each function takes ``(spark, folder)``, reads ``stations``, ``api_responses``
and/or ``messages`` from the folder and returns a lazy DataFrame. Parameters
(reference instant, windows, city selections, units) are keyword arguments
whose defaults fit the landed week of observations.

Views over history and alerts are computed from the records directly: the
retained history is every enriched record stamped at or after ``as_of - 24 h``
with its row id, and the alerts are its non-normal records. The jobs that
maintain those tables on disk (:mod:`weatherline.plans.jobs`,
:mod:`weatherline.streaming.jobs`) give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.functions.conditions import (
    alert_color, alert_level, alert_message, celsius_to_fahrenheit, kmh_to_mph, weather_description,
)
from weatherline.functions.rounding import round_tenths
from weatherline.functions.timefmt import iso_timestamp
from weatherline.operators import analytics, estimates, feed, outlook, responses, sequences, storms
from weatherline.operators.decode import decode_messages, message_rejects as rejects_of, parse_records
from weatherline.operators.encode import encode_observations
from weatherline.operators.enrich import alert_events as alert_events_of, enrich as enrich_records
from weatherline.operators.latest import (
    latest_per_city as latest_of, latest_per_city_event_time as newest_of,
    stale_overwrites as stale_of,
)
from weatherline.operators.row_ids import with_row_ids
from weatherline.plans import views
from weatherline.schemas import SNAPSHOT_COLUMNS
from weatherline.session import reuse
from weatherline.sources.landed import read_messages, read_responses, read_stations
from weatherline.sources.landed import station_catalog as catalog_of

# As-of instant of reports over the landed week (UTC).
AS_OF = "2026-03-08 18:00:00"
# Default selection of the city filter report: an exact name, a case variant
# and an absent name.
FILTER_CITIES = ("Kelmere Point", "kelmere point", "Nowhere")


def _observations(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return decode_messages(read_messages(spark, folder), columns)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_records(_observations(spark, folder))


def _levels(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Observations with their alert level and only the other ``columns`` that a report needs."""
    inputs = ["temperature_c", "wind_speed_kmh", "precipitation_mm", "weather_code"]
    return _observations(spark, folder, [*inputs, *columns]).withColumn("alert_level", alert_level(*map(F.col, inputs)))


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return latest_of(_enriched(spark, folder))


def _history(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    rows = views.retained(_enriched(spark, folder), as_of)
    return with_row_ids(rows.select(*SNAPSHOT_COLUMNS))


def _alerts(spark: SparkSession, folder: str, as_of=AS_OF, retain: bool = True) -> DataFrame:
    rows = alert_events_of(_enriched(spark, folder))
    if retain:
        rows = views.retained(rows, as_of)
    return with_row_ids(rows)


# --- decoding and record functions ----------------------------------------

def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations of the topic, each record once."""
    return _observations(spark, folder)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become observations, with the reason."""
    return rejects_of(read_messages(spark, folder))


def enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Observations with conversions, condition text, alert level and message."""
    return _enriched(spark, folder)


def message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Observations as message key and JSON value text."""
    return encode_observations(_observations(spark, folder))


def round_tenths_report(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures rounded to one decimal on their exact binary value."""
    obs = _observations(spark, folder, ["temperature_c"])
    return obs.select("partition", "seq", "temperature_c",
                      round_tenths(F.col("temperature_c")).alias("temperature_r"))


def celsius_to_fahrenheit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures in °F, one decimal."""
    obs = _observations(spark, folder, ["temperature_c"])
    return obs.select("partition", "seq", "temperature_c",
                      celsius_to_fahrenheit(F.col("temperature_c")).alias("temperature_f"))


def kmh_to_mph_report(spark: SparkSession, folder: str) -> DataFrame:
    """Wind speeds in mph, one decimal."""
    obs = _observations(spark, folder, ["wind_speed_kmh"])
    return obs.select("partition", "seq", "wind_speed_kmh",
                      kmh_to_mph(F.col("wind_speed_kmh")).alias("wind_speed_mph"))


def weather_description_report(spark: SparkSession, folder: str) -> DataFrame:
    """Condition text of each record's weather code."""
    obs = _observations(spark, folder, ["weather_code"])
    return obs.select("partition", "seq", "weather_code",
                      weather_description(F.col("weather_code")).alias("weather_description"))


def alert_level_report(spark: SparkSession, folder: str) -> DataFrame:
    """Alert tier of each record from its temperature, wind, precipitation and code."""
    return _levels(spark, folder).select("partition", "seq", "temperature_c", "wind_speed_kmh", "precipitation_mm",
                                         "weather_code", "alert_level")


def alert_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Alert text of each enriched record."""
    rows = _enriched(spark, folder)
    message = alert_message(F.col("city"), F.col("alert_level"), F.col("weather_description"),
                            F.col("temperature_c"), F.col("wind_speed_kmh"), F.col("precipitation_mm"))
    return rows.select("partition", "seq", message.alias("alert_message"))


def iso_timestamp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observation times as ISO-8601 UTC text with six fraction digits."""
    obs = _observations(spark, folder, ["timestamp"])
    return obs.select("partition", "seq", "timestamp",
                      iso_timestamp(F.col("timestamp")).alias("timestamp_text"))


def alert_color_report(spark: SparkSession, folder: str) -> DataFrame:
    """Display colour of each alert level present."""
    levels = _levels(spark, folder).select("alert_level").distinct()
    return levels.select("alert_level", alert_color(F.col("alert_level")).alias("color"))


def alert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records that raise an alert, with the alert fields."""
    return alert_events_of(_enriched(spark, folder))


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable row ids of the records (partition and offset packed)."""
    obs = _observations(spark, folder, ["city"]).select("partition", "seq", "city")
    return with_row_ids(obs).select("partition", "seq", "city", "id")


# --- per-city picks --------------------------------------------------------

def latest_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the last record to arrive (the snapshot)."""
    return _snapshot(spark, folder)


def latest_per_city_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the record with the newest observation time."""
    return newest_of(_enriched(spark, folder))


def stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    """Cities whose last arrival is older than their newest observation."""
    return stale_of(_observations(spark, folder, ["city", "timestamp"]))


# --- dashboard views -------------------------------------------------------

def current_weather(spark: SparkSession, folder: str, cities=None) -> DataFrame:
    """The snapshot, one row per city, sorted by city."""
    return views.current_weather(_snapshot(spark, folder), cities)


def current_table(spark: SparkSession, folder: str, use_fahrenheit: bool = False, cities=None) -> DataFrame:
    """The current-conditions table with display labels, sorted by city."""
    return views.current_table(_snapshot(spark, folder), use_fahrenheit, cities)


def city_list(spark: SparkSession, folder: str) -> DataFrame:
    """Cities of the snapshot, sorted."""
    return views.city_list(_snapshot(spark, folder))


def city_filter(spark: SparkSession, folder: str, cities=FILTER_CITIES) -> DataFrame:
    """Snapshot rows of the chosen cities (exact text)."""
    return views.current_weather(_snapshot(spark, folder), cities)


def map_points(spark: SparkSession, folder: str, cities=None) -> DataFrame:
    """Coordinates of the snapshot rows."""
    return views.map_points(_snapshot(spark, folder), cities)


def comparison_unpivot(spark: SparkSession, folder: str, cities=None,
                       use_fahrenheit: bool = False) -> DataFrame:
    """Snapshot temperature and humidity as (city, Metric, Value)."""
    return views.comparison_unpivot(_snapshot(spark, folder), cities, use_fahrenheit)


def snapshot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Six figures over the snapshot."""
    return views.snapshot_stats(_snapshot(spark, folder))


def history_window(spark: SparkSession, folder: str, as_of=AS_OF, hours: float = 6,
                   cities=None) -> DataFrame:
    """Retained history of the last ``hours``, oldest first."""
    return views.history_window(_history(spark, folder, as_of), as_of, hours, cities)


def history_window_day(spark: SparkSession, folder: str, as_of=AS_OF, hours: float = 6,
                       cities=None) -> DataFrame:
    """Retained history since UTC midnight of the cutoff's date, oldest first."""
    return views.history_window(_history(spark, folder, as_of), as_of, hours, cities, mode="calendar_day")


def active_alerts(spark: SparkSession, folder: str, as_of=AS_OF, cities=None) -> DataFrame:
    """Retained alerts of the last six hours, newest first."""
    return views.active_alerts(_alerts(spark, folder, as_of), as_of, cities)


def active_alerts_day(spark: SparkSession, folder: str, as_of=AS_OF, cities=None) -> DataFrame:
    """Retained alerts since UTC midnight of the date six hours before, newest first."""
    return views.active_alerts(_alerts(spark, folder, as_of), as_of, cities, mode="calendar_day")


def temperature_series(spark: SparkSession, folder: str, as_of=AS_OF, hours: float = 6, cities=None,
                       use_fahrenheit: bool = False) -> DataFrame:
    """Per-city temperature points of the history window."""
    return views.temperature_series(history_window(spark, folder, as_of, hours, cities), use_fahrenheit)


def wind_series(spark: SparkSession, folder: str, as_of=AS_OF, hours: float = 6, cities=None,
                use_fahrenheit: bool = False) -> DataFrame:
    """Per-city wind points of the history window."""
    return views.wind_series(history_window(spark, folder, as_of, hours, cities), use_fahrenheit)


def alert_feed(spark: SparkSession, folder: str, as_of=AS_OF, cities=None) -> DataFrame:
    """Alert list entries of the recent alerts."""
    return views.alert_feed(active_alerts(spark, folder, as_of, cities))


def history_count(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Rows of the retained history."""
    return views.history_count(_observations(spark, folder, ["timestamp"]), as_of)


def kpi_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Snapshot figures and the history count as one row."""
    # Snapshot and history count both read the records: decode them once.
    enriched = reuse(_enriched(spark, folder).select(*SNAPSHOT_COLUMNS))
    return views.kpi_summary(latest_of(enriched), enriched, as_of)


def kpi_cards(spark: SparkSession, folder: str, as_of=AS_OF, use_fahrenheit: bool = False) -> DataFrame:
    """Five labelled metric cards in the chosen unit system."""
    return views.kpi_cards(kpi_summary(spark, folder, as_of), use_fahrenheit)


# --- summaries and data quality --------------------------------------------

def weather_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per weather code with its text."""
    return analytics.weather_code_counts(_observations(spark, folder, ["weather_code"]))


def city_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rows per city and level with first and last time."""
    return analytics.city_alert_counts(_levels(spark, folder, "city", "timestamp").where("alert_level != 'normal'"))


def hourly_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and UTC hour: counts, temperature range and mean, peaks, worst level."""
    return analytics.hourly_city_summary(_levels(spark, folder, "city", "timestamp"))


def top_message_cities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most records."""
    return analytics.top_message_cities(_observations(spark, folder, ["city"]), k)


def approx_distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct city names."""
    return analytics.approx_distinct_cities(_observations(spark, folder, ["city"]))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate temperature median, p90 and p99 per city."""
    return analytics.approx_temperature_quantiles(_observations(spark, folder, ["city", "temperature_c"]))


def reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures far from their city's median, in MADs."""
    return analytics.reading_anomalies(_observations(spark, folder, ["city", "timestamp", "temperature_c"]))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records sent more than once (same key and value at other offsets)."""
    return analytics.duplicate_messages(read_messages(spark, folder))


def unknown_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Reported city names missing from the catalog, with the likely match."""
    return analytics.unknown_cities(_observations(spark, folder, ["city"]), read_stations(spark, folder))


def station_staleness(spark: SparkSession, folder: str, as_of=AS_OF, limit_hours: float = 3.0) -> DataFrame:
    """Catalog stations whose newest observation is too old, or missing."""
    return analytics.station_staleness(_observations(spark, folder, ["city", "timestamp"]),
                                       read_stations(spark, folder),
                                       views.as_of_column(as_of), limit_hours)


def observation_gaps(spark: SparkSession, folder: str, limit_minutes: float = 30.0) -> DataFrame:
    """Per city, silences longer than ``limit_minutes`` between observations."""
    return analytics.observation_gaps(_observations(spark, folder, ["city", "timestamp"]), limit_minutes)


def rejects_by_reason_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic records per reason and send hour, to watch the producer."""
    return analytics.rejects_by_reason_hourly(parse_records(read_messages(spark, folder)))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive non-normal records per city."""
    return sequences.alert_episodes(_levels(spark, folder, "city", "timestamp"))


def alert_transitions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Level changes per city in arrival order, over the whole topic at once."""
    return sequences.alert_transitions(_levels(spark, folder, "city", "timestamp"))


def alert_episode_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per city and level: alert episodes by observation time, and their total minutes."""
    return sequences.alert_episode_durations(_levels(spark, folder, "city", "timestamp"))


def storm_events(spark: SparkSession, folder: str, distance_km: float = 250.0) -> DataFrame:
    """Thunderstorm reports of nearby places and adjacent hours, grouped into storms."""
    return storms.storm_events(_observations(spark, folder, ["latitude", "longitude", "timestamp", "weather_code"]),
                               distance_km)


def measure_estimates(spark: SparkSession, folder: str, learn_until: str = estimates.LEARN_UNTIL) -> DataFrame:
    """Temperature and wind measures of later records, estimated from the rest of the record."""
    return estimates.measure_estimates(_observations(spark, folder, ["city", "timestamp", *estimates.PARTNERS]), learn_until)


def alert_forecast(spark: SparkSession, folder: str, learn_until: str = outlook.LEARN_UNTIL) -> DataFrame:
    """Per city, the chance of an alert in each hour of the day after ``learn_until``."""
    return outlook.alert_forecast(_levels(spark, folder, "city", "timestamp"), learn_until)


def message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that producers send, by JSON kind, with the records that have them so."""
    return feed.message_fields(parse_records(read_messages(spark, folder)))


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how long observations took to reach the topic."""
    return feed.delivery_delays(parse_records(read_messages(spark, folder)))


def poll_topic_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each polled observation beside what the topic last said about its city."""
    return feed.poll_topic_check(response_flatten(spark, folder),
                                 _observations(spark, folder, ["city", "timestamp", "temperature_c"]))


# --- producer side ---------------------------------------------------------

def station_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The station list with its 1-based position by id."""
    return catalog_of(read_stations(spark, folder))


def request_batches(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """API request parameters for each batch of ``n`` catalog stations."""
    return responses.request_batches(read_stations(spark, folder), n)


def response_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every successful JSON response body."""
    return responses.response_parse(read_responses(spark, folder))


def response_station_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested station paired with the element at its position."""
    return responses.response_station_join(read_responses(spark, folder))


def response_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-field observation of each paired station and element."""
    return responses.response_flatten(read_responses(spark, folder), read_stations(spark, folder))


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed poll requests with the first reason that applies."""
    return responses.fetch_failures(read_responses(spark, folder))


def station_poll_success(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: polls listing it, polls with usable conditions, last good poll."""
    return responses.station_poll_success(read_responses(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the landed tables registered as views under
# their names). Each statement states what its report returns; the tests run
# it next to the Spark report on the same tables.
# ---------------------------------------------------------------------------

# Each distinct topic record, parsed: reason (NULL when accepted) and fields.
PARSED_RECORDS_SQL = r"""
parsed_records AS (
  WITH rec AS (
    SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
    FROM messages GROUP BY topic, "partition", "offset"),
  txt AS (
    SELECT *, CASE WHEN starts_with(try(decode(value)), chr(65279)) THEN substr(try(decode(value)), 2)
                   ELSE try(decode(value)) END AS s
    FROM rec),
  shaped AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) END AS kind FROM txt),
  fields AS (
    SELECT *,
      CASE WHEN kind = 'OBJECT' AND json_type(s, '$.city') = 'VARCHAR'
           THEN json_extract_string(s, '$.city') END AS city_t,
      CASE WHEN kind = 'OBJECT' AND json_type(s, '$.timestamp') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
           THEN timezone('UTC', try_cast(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) END AS ts_t
    FROM shaped)
  SELECT topic, "partition", "offset", key, value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_value'
         WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN city_t IS NULL OR city_t = '' THEN 'no_city'
         WHEN ts_t IS NULL THEN 'bad_timestamp' END AS reason,
    city_t AS city,
    CASE WHEN kind = 'OBJECT' AND json_type(s, '$.country') = 'VARCHAR'
         THEN json_extract_string(s, '$.country') END AS country,
    CAST(ts_t AS TIMESTAMP) AS "timestamp",
    s
  FROM fields)
"""

_NUM = ("CASE WHEN json_type(s, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        "AND NOT isnan(CAST(json_extract(s, '$.{f}') AS DOUBLE)) "
        "AND NOT isinf(CAST(json_extract(s, '$.{f}') AS DOUBLE)) "
        "THEN CAST(json_extract(s, '$.{f}') AS DOUBLE) END AS {f}")

# Accepted observations: partition, seq and the 13 fields.
DECODED_RECORDS_SQL = PARSED_RECORDS_SQL + r""",
decoded AS (
  SELECT "partition", "offset" AS seq, city, country,
    """ + ",\n    ".join(_NUM.format(f=f) for f in ["latitude", "longitude"]) + r""",
    "timestamp",
    """ + ",\n    ".join(_NUM.format(f=f) for f in [
        "temperature_c", "humidity_pct", "apparent_temperature_c", "precipitation_mm",
        "wind_speed_kmh", "wind_gusts_kmh"]) + r""",
    CASE WHEN json_type(s, '$.weather_code') IN ('BIGINT', 'UBIGINT')
              AND CAST(json_extract(s, '$.weather_code') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(s, '$.weather_code') AS INTEGER) END AS weather_code,
    """ + _NUM.format(f="pressure_hpa") + r"""
  FROM parsed_records WHERE reason IS NULL)
"""

# Enriched observations: the decoded fields plus the seven derived ones.
ENRICHED_RECORDS_SQL = DECODED_RECORDS_SQL + r""",
with_level AS (
  SELECT *,
    CAST(printf('%.1f', temperature_c * 9 / 5 + 32) AS DOUBLE) AS temperature_f,
    CAST(printf('%.1f', apparent_temperature_c * 9 / 5 + 32) AS DOUBLE) AS apparent_temperature_f,
    CAST(printf('%.1f', wind_speed_kmh * CAST(0.621371 AS DOUBLE)) AS DOUBLE) AS wind_speed_mph,
    CAST(printf('%.1f', wind_gusts_kmh * CAST(0.621371 AS DOUBLE)) AS DOUBLE) AS wind_gusts_mph,
    coalesce(CASE weather_code
      WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mostly clear' WHEN 2 THEN 'Partly cloudy'
      WHEN 3 THEN 'Overcast' WHEN 45 THEN 'Fog' WHEN 48 THEN 'Depositing rime fog'
      WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle'
      WHEN 56 THEN 'Freezing drizzle' WHEN 57 THEN 'Dense freezing drizzle'
      WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain'
      WHEN 66 THEN 'Freezing rain' WHEN 67 THEN 'Heavy freezing rain'
      WHEN 71 THEN 'Slight snowfall' WHEN 73 THEN 'Moderate snowfall' WHEN 75 THEN 'Heavy snowfall'
      WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Rain showers' WHEN 81 THEN 'Moderate rain showers'
      WHEN 82 THEN 'Violent rain showers' WHEN 85 THEN 'Snow showers' WHEN 86 THEN 'Heavy snow showers'
      WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with hail' WHEN 99 THEN 'Severe thunderstorm'
      END, 'Unknown') AS weather_description,
    CASE
      WHEN temperature_c > 45 OR temperature_c < -30 OR wind_speed_kmh > 100 OR weather_code IN (96, 99)
        THEN 'severe'
      WHEN temperature_c > 40 OR temperature_c < -20 OR wind_speed_kmh > 70 OR precipitation_mm > 10
           OR weather_code = 95 THEN 'warning'
      WHEN temperature_c > 35 OR temperature_c < -10 OR wind_speed_kmh > 50 OR precipitation_mm > 5
        THEN 'advisory'
      ELSE 'normal' END AS alert_level
  FROM decoded),
enriched AS (
  SELECT *,
    concat_ws(' | ',
      coalesce(city, 'Unknown') || ': ' || upper(alert_level) || ' - ' || weather_description,
      CASE WHEN temperature_c > 35 THEN 'Extreme heat (' || printf('%.1f', temperature_c) || '°C)' END,
      CASE WHEN temperature_c < -10 THEN 'Extreme cold (' || printf('%.1f', temperature_c) || '°C)' END,
      CASE WHEN wind_speed_kmh > 50 THEN 'High winds (' || printf('%.1f', wind_speed_kmh) || ' km/h)' END,
      CASE WHEN precipitation_mm > 5 THEN 'Heavy precipitation (' || printf('%.1f', precipitation_mm) || ' mm)' END
    ) AS alert_message
  FROM with_level)
"""

_STORED = ("city, country, latitude, longitude, \"timestamp\", temperature_c, temperature_f, humidity_pct, "
           "apparent_temperature_c, apparent_temperature_f, precipitation_mm, wind_speed_kmh, wind_speed_mph, "
           "wind_gusts_kmh, wind_gusts_mph, weather_code, weather_description, pressure_hpa, alert_level")
_ENRICHED = ("\"partition\", seq, city, country, latitude, longitude, \"timestamp\", temperature_c, humidity_pct, "
             "apparent_temperature_c, precipitation_mm, wind_speed_kmh, wind_gusts_kmh, weather_code, pressure_hpa, "
             "temperature_f, apparent_temperature_f, wind_speed_mph, wind_gusts_mph, weather_description, "
             "alert_level, alert_message")

# Snapshot: per city, the enriched record with the greatest offset.
SNAPSHOT_SQL = ENRICHED_RECORDS_SQL + r""",
snapshot AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY city ORDER BY seq DESC, "partition" DESC) = 1)
"""

# Retained history and alerts at 2026-03-08 18:00 UTC (24 hours, no upper bound).
RETAINED_SQL = ENRICHED_RECORDS_SQL + r""",
history AS (
  SELECT ("partition"::BIGINT << 40) + seq AS id, * FROM enriched
  WHERE "timestamp" >= TIMESTAMP '2026-03-07 18:00:00'),
alerts AS (SELECT * FROM history WHERE alert_level <> 'normal')
"""

MESSAGE_DECODE_SQL = "WITH " + DECODED_RECORDS_SQL + "SELECT * FROM decoded"
MESSAGE_REJECTS_SQL = "WITH " + PARSED_RECORDS_SQL + r"""
SELECT topic, "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text, reason
FROM parsed_records WHERE reason IS NOT NULL"""
ENRICH_SQL = "WITH " + ENRICHED_RECORDS_SQL + f"SELECT {_ENRICHED} FROM enriched"
ROUND_TENTHS_SQL = "WITH " + DECODED_RECORDS_SQL + r"""
SELECT "partition", seq, temperature_c, CAST(printf('%.1f', temperature_c) AS DOUBLE) AS temperature_r FROM decoded"""
CELSIUS_TO_FAHRENHEIT_SQL = "WITH " + ENRICHED_RECORDS_SQL + \
    'SELECT "partition", seq, temperature_c, temperature_f FROM enriched'
KMH_TO_MPH_SQL = "WITH " + ENRICHED_RECORDS_SQL + \
    'SELECT "partition", seq, wind_speed_kmh, wind_speed_mph FROM enriched'
WEATHER_DESCRIPTION_SQL = "WITH " + ENRICHED_RECORDS_SQL + \
    'SELECT "partition", seq, weather_code, weather_description FROM enriched'
ALERT_LEVEL_SQL = "WITH " + ENRICHED_RECORDS_SQL + \
    'SELECT "partition", seq, temperature_c, wind_speed_kmh, precipitation_mm, weather_code, alert_level FROM enriched'
ALERT_MESSAGE_SQL = "WITH " + ENRICHED_RECORDS_SQL + 'SELECT "partition", seq, alert_message FROM enriched'
ISO_TIMESTAMP_SQL = "WITH " + DECODED_RECORDS_SQL + r"""
SELECT "partition", seq, "timestamp", strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS timestamp_text
FROM decoded"""
ALERT_COLOR_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT DISTINCT alert_level, CASE alert_level WHEN 'severe' THEN 'red' WHEN 'warning' THEN 'orange'
  WHEN 'advisory' THEN 'blue' ELSE 'gray' END AS color FROM enriched"""
ALERT_EVENTS_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT "partition", seq, city, "timestamp", alert_level, alert_message FROM enriched WHERE alert_level <> 'normal'"""
ROW_IDS_SQL = "WITH " + DECODED_RECORDS_SQL + \
    'SELECT "partition", seq, city, ("partition"::BIGINT << 40) + seq AS id FROM decoded'
LATEST_PER_CITY_SQL = "WITH " + SNAPSHOT_SQL + f'SELECT "partition", seq, {_STORED} FROM snapshot'
LATEST_PER_CITY_EVENT_TIME_SQL = "WITH " + ENRICHED_RECORDS_SQL + f"""
SELECT "partition", seq, {_STORED} FROM enriched
QUALIFY row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, seq DESC, "partition" DESC) = 1"""
STALE_OVERWRITES_SQL = "WITH " + DECODED_RECORDS_SQL + r"""
SELECT city, arg_max(seq, seq) AS seq, arg_max("timestamp", seq) AS last_timestamp,
       max("timestamp") AS newest_timestamp,
       (epoch_us(max("timestamp")) - epoch_us(arg_max("timestamp", seq))) / 1e6 AS lag_seconds
FROM decoded GROUP BY city HAVING arg_max("timestamp", seq) < max("timestamp")"""
CURRENT_WEATHER_SQL = "WITH " + SNAPSHOT_SQL + f"SELECT {_STORED} FROM snapshot ORDER BY city"
CITY_LIST_SQL = "WITH " + SNAPSHOT_SQL + "SELECT city FROM snapshot ORDER BY city"
CITY_FILTER_SQL = "WITH " + SNAPSHOT_SQL + f"""
SELECT {_STORED} FROM snapshot WHERE city IN ('Kelmere Point', 'kelmere point', 'Nowhere') ORDER BY city"""
MAP_POINTS_SQL = "WITH " + SNAPSHOT_SQL + "SELECT latitude, longitude FROM snapshot"
COMPARISON_UNPIVOT_SQL = "WITH " + SNAPSHOT_SQL + r"""
SELECT city, 'temperature_c' AS "Metric", temperature_c AS "Value" FROM snapshot
UNION ALL SELECT city, 'humidity_pct', humidity_pct FROM snapshot"""
_EXACT_MEAN = ("CAST(sign(sum(CAST({c} AS DECIMAL(38,8)))) * "
               "((20 * abs(CAST(sum(CAST({c} AS DECIMAL(38,8))) * 100000000 AS HUGEINT)) "
               "+ count({c}) * 100000000) // (2 * count({c}) * 100000000)) AS DOUBLE) / 10")
SNAPSHOT_STATS_SQL = "WITH " + SNAPSHOT_SQL + f"""
SELECT count(*)::BIGINT AS city_count,
  {_EXACT_MEAN.format(c='temperature_c')} AS avg_temp_c,
  {_EXACT_MEAN.format(c='temperature_f')} AS avg_temp_f,
  round(CAST(CAST(max(wind_speed_kmh) AS VARCHAR) AS DECIMAL(38,8)), 1)::DOUBLE AS max_wind_kmh,
  round(CAST(CAST(max(wind_speed_mph) AS VARCHAR) AS DECIMAL(38,8)), 1)::DOUBLE AS max_wind_mph,
  count_if(alert_level <> 'normal')::BIGINT AS active_alerts
FROM snapshot"""
HISTORY_WINDOW_SQL = "WITH " + RETAINED_SQL + f"""
SELECT id, "partition", seq, {_STORED} FROM history WHERE "timestamp" >= TIMESTAMP '2026-03-08 12:00:00'
ORDER BY "timestamp", city, seq"""
HISTORY_WINDOW_DAY_SQL = "WITH " + RETAINED_SQL + f"""
SELECT id, "partition", seq, {_STORED} FROM history WHERE "timestamp" >= TIMESTAMP '2026-03-08 00:00:00'
ORDER BY "timestamp", city, seq"""
ACTIVE_ALERTS_SQL = "WITH " + RETAINED_SQL + r"""
SELECT id, "partition", seq, city, "timestamp", alert_level, alert_message FROM alerts
WHERE "timestamp" >= TIMESTAMP '2026-03-08 12:00:00' ORDER BY "timestamp" DESC, city, seq"""
ACTIVE_ALERTS_DAY_SQL = "WITH " + RETAINED_SQL + r"""
SELECT id, "partition", seq, city, "timestamp", alert_level, alert_message FROM alerts
WHERE "timestamp" >= TIMESTAMP '2026-03-08 00:00:00' ORDER BY "timestamp" DESC, city, seq"""
TEMPERATURE_SERIES_SQL = "WITH " + RETAINED_SQL + r"""
SELECT city, "timestamp", temperature_c FROM history WHERE "timestamp" >= TIMESTAMP '2026-03-08 12:00:00'
ORDER BY "timestamp", city, seq"""
WIND_SERIES_SQL = "WITH " + RETAINED_SQL + r"""
SELECT city, "timestamp", wind_speed_kmh FROM history WHERE "timestamp" >= TIMESTAMP '2026-03-08 12:00:00'
ORDER BY "timestamp", city, seq"""
ALERT_FEED_SQL = "WITH " + RETAINED_SQL + r"""
SELECT "partition", seq,
  upper(alert_level) || ' | ' || city || ' - ' || strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'
    AS headline,
  alert_message AS message,
  CASE alert_level WHEN 'severe' THEN 'red' WHEN 'warning' THEN 'orange' WHEN 'advisory' THEN 'blue'
    ELSE 'gray' END AS color
FROM alerts WHERE "timestamp" >= TIMESTAMP '2026-03-08 12:00:00' ORDER BY "timestamp" DESC, city, seq"""
HISTORY_COUNT_SQL = "WITH " + RETAINED_SQL + "SELECT count(*)::BIGINT AS data_points FROM history"
WEATHER_CODE_COUNTS_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT weather_code, any_value(weather_description) AS weather_description, count(*)::BIGINT AS n_records
FROM enriched GROUP BY weather_code"""
CITY_ALERT_COUNTS_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT city, alert_level, count(*)::BIGINT AS n_alerts, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM enriched WHERE alert_level <> 'normal' GROUP BY city, alert_level"""
TOP_MESSAGE_CITIES_SQL = "WITH " + DECODED_RECORDS_SQL + r""",
counts AS (SELECT city, count(*)::BIGINT AS n_records FROM decoded GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, city) AS INTEGER) AS rank, city, n_records
FROM counts ORDER BY n_records DESC, city LIMIT 10"""
STATION_STALENESS_SQL = "WITH " + DECODED_RECORDS_SQL + r""",
newest AS (SELECT city, max("timestamp") AS last_timestamp FROM decoded GROUP BY city)
SELECT s.station_id, s.city, n.last_timestamp,
       (n.last_timestamp IS NULL OR n.last_timestamp < TIMESTAMP '2026-03-08 15:00:00') AS is_stale
FROM stations s LEFT JOIN newest n ON s.city = n.city"""
DUPLICATE_MESSAGES_SQL = r"""
WITH rec AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM messages WHERE value IS NOT NULL GROUP BY topic, "partition", "offset")
SELECT try(decode(key)) AS key_text, octet_length(value)::BIGINT AS value_bytes,
       count(*)::BIGINT AS n_copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM rec GROUP BY key, value HAVING count(*) >= 2"""
READING_ANOMALIES_SQL = "WITH " + DECODED_RECORDS_SQL + r""",
vals AS (SELECT "partition", seq, city, "timestamp", temperature_c FROM decoded WHERE temperature_c IS NOT NULL),
med AS (SELECT city, quantile_cont(temperature_c, 0.5) AS city_median FROM vals GROUP BY city),
dev AS (SELECT v.*, m.city_median FROM vals v JOIN med m USING (city)),
mad AS (SELECT city, quantile_cont(abs(temperature_c - city_median), 0.5) AS city_mad FROM dev GROUP BY city)
SELECT d."partition", d.seq, d.city, d."timestamp", d.temperature_c, d.city_median, m.city_mad
FROM dev d JOIN mad m USING (city)
WHERE m.city_mad > 0 AND abs(d.temperature_c - d.city_median) > 6 * m.city_mad"""
STATION_CATALOG_SQL = r"""
SELECT row_number() OVER (ORDER BY station_id)::BIGINT AS position, station_id, city, country, latitude, longitude
FROM stations"""

# Every enriched record with its row id, no retention (appends into empty tables).
ALL_HISTORY_SQL = "WITH " + ENRICHED_RECORDS_SQL + f"""
SELECT ("partition"::BIGINT << 40) + seq AS id, "partition", seq, {_STORED} FROM enriched"""
ALL_ALERTS_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT ("partition"::BIGINT << 40) + seq AS id, "partition", seq, city, "timestamp", alert_level, alert_message
FROM enriched WHERE alert_level <> 'normal'"""
# History left by the consumer (or a backfill, or a purge) at 2026-03-08 18:00 UTC.
RETAINED_HISTORY_SQL = "WITH " + RETAINED_SQL + f'SELECT id, "partition", seq, {_STORED} FROM history'
# The snapshot with arrival position, as the consumer leaves it.
SNAPSHOT_TABLE_SQL = LATEST_PER_CITY_SQL
# Snapshot after merging the records sent from 2026-03-05 into those sent before.
CURRENT_UPSERT_SQL = r"""
WITH """ + ENRICHED_RECORDS_SQL + r""",
sent AS (SELECT topic, "partition", "offset", any_value("timestamp") AS sent_at
         FROM messages GROUP BY topic, "partition", "offset"),
tagged AS (
  SELECT e.*, s.sent_at >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AS later
  FROM enriched e JOIN sent s ON s."partition" = e."partition" AND s."offset" = e.seq),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY later DESC, seq DESC, "partition" DESC) AS rn
  FROM tagged)
SELECT "partition", seq, """ + _STORED + " FROM ranked WHERE rn = 1"
# Each distinct topic record, columns unchanged.
MESSAGE_SOURCE_SQL = r"""
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       timezone('UTC', any_value("timestamp")) AS "timestamp", any_value("timestampType") AS "timestampType"
FROM messages GROUP BY topic, "partition", "offset" """
# What a reader decodes back from the message sink.
MESSAGE_SINK_SQL = "WITH " + DECODED_RECORDS_SQL + r"""
SELECT "partition", seq, CASE WHEN city <> '' THEN city END AS key_text, city, country, latitude, longitude,
       "timestamp", temperature_c, humidity_pct, apparent_temperature_c, precipitation_mm, wind_speed_kmh,
       wind_gusts_kmh, weather_code, pressure_hpa
FROM decoded"""
KPI_SUMMARY_SQL = r"""
WITH stats AS (""" + SNAPSHOT_STATS_SQL + r"""),
points AS (""" + HISTORY_COUNT_SQL + r""")
SELECT * FROM stats, points"""
KPI_CARDS_SQL = r"""
WITH k AS (""" + KPI_SUMMARY_SQL + r""")
SELECT 1 AS position, 'Cities Tracked' AS label, CAST(city_count AS VARCHAR) AS value FROM k
UNION ALL SELECT 2, 'Avg Temperature', coalesce(printf('%.1f', avg_temp_c), 'None') || ' °C' FROM k
UNION ALL SELECT 3, 'Max Wind Speed', coalesce(printf('%.1f', max_wind_kmh), 'None') || ' km/h' FROM k
UNION ALL SELECT 4, 'Active Alerts', CAST(active_alerts AS VARCHAR) FROM k
UNION ALL SELECT 5, 'Data Points', CAST(data_points AS VARCHAR) FROM k
ORDER BY position"""
HOURLY_CITY_SUMMARY_SQL = "WITH " + ENRICHED_RECORDS_SQL + r"""
SELECT city, date_trunc('hour', "timestamp") AS hour, count(*)::BIGINT AS n_records,
  avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
  max(wind_speed_kmh) AS max_wind_kmh, max(precipitation_mm) AS max_precip_mm,
  CASE max(CASE alert_level WHEN 'normal' THEN 0 WHEN 'advisory' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END)
    WHEN 0 THEN 'normal' WHEN 1 THEN 'advisory' WHEN 2 THEN 'warning' ELSE 'severe' END AS worst_level
FROM enriched GROUP BY city, date_trunc('hour', "timestamp")"""
ALERT_TRANSITIONS_SQL = "WITH " + ENRICHED_RECORDS_SQL + r""",
ordered AS (
  SELECT "partition", seq, city, "timestamp", alert_level,
         lag(alert_level) OVER (PARTITION BY city ORDER BY seq, "partition") AS previous_level
  FROM enriched)
SELECT "partition", seq, city, "timestamp", previous_level, alert_level FROM ordered
WHERE (previous_level IS NULL AND alert_level <> 'normal') OR previous_level <> alert_level"""
ALERT_EPISODES_SQL = "WITH " + ENRICHED_RECORDS_SQL + r""",
marked AS (
  SELECT *, alert_level <> 'normal' AS alerting,
         coalesce(lag(alert_level <> 'normal') OVER (PARTITION BY city ORDER BY seq, "partition"), false) AS before
  FROM enriched),
numbered AS (
  SELECT *, sum(CASE WHEN alerting AND NOT before THEN 1 ELSE 0 END)
              OVER (PARTITION BY city ORDER BY seq, "partition" ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked)
SELECT city, min(seq) AS start_seq, max(seq) AS end_seq,
       arg_min("timestamp", seq) AS start_timestamp, arg_max("timestamp", seq) AS end_timestamp,
       count(*)::BIGINT AS n_records,
       CASE max(CASE alert_level WHEN 'advisory' THEN 1 WHEN 'warning' THEN 2 ELSE 3 END)
         WHEN 1 THEN 'advisory' WHEN 2 THEN 'warning' ELSE 'severe' END AS worst_level
FROM numbered WHERE alerting GROUP BY city, episode"""

# Poll responses: each landed poll classified, with its elements.
CLASSIFIED_POLLS_SQL = r"""
polls AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 AND body IS NOT NULL AND json_valid(body)
                 THEN json_type(body) END AS kind
  FROM api_responses),
classified AS (
  SELECT *,
    CAST(CASE kind WHEN 'ARRAY' THEN json_array_length(body) WHEN 'OBJECT' THEN 1 END AS BIGINT) AS n_elements,
    len(station_ids) AS n_stations,
    CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'http'
         WHEN kind IS NULL OR kind NOT IN ('ARRAY', 'OBJECT') THEN 'parse'
         WHEN CASE kind WHEN 'ARRAY' THEN json_array_length(body) ELSE 1 END < len(station_ids) THEN 'short'
    END AS reason
  FROM polls),
elements AS (
  SELECT c.request_id, c.requested_at, c.reason, c.station_ids, i + 1 AS element_no,
         CASE WHEN c.kind = 'ARRAY' THEN json_extract(c.body, '$[' || i || ']') ELSE json(c.body) END AS e
  FROM classified c, range(c.n_elements) AS t(i)
  WHERE c.kind IN ('ARRAY', 'OBJECT') AND c.status BETWEEN 200 AND 299),
currents AS (
  SELECT *, CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.current') = 'OBJECT'
                 THEN json_extract(e, '$.current') END AS cur
  FROM elements)
"""
_API_NUM = ("CASE WHEN json_type(cur, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            "THEN CAST(json_extract(cur, '$.{f}') AS DOUBLE) END")
_API_INT = ("CASE WHEN json_type(cur, '$.weather_code') IN ('BIGINT', 'UBIGINT') "
            "THEN CAST(json_extract(cur, '$.weather_code') AS INTEGER) END")
_API_FIELDS = ["temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation",
               "wind_speed_10m", "wind_gusts_10m", "weather_code", "surface_pressure"]
_OBS_NAMES = ["temperature_c", "humidity_pct", "apparent_temperature_c", "precipitation_mm",
              "wind_speed_kmh", "wind_gusts_kmh", "weather_code", "pressure_hpa"]


def _api_measures(names) -> str:
    return ",\n  ".join((_API_INT if f == "weather_code" else _API_NUM.format(f=f)) + f" AS {n}"
                        for f, n in zip(_API_FIELDS, names))


FETCH_FAILURES_SQL = "WITH " + CLASSIFIED_POLLS_SQL + r"""
SELECT request_id, timezone('UTC', requested_at) AS requested_at, status, error, reason,
       CAST(n_stations AS INTEGER) AS n_stations, CAST(n_elements AS INTEGER) AS n_elements
FROM classified WHERE reason IS NOT NULL"""
RESPONSE_PARSE_SQL = "WITH " + CLASSIFIED_POLLS_SQL + f"""
SELECT request_id, CAST(element_no AS INTEGER) AS element_no, cur IS NOT NULL AS has_current,
  {_api_measures(_API_FIELDS)}
FROM currents"""
RESPONSE_STATION_JOIN_SQL = "WITH " + CLASSIFIED_POLLS_SQL + r"""
SELECT request_id, CAST(element_no AS INTEGER) AS position, station_ids[element_no] AS station_id,
  CASE WHEN json_type(e, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(e, '$.latitude') AS DOUBLE) END AS element_latitude,
  CASE WHEN json_type(e, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(e, '$.longitude') AS DOUBLE) END AS element_longitude
FROM currents WHERE reason IS NULL AND element_no <= len(station_ids)"""
RESPONSE_FLATTEN_SQL = "WITH " + CLASSIFIED_POLLS_SQL + f"""
SELECT c.request_id, CAST(c.element_no AS INTEGER) AS position, s.city, s.country, s.latitude, s.longitude,
  timezone('UTC', c.requested_at) AS "timestamp",
  {_api_measures(_OBS_NAMES)}
FROM currents c LEFT JOIN stations s ON s.station_id = c.station_ids[c.element_no]
WHERE c.reason IS NULL AND c.element_no <= len(c.station_ids)"""
POLL_TO_MESSAGES_SQL = "WITH " + CLASSIFIED_POLLS_SQL + f"""
SELECT c.request_id, CAST(c.element_no AS INTEGER) AS position,
  CASE WHEN s.city <> '' THEN s.city END AS key_text, s.city, s.country, s.latitude, s.longitude,
  timezone('UTC', c.requested_at) AS "timestamp",
  {_api_measures(_OBS_NAMES)}
FROM currents c LEFT JOIN stations s ON s.station_id = c.station_ids[c.element_no]
WHERE c.reason IS NULL AND c.element_no <= len(c.station_ids)"""
STATION_POLL_SUCCESS_SQL = "WITH " + CLASSIFIED_POLLS_SQL + r""",
listed AS (
  SELECT c.request_id, c.requested_at, c.reason, c.body, c.kind, i + 1 AS pos, c.station_ids[i + 1] AS station_id
  FROM classified c, range(CAST(len(c.station_ids) AS BIGINT)) AS t(i)),
judged AS (
  SELECT l.*, (l.reason IS NULL AND cur.cur IS NOT NULL) AS ok
  FROM listed l LEFT JOIN currents cur ON cur.request_id = l.request_id AND cur.element_no = l.pos)
SELECT station_id, count(*)::BIGINT AS n_requests, count_if(ok)::BIGINT AS n_ok,
       timezone('UTC', max(CASE WHEN ok THEN requested_at END)) AS last_ok_at
FROM judged GROUP BY station_id"""
CURRENT_TABLE_SQL = "WITH " + SNAPSHOT_SQL + r"""
SELECT city AS "City", country AS "Country", weather_description AS "Condition", temperature_c AS "Temp (°C)",
  apparent_temperature_c AS "Feels Like (°C)", wind_speed_kmh AS "Wind (km/h)", wind_gusts_kmh AS "Gusts (km/h)",
  humidity_pct AS "Humidity (%)", precipitation_mm AS "Precip (mm)", pressure_hpa AS "Pressure (hPa)",
  alert_level AS "Alert"
FROM snapshot ORDER BY city"""
OBSERVATION_GAPS_SQL = "WITH " + DECODED_RECORDS_SQL + r""",
stamps AS (SELECT DISTINCT city, "timestamp" FROM decoded),
ordered AS (SELECT city, lag("timestamp") OVER (PARTITION BY city ORDER BY "timestamp") AS gap_start,
                   "timestamp" AS gap_end FROM stamps)
SELECT city, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM ordered WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 30"""
REJECTS_BY_REASON_HOURLY_SQL = "WITH " + PARSED_RECORDS_SQL + r""",
sent AS (SELECT topic, "partition", "offset", timezone('UTC', any_value("timestamp")) AS sent_at
         FROM messages GROUP BY topic, "partition", "offset")
SELECT p.reason, date_trunc('hour', s.sent_at) AS hour, count(*)::BIGINT AS n_records
FROM parsed_records p JOIN sent s USING (topic, "partition", "offset")
WHERE p.reason IS NOT NULL GROUP BY p.reason, date_trunc('hour', s.sent_at)"""
