"""Column lists and types shared by every job.

An observation is the flat 13-field record that the producer publishes and the
consumer decodes. The stored tables add derived fields; ``partition`` and
``seq`` (the topic offset) identify where a record arrived.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight measures of an observation, in message order.
MEASURES = [
    "temperature_c", "humidity_pct", "apparent_temperature_c", "precipitation_mm",
    "wind_speed_kmh", "wind_gusts_kmh", "weather_code", "pressure_hpa",
]

# The 13 observation fields, in message order.
OBSERVATION_FIELDS = ["city", "country", "latitude", "longitude", "timestamp", *MEASURES]

OBSERVATION_TYPES = {
    "city": T.StringType(), "country": T.StringType(),
    "latitude": T.DoubleType(), "longitude": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "temperature_c": T.DoubleType(), "humidity_pct": T.DoubleType(),
    "apparent_temperature_c": T.DoubleType(), "precipitation_mm": T.DoubleType(),
    "wind_speed_kmh": T.DoubleType(), "wind_gusts_kmh": T.DoubleType(),
    "weather_code": T.IntegerType(), "pressure_hpa": T.DoubleType(),
}

OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, OBSERVATION_TYPES[name], True) for name in OBSERVATION_FIELDS])

# The API field behind each observation measure.
API_MEASURES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "apparent_temperature": "apparent_temperature_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_gusts_10m": "wind_gusts_kmh",
    "weather_code": "weather_code",
    "surface_pressure": "pressure_hpa",
}

# Columns a decoded record carries: where it arrived, then the observation.
DECODED_COLUMNS = ["partition", "seq", *OBSERVATION_FIELDS]

# Fields added by enrichment, in output order.
DERIVED_COLUMNS = [
    "temperature_f", "apparent_temperature_f", "wind_speed_mph", "wind_gusts_mph",
    "weather_description", "alert_level", "alert_message",
]

ENRICHED_COLUMNS = [*DECODED_COLUMNS, *DERIVED_COLUMNS]

# The 19 columns of the snapshot and history tables, in table order.
STORED_COLUMNS = [
    "city", "country", "latitude", "longitude", "timestamp",
    "temperature_c", "temperature_f", "humidity_pct",
    "apparent_temperature_c", "apparent_temperature_f", "precipitation_mm",
    "wind_speed_kmh", "wind_speed_mph", "wind_gusts_kmh", "wind_gusts_mph",
    "weather_code", "weather_description", "pressure_hpa", "alert_level",
]

SNAPSHOT_COLUMNS = ["partition", "seq", *STORED_COLUMNS]
HISTORY_COLUMNS = ["id", "partition", "seq", *STORED_COLUMNS]
ALERT_COLUMNS = ["id", "partition", "seq", "city", "timestamp", "alert_level", "alert_message"]
REJECT_COLUMNS = ["topic", "partition", "offset", "key_text", "value_text", "reason"]

# The columns a message source delivers.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("country", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("station_ids", T.ArrayType(T.LongType()), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])


def struct_of(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


ENRICHED_TYPES = {
    **OBSERVATION_TYPES,
    "partition": T.IntegerType(), "seq": T.LongType(), "id": T.LongType(),
    "temperature_f": T.DoubleType(), "apparent_temperature_f": T.DoubleType(),
    "wind_speed_mph": T.DoubleType(), "wind_gusts_mph": T.DoubleType(),
    "weather_description": T.StringType(), "alert_level": T.StringType(),
    "alert_message": T.StringType(),
}

SNAPSHOT_SCHEMA = struct_of(SNAPSHOT_COLUMNS, ENRICHED_TYPES)
HISTORY_SCHEMA = struct_of(HISTORY_COLUMNS, ENRICHED_TYPES)
ALERT_SCHEMA = struct_of(ALERT_COLUMNS, ENRICHED_TYPES)
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key_text", T.StringType(), True),
    T.StructField("value_text", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])
