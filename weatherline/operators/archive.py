"""The long-term archive: one cleaned row per station and observation time.

Records name a city and its coordinates; the archive names the station. Names
are folded for the distinct places only, and the small result is joined to the
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.functions.conditions import alert_level
from weatherline.operators.analytics import fold_name
from weatherline.operators.decode import parse_records
from weatherline.schemas import MEASURES, OBSERVATION_TYPES
from weatherline.session import reuse

ABSOLUTE_ZERO_C = -273.15
PLACE = ["city", "latitude", "longitude"]
ARCHIVE_SCHEMA = ", ".join(["station_id BIGINT", "timestamp TIMESTAMP", "city STRING", "country STRING",
                            *[f"{name} {OBSERVATION_TYPES[name].simpleString()}" for name in MEASURES],
                            "alert_level STRING", "n_records BIGINT"])


def sent_records(messages: DataFrame) -> DataFrame:
    """The accepted records with their send time, each topic position once."""
    fields = ["timestamp", *PLACE, *MEASURES]
    return (parse_records(messages).where("reason IS NULL")
            .select("topic", "partition", "offset", F.col("timestamp").alias("sent"), *[F.col(f"obs_{c}").alias(c) for c in fields])
            .distinct())


def with_station(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Records with ``station``: the catalog entry at their coordinates whose name is the same but for case and outer space.

    If there are several, it is the one with the least id; without any it is null.
    """
    named = (stations.select(fold_name("city").alias("_name"), "latitude", "longitude", F.struct("station_id", "city", "country").alias("entry"))
             .groupBy("_name", "latitude", "longitude").agg(F.min("entry").alias("station")))
    places = records.select(*PLACE).distinct().withColumn("_name", fold_name("city"))
    # A table of its own, so that Spark can split the records of a hot city in the join.
    known = reuse(places.join(named, ["_name", "latitude", "longitude"]).select(*PLACE, "station"))
    return records.join(known, PLACE, "left")


def possible_measures() -> dict:
    """Each measure, or NULL where no weather could give it."""
    def sound(name: str):
        value = F.col(name)
        if name in ("temperature_c", "apparent_temperature_c"):
            return F.when(value >= ABSOLUTE_ZERO_C, value)
        if name == "humidity_pct":
            return F.when(value.between(0, 100), value)
        return value if name == "weather_code" else F.when(value >= 0, value)

    return {name: sound(name) for name in MEASURES}


def archive_rows(placed: DataFrame) -> DataFrame:
    """One row per station and observation time: the measures of the record sent last, and how many there were."""
    measures = F.struct(*[c.alias(name) for name, c in possible_measures().items()])
    rows = (placed.where("station IS NOT NULL").groupBy("station.station_id", "timestamp")
            .agg(F.max(F.struct("sent", "partition", "offset", measures.alias("m"), "station")).alias("last"), F.count(F.lit(1)).alias("n_records")))
    m = F.col("last.m")
    level = alert_level(m["temperature_c"], m["wind_speed_kmh"], m["precipitation_mm"], m["weather_code"])
    return rows.select("station_id", "timestamp", "last.station.city", "last.station.country", "last.m.*", level.alias("alert_level"), "n_records")
