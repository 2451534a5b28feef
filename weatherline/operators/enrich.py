"""Enrichment: unit conversions, condition text, alert tier and message.

A single projection of built-in expressions; each derived value depends on its
own row only, so this runs map-side with no shuffle, in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.functions.conditions import (
    alert_level, alert_message, celsius_to_fahrenheit, kmh_to_mph, weather_description,
)
from weatherline.schemas import ALERT_COLUMNS


def enrich(observations: DataFrame) -> DataFrame:
    """Add the seven derived fields to decoded observations."""
    c = F.col
    df = observations.withColumns({
        "temperature_f": celsius_to_fahrenheit(c("temperature_c")),
        "apparent_temperature_f": celsius_to_fahrenheit(c("apparent_temperature_c")),
        "wind_speed_mph": kmh_to_mph(c("wind_speed_kmh")),
        "wind_gusts_mph": kmh_to_mph(c("wind_gusts_kmh")),
        "weather_description": weather_description(c("weather_code")),
        "alert_level": alert_level(c("temperature_c"), c("wind_speed_kmh"),
                                   c("precipitation_mm"), c("weather_code")),
    })
    return df.withColumn("alert_message", alert_message(
        c("city"), c("alert_level"), c("weather_description"),
        c("temperature_c"), c("wind_speed_kmh"), c("precipitation_mm")))


def alert_events(enriched: DataFrame) -> DataFrame:
    """Records that raise an alert, with the alert fields only."""
    cols = [c for c in ALERT_COLUMNS if c != "id"]
    return enriched.where(F.col("alert_level") != F.lit("normal")).select(*cols)
