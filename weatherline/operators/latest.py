"""Per-city picks: the last arrival (what the snapshot shows) or the newest
observation, and the cities where those two differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.operators.ranking import last_per_key
from weatherline.schemas import SNAPSHOT_COLUMNS


def latest_per_city(enriched: DataFrame) -> DataFrame:
    """Per city (exact text), the record with the greatest offset.

    A city's records share one topic partition, so offsets order its arrivals;
    observation time plays no part.
    """
    return last_per_key(enriched, ["city"], [F.col("seq").desc(), F.col("partition").desc()]) \
        .select(*SNAPSHOT_COLUMNS)


def latest_per_city_event_time(enriched: DataFrame) -> DataFrame:
    """Per city, the newest observation; equal stamps go to the greater offset."""
    return last_per_key(enriched, ["city"],
                        [F.col("timestamp").desc(), F.col("seq").desc(), F.col("partition").desc()]) \
        .select(*SNAPSHOT_COLUMNS)


def stale_overwrites(observations: DataFrame) -> DataFrame:
    """Cities whose last arrival is older than their newest observation.

    One aggregation per city: ``max_by`` picks the last arrival's seq and
    stamp, ``max`` the newest stamp. Both are partial aggregates, so a hot city
    is combined map-side.
    """
    per_city = observations.groupBy("city").agg(
        F.max_by(F.struct("seq", "timestamp"), F.struct("seq", "partition")).alias("last"),
        F.max("timestamp").alias("newest_timestamp"))
    lag = (F.unix_micros(F.col("newest_timestamp")) - F.unix_micros(F.col("last.timestamp"))) / F.lit(1e6)
    return (per_city.where(F.col("last.timestamp") < F.col("newest_timestamp"))
                    .select("city", F.col("last.seq").alias("seq"),
                            F.col("last.timestamp").alias("last_timestamp"),
                            "newest_timestamp", lag.cast("double").alias("lag_seconds")))
