"""Hourly temperature maps: estimates on a regular grid between the stations.

Which grid points a station reaches, and how much it counts there, depends on
its place alone. That is worked out once a station and joined to its hourly
temperatures, so no station is ever compared with another or with the whole
grid, and each point's weighted mean is added up before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.functions.timefmt import utc_hour_start

EARTH_KM = 6371.0


def grid_weights(stations: DataFrame, reach_km: float, step: int) -> DataFrame:
    """(station_id, latitude, longitude, weight) for every grid point within ``reach_km`` of a station.

    The weight is 1 / d², with the distance d in km and at least 1. Only the
    grid's rows that the reach can touch are tried; within a row all points are,
    as near a pole they are all close. Stations off the globe reach none.
    """
    across = math.degrees(reach_km / EARTH_KM)
    lowest = F.greatest(F.ceil((F.col("lat") - across - 1e-6) / step), F.lit(-(90 // step)))
    highest = F.least(F.floor((F.col("lat") + across + 1e-6) / step), F.lit(90 // step))
    points = (stations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .select("station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
              .withColumns({"lowest": lowest.cast("int"), "highest": highest.cast("int")}).where("lowest <= highest")
              .withColumn("latitude", F.explode(F.sequence(F.col("lowest") * step, F.col("highest") * step, F.lit(step))))
              .withColumn("longitude", F.explode(F.sequence(F.lit(-180), F.lit(179), F.lit(step)))))
    lat, lon, to_lat, to_lon = (F.radians(c) for c in ("lat", "lon", "latitude", "longitude"))
    haversine = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((to_lon - lon) / 2), 2)
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return (points.withColumn("km", km).where(F.col("km") <= reach_km)
            .select("station_id", "latitude", "longitude", F.pow(F.greatest("km", F.lit(1.0)), -2).alias("weight")))


def temperature_map(archive: DataFrame, stations: DataFrame, reach_km: float = 1000.0, step: int = 5) -> DataFrame:
    """Per UTC hour and grid point, the mean temperature of the stations within reach, nearer ones counting more.

    A station counts with its last archived temperature of the hour. Points
    without a station in reach have no row, and no hour borrows from another.
    ``step`` is the grid's spacing in degrees, a divisor of 90.
    """
    if step < 1 or 90 % step:
        raise ValueError("step must be a divisor of 90")
    hourly = (archive.where("temperature_c IS NOT NULL")
              .groupBy("station_id", utc_hour_start(F.col("timestamp")).alias("hour"))
              .agg(F.max_by("temperature_c", "timestamp").alias("temperature_c")))
    weight = F.col("weight")
    return (hourly.join(grid_weights(stations, reach_km, step), "station_id").groupBy("hour", "latitude", "longitude")
            .agg((F.sum(weight * F.col("temperature_c")) / F.sum(weight)).alias("temperature_c"),
                 F.count(F.lit(1)).alias("n_stations")))
