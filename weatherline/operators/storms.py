"""Storm events: thunderstorm reports that are near each other in place and time.

Reports are first counted per cell (place and UTC hour), so the work that
follows grows with the places that report storms and not with the records.
Places are sorted into cubes around the globe, small enough for any two places
in one cube to be linked. A cube is therefore one node an hour, however many
places it holds, and only places of neighbouring cubes are compared. Cubes know
neither poles nor a date line. Tables of cells are joined by sorting: they
compress so well that Spark would take large ones for small and broadcast them.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherline.functions.timefmt import utc_hour_start
from weatherline.operators.components import connected_components
from weatherline.session import stored

STORM_CODES = (95, 96, 99)
EARTH_KM = 6371.0
HOUR_US = 3_600_000_000


def _cube(side: float) -> list[Column]:
    """The x, y and z numbers of the cube that holds (latitude, longitude)."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(p * F.lit(EARTH_KM / side)) for p in place]


def storm_events(observations: DataFrame, distance_km: float = 250.0) -> DataFrame:
    """One row per storm: its hours, its first cell's place, its places and records.

    Cells are linked when their hours are equal or adjacent and their places at
    most ``distance_km`` apart along a great circle; a storm is all that links
    reach. Reports without a position on the globe are left out. Distances from
    5 km to 10,000 km are supported.
    """
    if not 5 <= distance_km <= 10_000:
        raise ValueError("distance_km must be from 5 to 10,000")
    angle = distance_km / EARTH_KM
    # The straight line through the globe between two places that far apart is a cube's
    # diagonal, less a little for rounding.
    side = 2 * EARTH_KM * math.sin(angle / 2) / math.sqrt(3) * 0.999
    across = 2 * math.ceil(EARTH_KM / side) + 8

    def node(hour: Column, x: Column, y: Column, z: Column) -> Column:
        number = hour
        for part in (x, y, z):
            number = number * F.lit(across) + part + F.lit(across // 2)
        return number

    cells = stored(
        observations.where(F.col("weather_code").isin(*STORM_CODES)
                           & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
        .groupBy("latitude", "longitude",
                 (F.unix_micros(utc_hour_start(F.col("timestamp"))) / HOUR_US).cast("bigint").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumns(dict(zip("xyz", _cube(side))))
        .withColumn("node", node(*map(F.col, ("hour", "x", "y", "z")))), "storm-cells")

    # Same cube, next hour.
    cubes = cells.select("node", "hour", "x", "y", "z").distinct()
    later = cubes.select("node", node(F.col("hour") + 1, F.col("x"), F.col("y"), F.col("z")).alias("next"))
    in_cube = later.join(cubes.select(F.col("node").alias("next")).hint("merge"), "next").select(F.col("node").alias("a"), F.col("next").alias("b"))

    # Other cubes within reach: half of them in the same hour, as links have no direction, and all in the next.
    steps = [step for step in product((0, 1), *[range(-2, 3)] * 3) if step[1:] != (0, 0, 0) and step > (0, 0, 0, 0)]
    around = F.array(*[F.struct(*[F.lit(s).alias(name) for s, name in zip(step, ("hour", "x", "y", "z"))]) for step in steps])
    ahead = (cubes.select("node", "hour", "x", "y", "z", F.explode(around).alias("by"))
             .select("node", node(*[F.col(c) + F.col(f"by.{c}") for c in ("hour", "x", "y", "z")]).alias("next")))
    pairs = ahead.join(cubes.select(F.col("node").alias("next")).hint("merge"), "next")
    one = cells.select("node", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    other = one.toDF("next", "next_lat", "next_lon")
    haversine = (F.pow(F.sin((F.col("next_lat") - F.col("lat")) / 2), 2)
                 + F.cos("lat") * F.cos("next_lat") * F.pow(F.sin((F.col("next_lon") - F.col("lon")) / 2), 2))
    between = (pairs.join(one.hint("merge"), "node").join(other.hint("merge"), "next").where(haversine <= math.sin(angle / 2) ** 2)
               .select(F.col("node").alias("a"), F.col("next").alias("b")).distinct())

    roots = connected_components(in_cube.union(between))
    first = F.min(F.struct("hour", "latitude", "longitude"))
    # Hours of one place are added up first, so that a long storm is not one group of cells.
    places = (cells.join(roots.hint("merge"), "node", "left").groupBy(F.coalesce("root", "node").alias("storm"), "latitude", "longitude")
              .agg(first.alias("first"), F.max("hour").alias("last"), F.sum("n").alias("n")))
    storms = places.groupBy("storm").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                         F.count(F.lit(1)).alias("n_places"), F.sum("n").alias("n_records"))
    return storms.select(F.timestamp_micros(F.col("first.hour") * HOUR_US).alias("start_hour"),
                         F.col("first.latitude").alias("latitude"), F.col("first.longitude").alias("longitude"),
                         F.timestamp_micros(F.col("last") * HOUR_US).alias("end_hour"), "n_places", "n_records")
