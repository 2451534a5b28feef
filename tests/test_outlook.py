"""The alert forecast learns from earlier records only and beats each city's share; maps match plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from weatherline.operators.maps import temperature_map
from weatherline.operators.outlook import alert_forecast

SPLIT = dt.datetime(2026, 3, 8)
DAY = dt.timedelta(days=1)


def levels(spark, rows):
    return spark.createDataFrame(rows, "city string, timestamp timestamp, alert_level string")


def test_alert_forecast_ignores_later_records_and_follows_the_hour(spark):
    # Made up: hot every day at three in the afternoon, quiet otherwise.
    past = [("Aa", SPLIT - DAY * d + dt.timedelta(hours=h, minutes=m), "warning" if h == 15 else "normal")
            for d in range(1, 6) for h in range(24) for m in (0, 30)]
    once = [("Bb", SPLIT - dt.timedelta(microseconds=1), "severe")]
    later = [("Aa", SPLIT, "severe"), ("Cc", SPLIT + DAY, "severe")]
    alone = {(r.city, r.hour): r.p_alert for r in alert_forecast(levels(spark, past + once)).collect()}
    assert alone == {(r.city, r.hour): r.p_alert for r in alert_forecast(levels(spark, past + once + later)).collect()}
    assert {city for city, _ in alone} == {"Aa", "Bb"}
    assert alone["Aa", SPLIT + dt.timedelta(hours=15)] > 0.9
    assert alone["Aa", SPLIT + dt.timedelta(hours=3)] < 0.1
    assert {p for (city, _), p in alone.items() if city == "Bb"} == {1.0}
    # One day, and none.
    assert alert_forecast(levels(spark, once)).count() == 24
    assert alert_forecast(levels(spark, later)).count() == 0


def plain_map(rows, stations, reach=1000.0):
    """``rows``: (station, time, temperature); every station is compared with every grid point."""
    last = {}
    for station, time, temperature in sorted(rows, key=lambda r: r[1]):
        if temperature is not None:
            last[station, time.replace(minute=0, second=0, microsecond=0)] = temperature
    near = collections.defaultdict(list)
    for station, (lat, lon) in stations.items():
        if not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        a, b = math.radians(lat), math.radians(lon)
        for to_lat in range(-90, 91, 5):
            for to_lon in range(-180, 180, 5):
                c, d = math.radians(to_lat), math.radians(to_lon)
                straight = math.dist((math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)),
                                     (math.cos(c) * math.cos(d), math.cos(c) * math.sin(d), math.sin(c)))
                km = 2 * 6371 * math.asin(min(1.0, straight / 2))
                if km <= reach:
                    near[station].append((to_lat, to_lon, 1 / max(km, 1.0) ** 2))
    points = collections.defaultdict(list)
    for (station, hour), temperature in last.items():
        for lat, lon, weight in near[station]:
            points[hour, lat, lon].append((weight, temperature))
    return {k: (sum(w * t for w, t in v) / sum(w for w, _ in v), len(v)) for k, v in points.items()}


def check_map(df, want):
    rows = df.collect()
    got = {(r.hour, r.latitude, r.longitude): (r.temperature_c, r.n_stations) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, (temperature, n) in want.items():
        assert got[key] == (pytest.approx(temperature, abs=1e-6), n)


def test_map_at_poles_date_line_and_without_rows(spark):
    # Made up: a pole, both sides of the date line, a grid point itself, two at one place, one off the globe.
    places = {1: (90.0, 12.0), 2: (0.3, 179.9), 3: (0.2, -180.0), 4: (45.0, 10.0), 5: (45.0, 10.0), 6: (95.0, 0.0), 7: (-88.7, 3.0)}
    noon = dt.datetime(2026, 3, 2, 12)
    rows = [(s, noon + dt.timedelta(minutes=m), float(10 * s + m)) for s in places for m in (0, 59)]
    rows += [(4, noon + dt.timedelta(minutes=60), None), (4, noon + dt.timedelta(minutes=70), -3.5)]
    archive = spark.createDataFrame(rows, "station_id bigint, timestamp timestamp, temperature_c double")
    stations = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id bigint, latitude double, longitude double")
    want = plain_map(rows, places)
    assert {(lat, lon) for _, lat, lon in want} >= {(90, -180), (0, -180), (0, 175), (-90, 0)}
    check_map(temperature_map(archive, stations), want)
    assert temperature_map(archive.where(F.lit(False)), stations).count() == 0
    with pytest.raises(ValueError):
        temperature_map(archive, stations, step=7)
