"""Snapshot, history and alert views against plain-Python computations."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
import pytest

from weatherline.plans import reports, views
from weatherline.schemas import SNAPSHOT_SCHEMA

AS_OF = dt.datetime(2026, 3, 8, 18, 0)
STORED = ["city", "country", "latitude", "longitude", "timestamp", "temperature_c", "temperature_f",
          "humidity_pct", "apparent_temperature_c", "apparent_temperature_f", "precipitation_mm",
          "wind_speed_kmh", "wind_speed_mph", "wind_gusts_kmh", "wind_gusts_mph", "weather_code",
          "weather_description", "pressure_hpa", "alert_level"]


def _snapshot(enriched):
    last = {}
    for r in enriched:
        if r["city"] not in last or r["seq"] > last[r["city"]]["seq"]:
            last[r["city"]] = r
    return last


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _retained(enriched, hours=24):
    cut = AS_OF - dt.timedelta(hours=hours)
    return [r for r in enriched if r["timestamp"] >= cut]


def test_stats_over_empty_snapshot(spark):
    from weatherline.schemas import SNAPSHOT_SCHEMA, HISTORY_SCHEMA
    empty = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    summary = views.kpi_summary(empty, spark.createDataFrame([], HISTORY_SCHEMA), AS_OF)
    assert _rows(summary) == [{"city_count": 0, "avg_temp_c": None, "avg_temp_f": None, "max_wind_kmh": None,
                               "max_wind_mph": None, "active_alerts": 0, "data_points": 0}]
    assert [c["value"] for c in _rows(views.kpi_cards(summary))] == ["0", "None °C", "None km/h", "0", "0"]


def test_row_ids_unique_and_growing(spark, small):
    rows = _rows(reports.row_ids(spark, small))
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == len(ids)
    by_city = {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        by_city.setdefault(r["city"], []).append(r["id"])
    assert all(ids == sorted(ids) for ids in by_city.values())
    again = {(r["partition"], r["seq"]): r["id"] for r in _rows(reports.row_ids(spark, small))}
    assert again == {(r["partition"], r["seq"]): r["id"] for r in rows}


def test_current_table_labels_follow_units(spark, small):
    metric = reports.current_table(spark, small)
    assert metric.columns == ["City", "Country", "Condition", "Temp (°C)", "Feels Like (°C)", "Wind (km/h)",
                              "Gusts (km/h)", "Humidity (%)", "Precip (mm)", "Pressure (hPa)", "Alert"]
    imperial = reports.current_table(spark, small, use_fahrenheit=True)
    assert imperial.columns[3:7] == ["Temp (°F)", "Feels Like (°F)", "Wind (mph)", "Gusts (mph)"]
    assert imperial.columns[8:10] == ["Precip (mm)", "Pressure (hPa)"]
    partial = views.current_table(reports.latest_per_city(spark, small).drop("country", "wind_gusts_kmh"))
    assert "Country" not in partial.columns and "Gusts (km/h)" not in partial.columns


@pytest.mark.parametrize("values", [
    [0.04999999999999999], [0.05], [-0.05], [12.35], [0.1, 0.2, -0.15], [1e12, 0.25], [123456789012345.6, -123456789012345.5],
    [1e20, -1e20, 0.35], [-40.0, 39.9], [35.0, 35.1, None], [1e-9, -0.05], [5e-324, 0.25], [2.5e22], [None], []])
def test_means_are_exact(spark, values):
    rows = spark.createDataFrame([{**dict.fromkeys(SNAPSHOT_SCHEMA.fieldNames()), "temperature_c": v} for v in values], SNAPSHOT_SCHEMA)
    found = views.snapshot_stats(rows).first().avg_temp_c
    known = [Fraction(repr(v)) for v in values if v is not None]
    if not known:
        assert found is None
        return
    mean = 10 * sum(known) / len(known)
    assert found == (1 if mean > 0 else -1) * ((2 * abs(mean) + 1) // 2) / 10
