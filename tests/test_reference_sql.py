"""Reports against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from weatherline.plans import jobs, reports
from weatherline.streaming import jobs as stream_jobs

PAIRS = {
    "message_decode": (reports.message_decode, reports.MESSAGE_DECODE_SQL),
    "message_rejects": (reports.message_rejects, reports.MESSAGE_REJECTS_SQL),
    "enrich": (reports.enrich, reports.ENRICH_SQL),
    "round_tenths": (reports.round_tenths_report, reports.ROUND_TENTHS_SQL),
    "celsius_to_fahrenheit": (reports.celsius_to_fahrenheit_report, reports.CELSIUS_TO_FAHRENHEIT_SQL),
    "kmh_to_mph": (reports.kmh_to_mph_report, reports.KMH_TO_MPH_SQL),
    "weather_description": (reports.weather_description_report, reports.WEATHER_DESCRIPTION_SQL),
    "alert_level": (reports.alert_level_report, reports.ALERT_LEVEL_SQL),
    "alert_message": (reports.alert_message_report, reports.ALERT_MESSAGE_SQL),
    "iso_timestamp": (reports.iso_timestamp_report, reports.ISO_TIMESTAMP_SQL),
    "alert_color": (reports.alert_color_report, reports.ALERT_COLOR_SQL),
    "alert_events": (reports.alert_events, reports.ALERT_EVENTS_SQL),
    "row_ids": (reports.row_ids, reports.ROW_IDS_SQL),
    "latest_per_city": (reports.latest_per_city, reports.LATEST_PER_CITY_SQL),
    "latest_per_city_event_time": (reports.latest_per_city_event_time, reports.LATEST_PER_CITY_EVENT_TIME_SQL),
    "stale_overwrites": (reports.stale_overwrites, reports.STALE_OVERWRITES_SQL),
    "current_weather": (reports.current_weather, reports.CURRENT_WEATHER_SQL),
    "city_list": (reports.city_list, reports.CITY_LIST_SQL),
    "city_filter": (reports.city_filter, reports.CITY_FILTER_SQL),
    "map_points": (reports.map_points, reports.MAP_POINTS_SQL),
    "comparison_unpivot": (reports.comparison_unpivot, reports.COMPARISON_UNPIVOT_SQL),
    "snapshot_stats": (reports.snapshot_stats, reports.SNAPSHOT_STATS_SQL),
    "history_window": (reports.history_window, reports.HISTORY_WINDOW_SQL),
    "history_window_day": (reports.history_window_day, reports.HISTORY_WINDOW_DAY_SQL),
    "active_alerts": (reports.active_alerts, reports.ACTIVE_ALERTS_SQL),
    "active_alerts_day": (reports.active_alerts_day, reports.ACTIVE_ALERTS_DAY_SQL),
    "temperature_series": (reports.temperature_series, reports.TEMPERATURE_SERIES_SQL),
    "wind_series": (reports.wind_series, reports.WIND_SERIES_SQL),
    "alert_feed": (reports.alert_feed, reports.ALERT_FEED_SQL),
    "history_count": (reports.history_count, reports.HISTORY_COUNT_SQL),
    "weather_code_counts": (reports.weather_code_counts, reports.WEATHER_CODE_COUNTS_SQL),
    "city_alert_counts": (reports.city_alert_counts, reports.CITY_ALERT_COUNTS_SQL),
    "top_message_cities": (reports.top_message_cities, reports.TOP_MESSAGE_CITIES_SQL),
    "station_staleness": (reports.station_staleness, reports.STATION_STALENESS_SQL),
    "duplicate_messages": (reports.duplicate_messages, reports.DUPLICATE_MESSAGES_SQL),
    "reading_anomalies": (reports.reading_anomalies, reports.READING_ANOMALIES_SQL),
    "station_catalog": (reports.station_catalog, reports.STATION_CATALOG_SQL),
    "history_append": (jobs.history_append, reports.ALL_HISTORY_SQL),
    "alerts_append": (jobs.alerts_append, reports.ALL_ALERTS_SQL),
    "retention_purge": (jobs.retention_purge, reports.RETAINED_HISTORY_SQL),
    "batch_backfill": (jobs.batch_backfill, reports.RETAINED_HISTORY_SQL),
    "stream_resume": (stream_jobs.stream_resume, reports.RETAINED_HISTORY_SQL),
    "stream_to_tables": (stream_jobs.stream_to_tables, reports.SNAPSHOT_TABLE_SQL),
    "stream_enrich": (stream_jobs.stream_enrich, reports.ENRICH_SQL),
    "current_upsert": (jobs.current_upsert, reports.CURRENT_UPSERT_SQL),
    "message_source": (stream_jobs.message_source, reports.MESSAGE_SOURCE_SQL),
    "message_sink": (jobs.message_sink, reports.MESSAGE_SINK_SQL),
    "kpi_summary": (reports.kpi_summary, reports.KPI_SUMMARY_SQL),
    "kpi_cards": (reports.kpi_cards, reports.KPI_CARDS_SQL),
    "hourly_city_summary": (reports.hourly_city_summary, reports.HOURLY_CITY_SUMMARY_SQL),
    "alert_transitions": (stream_jobs.alert_transitions, reports.ALERT_TRANSITIONS_SQL),
    "alert_episodes": (reports.alert_episodes, reports.ALERT_EPISODES_SQL),
    "fetch_failures": (reports.fetch_failures, reports.FETCH_FAILURES_SQL),
    "response_parse": (reports.response_parse, reports.RESPONSE_PARSE_SQL),
    "response_station_join": (reports.response_station_join, reports.RESPONSE_STATION_JOIN_SQL),
    "response_flatten": (reports.response_flatten, reports.RESPONSE_FLATTEN_SQL),
    "poll_to_messages": (jobs.poll_to_messages, reports.POLL_TO_MESSAGES_SQL),
    "station_poll_success": (reports.station_poll_success, reports.STATION_POLL_SUCCESS_SQL),
    "current_table": (reports.current_table, reports.CURRENT_TABLE_SQL),
    "alert_transitions_batch": (reports.alert_transitions_batch, reports.ALERT_TRANSITIONS_SQL),
    "observation_gaps": (reports.observation_gaps, reports.OBSERVATION_GAPS_SQL),
    "rejects_by_reason_hourly": (reports.rejects_by_reason_hourly, reports.REJECTS_BY_REASON_HOURLY_SQL),
}

ORDERED = {"current_weather", "city_list", "city_filter", "history_window", "history_window_day",
           "active_alerts", "active_alerts_day", "alert_feed", "kpi_cards", "current_table"}
# Means summed in a different order may differ in the last bits.
LOOSE = {"hourly_city_summary", "observation_gaps"}


def run_sql(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("messages", "stations", "api_responses"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(a, b, tol: float = 1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    report, sql = PAIRS[name]
    df = report(spark, folder)
    names, want = run_sql(folder, sql)
    assert names == df.columns
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if name not in ORDERED:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want)
    tol = 1e-9 if name in LOOSE else 1e-12
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(a, b, tol) for a, b in zip(g, w))]
    assert not bad[:3]
