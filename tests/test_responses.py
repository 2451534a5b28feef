"""Producer-side operators against a plain-Python reading of the landed polls."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from expected import landed
from weatherline.plans import jobs, reports

MEASURES = ["temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation",
            "wind_speed_10m", "wind_gusts_10m", "weather_code", "surface_pressure"]


def _number(v, integer=False):
    if isinstance(v, bool):
        return None
    if integer:
        return v if isinstance(v, int) else None
    return float(v) if isinstance(v, (int, float)) else None


def _elements(row):
    """(reason, elements) of one landed poll by the written rules."""
    if row["status"] is None or not 200 <= row["status"] <= 299:
        return "http", None
    try:
        body = json.loads(row["body"]) if row["body"] is not None else None
    except ValueError:
        body = None
    if isinstance(body, dict):
        body = [body]
    if not isinstance(body, list):
        return "parse", None
    if len(body) < len(row["station_ids"]):
        return "short", body
    return None, body


def _current(element):
    cur = element.get("current") if isinstance(element, dict) else None
    return cur if isinstance(cur, dict) else None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_failures_and_parse(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = landed(folder, "api_responses")
    want_fail, want_parse = {}, {}
    for r in rows:
        reason, body = _elements(r)
        if reason:
            want_fail[r["request_id"]] = (reason, len(r["station_ids"]), None if body is None else len(body))
        if body is not None:
            for i, e in enumerate(body, start=1):
                cur = _current(e)
                want_parse[(r["request_id"], i)] = (cur is not None,) + tuple(
                    _number(cur.get(m), m == "weather_code") if cur else None for m in MEASURES)
    got_fail = {r.request_id: (r.reason, r.n_stations, r.n_elements)
                for r in reports.fetch_failures(spark, folder).collect()}
    assert got_fail == want_fail
    got_parse = {(r.request_id, r.element_no): (r.has_current, *[r[m] for m in MEASURES])
                 for r in reports.response_parse(spark, folder).collect()}
    assert got_parse == want_parse


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pairing_flatten_and_success(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = landed(folder, "api_responses")
    catalog = {s["station_id"]: s for s in landed(folder, "stations")}
    want, tally = {}, {}
    for r in rows:
        reason, body = _elements(r)
        for i, sid in enumerate(r["station_ids"], start=1):
            t = tally.setdefault(sid, [0, 0, None])
            t[0] += 1
            if reason is None:
                cur = _current(body[i - 1])
                want[(r["request_id"], i)] = (catalog[sid]["city"], r["requested_at"].replace(tzinfo=None),
                                              _number(cur.get("temperature_2m")) if cur else None)
                if cur is not None:
                    t[1] += 1
                    at = r["requested_at"].replace(tzinfo=None)
                    t[2] = at if t[2] is None or at > t[2] else t[2]
    got = {(r.request_id, r.position): (r.city, r.timestamp, r.temperature_c)
           for r in reports.response_flatten(spark, folder).collect()}
    assert got == want
    joined = reports.response_station_join(spark, folder).collect()
    assert {(r.request_id, r.position) for r in joined} == set(want)
    got_tally = {r.station_id: [r.n_requests, r.n_ok, r.last_ok_at]
                 for r in reports.station_poll_success(spark, folder).collect()}
    assert got_tally == tally


def test_request_batches_follow_catalog_order(spark, small):
    stations = sorted(landed(small, "stations"), key=lambda s: s["station_id"])
    got = reports.request_batches(spark, small, n=4).orderBy("group_no").collect()
    assert [r.group_no for r in got] == list(range((len(stations) + 3) // 4))
    for r in got:
        chunk = stations[r.group_no * 4:(r.group_no + 1) * 4]
        assert r.station_ids == [s["station_id"] for s in chunk]
        assert [float(x) for x in r.latitudes.split(",")] == [s["latitude"] for s in chunk]
        assert "E" not in r.latitudes + r.longitudes and " " not in r.latitudes
        assert r.timezone == "auto" and r.current.startswith("temperature_2m,")
    cat = reports.station_catalog(spark, small).orderBy("position").collect()
    assert [r.station_id for r in cat] == [s["station_id"] for s in stations]


def test_poll_publishes_decodable_messages(spark, small):
    from weatherline.operators.decode import decode_messages
    from weatherline.operators.encode import read_message_files
    from weatherline.session import scratch_path
    from weatherline.sources.landed import read_responses, read_stations
    out = scratch_path(spark, "poll-test")
    rows = jobs.publish_poll(spark, read_responses(spark, small), read_stations(spark, small), out)
    back = decode_messages(read_message_files(spark, f"{out}/messages.parquet")).collect()
    told = ["city", "timestamp", "temperature_c", "weather_code"]
    assert sorted(str([r[c] for c in told]) for r in back) == sorted(str([r[c] for c in told]) for r in rows.collect())
    partitions, offsets = {}, {}
    for r in back:
        assert partitions.setdefault(r.city, r.partition) == r.partition and 0 <= r.partition < 48
        offsets.setdefault(r.partition, []).append(r.seq)
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    failures = spark.read.parquet(f"{out}/failures").count()
    assert failures == reports.fetch_failures(spark, small).count()
