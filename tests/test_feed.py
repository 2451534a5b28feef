"""Reports on the feed, storms, estimates and episode durations against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import random
import statistics
import pytest

from weatherline.operators import feed
from weatherline.operators.decode import decode_messages, parse_records
from weatherline.operators.enrich import enrich
from weatherline.operators.estimates import measure_estimates
from weatherline.operators.storms import storm_events
from weatherline.sources.landed import read_messages

RANK = {"normal": 0, "advisory": 1, "warning": 2, "severe": 3}
BOTH = pytest.mark.parametrize("which", ["small", "odd"])
START = dt.datetime(2026, 3, 2)


def distinct_records(rows):
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values()


def utc(stamp):
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None) if stamp.tzinfo else stamp


def kind(value):
    if isinstance(value, float) and not math.isfinite(value):
        return "nonfinite"
    names = {bool: "boolean", int: "integer", float: "fraction", str: "string", list: "array", dict: "object"}
    return names.get(type(value), "null")


def as_dict(df, keys):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_message_fields_of_unusual_objects(spark):
    # Texts made up for the test: repeated names, nested ones, odd numbers, text after the object, no fields.
    texts = ['{"a":3.0,"b":"3","c":NaN,"a":1}', '{"a":{"x":1,"x":2},"B":-Infinity,"":null}', '{"a":1} junk', "{}", "[1]",
             '{"a":1e5,"b":' + "9" * 800 + "}", '\ufeff{"b\\u0041":"\\n","c":[],"d":true}']
    rows = [{"topic": "t", "partition": 0, "offset": i, "key": None, "value": text.encode(), "timestamp": START + dt.timedelta(hours=i)}
            for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP")
    got = as_dict(feed.message_fields(parse_records(df.union(df))), 2)
    at = [r["timestamp"] for r in rows]
    assert got["a", "integer"] == (1, at[0], at[0])
    assert got["a", "object"] == (1, at[1], at[1])
    assert got["a", "fraction"] == (1, at[5], at[5])
    assert got["a", "missing"] == (2, at[3], at[6])
    assert got["b", "integer"] == (1, at[5], at[5])
    assert got["c", "nonfinite"] == (1, at[0], at[0])
    assert got["B", "nonfinite"] == (1, at[1], at[1])
    assert got["", "null"] == (1, at[1], at[1])
    assert got["bA", "string"] == (1, at[6], at[6])
    totals = collections.Counter()
    for (name, _), (count, *_) in got.items():
        totals[name] += count
    assert set(totals.values()) == {5}
    assert feed.message_fields(parse_records(df.limit(0))).count() == 0


def kilometres(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, place)) for place in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def storms(records, distance):
    """Flood every cell's neighbours; records are (latitude, longitude, timestamp)."""
    cells = collections.Counter((t.replace(minute=0, second=0, microsecond=0), lat, lon) for lat, lon, t in records)
    left, found = set(cells), set()
    while left:
        storm, edge = set(), [min(left)]
        left -= set(edge)
        while edge:
            cell = edge.pop()
            storm.add(cell)
            near = {c for c in left if abs(c[0] - cell[0]) <= dt.timedelta(hours=1) and kilometres(c[1:], cell[1:]) <= distance}
            left -= near
            edge.extend(near)
        found.add((*min(storm), max(storm)[0], len({c[1:] for c in storm}), sum(cells[c] for c in storm)))
    return found


@pytest.mark.parametrize("distance", [60.0, 250.0, 2000.0])
def test_storms_at_poles_and_date_line(spark, distance):
    dice = random.Random(5)
    centres = [(89, 0), (-89.5, 100), (10, 179.5), (50, 7)]
    records = []
    for _ in range(400):
        lat, lon = dice.choice(centres)
        spread = 3 if abs(lat) < 80 else 180
        lat, lon = max(-90.0, min(90.0, lat + dice.uniform(-4, 4))), (lon + dice.uniform(-spread, spread) + 180) % 360 - 180
        records.append((lat, lon, START + dt.timedelta(minutes=dice.randrange(60 * 40))))
    df = spark.createDataFrame([(*r, 95) for r in records] + [(None, 1.0, START, 95), (91.0, 1.0, START, 99), (1.0, 1.0, START, 3)],
                               "latitude DOUBLE, longitude DOUBLE, timestamp TIMESTAMP, weather_code INT")
    assert {tuple(r) for r in storm_events(df, distance).collect()} == storms(records, distance)
    assert storm_events(df.limit(0), distance).count() == 0


def test_estimates_ignore_their_own_value_and_need_no_history(spark, tiny):
    observations = decode_messages(read_messages(spark, tiny))
    changed = observations.selectExpr("* except (temperature_c)", "if(timestamp < '2026-03-08', temperature_c, 1234.5) temperature_c")

    def estimates(df):
        return {(r.partition, r.seq): r.estimate for r in measure_estimates(df).where("measure = 'temperature_c'").collect()}

    assert estimates(observations) == estimates(changed)
    later = measure_estimates(observations.where("timestamp >= '2026-03-08'"))
    assert later.count() > 0 == later.where("estimate is null or isnan(estimate)").count()
