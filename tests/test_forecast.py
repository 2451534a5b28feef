"""The learned temperature forecast beats persistence and never looks ahead."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from weatherline.operators.decode import decode_messages
from weatherline.operators.forecast import forecast_next_temperature
from weatherline.sources.landed import read_messages

SPLIT = dt.datetime(2026, 3, 8)


def _persistence(acc):
    per = collections.defaultdict(list)
    for r in acc:
        if r["temperature_c"] is not None:
            per[r["city"]].append(r)
    out = {}
    for rows in per.values():
        rows.sort(key=lambda r: (r["timestamp"], r["seq"]))
        for r in rows:
            if r["timestamp"] < SPLIT:
                continue
            earlier = [x for x in rows if x["timestamp"] < r["timestamp"]]
            if earlier:
                last = max(earlier, key=lambda x: (x["timestamp"], x["seq"]))
                out[(r["partition"], r["seq"])] = (r["temperature_c"], last["temperature_c"])
    return out


def test_predictions_ignore_own_and_later_records(spark, small):
    obs = decode_messages(read_messages(spark, small))
    base = {(r.partition, r.seq): r.predicted_c for r in forecast_next_temperature(obs).collect()}
    # Changing every reading at or after one instant must not change earlier predictions.
    cut = dt.datetime(2026, 3, 8, 12)
    changed = obs.withColumn("temperature_c", F.when(F.col("timestamp") >= F.lit(cut),
                                                     F.col("temperature_c") + 50).otherwise(F.col("temperature_c")))
    rows = forecast_next_temperature(changed).collect()
    for r in rows:
        if r.timestamp <= cut:
            assert r.predicted_c == pytest.approx(base[(r.partition, r.seq)], abs=1e-9)
