"""Column functions against plain Python on boundary values and dense grids."""

from __future__ import annotations

import datetime as dt
import random
from pyspark.sql import functions as F

from weatherline.functions import (
    alert_level, alert_message, format_tenths,
     round_tenths, weather_description,
)


def _values():
    hundredths = [i / 100 for i in range(-10000, 10001)]
    rnd = random.Random(7)
    return hundredths + [rnd.uniform(-1000, 1000) for _ in range(5000)] + \
        [0.15, 0.25, 0.75, 5.35, 36.25, 40.05, -0.05, -0.15, 1e16, -2.5e15]


def test_round_tenths_matches_python_round(spark):
    values = _values()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_tenths(F.col("x")).alias("r"), format_tenths(F.col("x")).alias("t")).collect()
    bad = [(r.x, r.r, round(r.x, 1)) for r in got if r.r != round(r.x, 1) or r.t != f"{r.x:.1f}"]
    assert not bad[:10]


def test_round_tenths_documented_cases(spark):
    cases = {36.25: 36.2, 0.25: 0.2, 0.75: 0.8, 0.15: 0.1, 5.35: 5.3, 40.05: 40.0}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "x double")
    got = {r.x: r.r for r in df.select("x", round_tenths(F.col("x")).alias("r")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_alert_level_thresholds(spark):
    nan = float("nan")
    cases = [
        # (temp, wind, precip, code, expected)
        (35.0, None, None, None, "normal"), (35.1, None, None, None, "advisory"),
        (35.01, None, None, None, "advisory"), (40.0, None, None, None, "advisory"),
        (40.1, None, None, None, "warning"), (45.0, None, None, None, "warning"),
        (45.1, None, None, None, "severe"), (-10.0, None, None, None, "normal"),
        (-10.1, None, None, None, "advisory"), (-20.0, None, None, None, "advisory"),
        (-20.1, None, None, None, "warning"), (-30.0, None, None, None, "warning"),
        (-30.1, None, None, None, "severe"), (None, 50.0, None, None, "normal"),
        (None, 50.1, None, None, "advisory"), (None, 70.0, None, None, "advisory"),
        (None, 70.1, None, None, "warning"), (None, 100.0, None, None, "warning"),
        (None, 100.1, None, None, "severe"), (None, None, 5.0, None, "normal"),
        (None, None, 5.1, None, "advisory"), (None, None, 10.0, None, "advisory"),
        (None, None, 10.1, None, "warning"), (None, None, 500.0, None, "warning"),
        (None, None, None, 0, "normal"), (None, None, None, 4, "normal"),
        (None, None, None, 82, "normal"), (None, None, None, 95, "warning"),
        (None, None, None, 96, "severe"), (None, None, None, 99, "severe"),
        (None, None, None, None, "normal"), (nan, nan, nan, None, "normal"),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "t double, w double, p double, c int")
    got = [r.level for r in df.select(alert_level(F.col("t"), F.col("w"), F.col("p"), F.col("c")).alias("level")).collect()]
    assert got == [c[4] for c in cases]


def test_alert_message_examples(spark):
    cases = [
        (20.0, 10.0, 0.0, 0, "X: NORMAL - Clear sky"),
        (None, None, None, None, "X: NORMAL - Unknown"),
        (20.0, 10.0, 0.0, 99, "X: SEVERE - Severe thunderstorm"),
        (-25.0, None, None, 75, "X: WARNING - Heavy snowfall | Extreme cold (-25.0°C)"),
        (36.25, None, None, 4, "X: ADVISORY - Unknown | Extreme heat (36.2°C)"),
        (40.0, 70.0, 10.0, 65, "X: ADVISORY - Heavy rain | Extreme heat (40.0°C) | High winds (70.0 km/h) "
                               "| Heavy precipitation (10.0 mm)"),
    ]
    df = spark.createDataFrame([(*c[:4], "X") for c in cases], "t double, w double, p double, c int, city string")
    level = alert_level(F.col("t"), F.col("w"), F.col("p"), F.col("c"))
    desc = weather_description(F.col("c"))
    msg = alert_message(F.col("city"), level, desc, F.col("t"), F.col("w"), F.col("p"))
    assert [r.m for r in df.select(msg.alias("m")).collect()] == [c[4] for c in cases]
    nocity = spark.createDataFrame([(None,)], "city string").select(
        alert_message(F.col("city"), F.lit("normal"), F.lit("Fog"), F.lit(None).cast("double"),
                      F.lit(None).cast("double"), F.lit(None).cast("double")).alias("m"))
    assert nocity.first().m == "Unknown: NORMAL - Fog"
