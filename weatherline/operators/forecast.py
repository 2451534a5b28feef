"""Next-reading temperature forecast per city.

Model: a linear blend, fitted by least squares on the training period, of

* the median of the city's last three earlier readings (robust to a single
  sensor glitch such as a -999 sentinel or a spike),
* the last earlier reading, replaced by that median when it deviates from it
  by more than ``glitch_c`` (so a glitch cannot leak in),
* the city's typical temperature at the target's UTC hour of day, learned from
  the training period (the daily cycle), and a constant.

Only readings with earlier timestamps feed a prediction. Lags come from a
bucketed scan: each city's time axis is cut into ``bucket_hours`` buckets,
lags inside a bucket come from a window over that bucket, and the rows before a
bucket's start come from the tails of the previous buckets, so no task ever
holds a whole city. The fit needs only the 4x4 normal equations, summed by one
aggregation; the driver solves them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weatherline.functions.timefmt import utc_hour_of_day
from weatherline.plans.views import as_of_column
from weatherline.session import reuse

TRAIN_UNTIL = "2026-03-08 00:00:00"
LAGS = 3
GLITCH_C = 10.0


def with_lags(df: DataFrame, key: str, order: list[str], value: str, k: int, bucket: Column) -> DataFrame:
    """Add ``lag1``..``lag<k>``: the ``value`` of the k previous rows per ``key`` in ``order``."""
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(local))
    for i in range(1, k + 1):
        rows = rows.withColumn(f"_local{i}", F.lag(value, i).over(local))
    # The last k values of every bucket, oldest first.
    back = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    tails = (rows.withColumn("_rk", F.row_number().over(back)).where(F.col("_rk") <= k)
             .groupBy(key, "_bucket")
             .agg(F.sort_array(F.collect_list(F.struct(F.col("_rk").alias("rk"), F.col(value).alias("v"))),
                               asc=False).alias("_tail")))
    tails = tails.select(key, "_bucket", F.transform("_tail", lambda s: s["v"]).alias("_tail"))
    # Each non-empty bucket holds at least one row, so k buckets back suffice.
    prev_k = Window.partitionBy(key).orderBy("_bucket").rowsBetween(-k, -1)
    carry = tails.select(key, "_bucket", F.flatten(F.collect_list("_tail").over(prev_k)).alias("_carry"))
    joined = rows.join(carry, [key, "_bucket"], "left")
    for i in range(1, k + 1):
        from_carry = F.try_element_at(F.col("_carry"), -(F.lit(i) - F.col("_rn") + 1))
        joined = joined.withColumn(f"lag{i}", F.when(F.lit(i) < F.col("_rn"), F.col(f"_local{i}"))
                                   .otherwise(from_carry))
    return joined.drop("_rn", "_carry", *[f"_local{i}" for i in range(1, k + 1)])


def _median3(a: Column, b: Column, c: Column) -> Column:
    full = a + b + c - F.greatest(a, b, c) - F.least(a, b, c)
    two = (a + b) / F.lit(2.0)
    return F.when(c.isNotNull(), full).when(b.isNotNull(), two).otherwise(a)


def features(observations: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Readings with their lag features (rows with a non-NULL temperature only).

    Lags are taken over the city's distinct timestamps, so a reading never
    sees another reading with the same stamp (a re-sent record, say); the
    value at a repeated stamp is that of the greatest offset.
    """
    readings = observations.where(F.col("temperature_c").isNotNull()).select(
        "partition", "seq", "city", "timestamp", "temperature_c")
    stamps = readings.groupBy("city", "timestamp").agg(
        F.max_by("temperature_c", F.struct("seq", "partition")).alias("_value"))
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(3600 * bucket_hours)).cast("bigint")
    lagged = with_lags(stamps, "city", ["timestamp"], "_value", LAGS, bucket) \
        .select("city", "timestamp", *[f"lag{i}" for i in range(1, LAGS + 1)])
    joined = readings.join(lagged, ["city", "timestamp"])
    med = _median3(F.col("lag1"), F.col("lag2"), F.col("lag3"))
    last = F.when(F.abs(F.col("lag1") - med) > F.lit(GLITCH_C), med).otherwise(F.col("lag1"))
    return joined.withColumns({"x_median": med, "x_last": last, "hour": utc_hour_of_day(F.col("timestamp"))})


def fit(train: DataFrame) -> np.ndarray:
    """Least-squares weights for [median, last, profile, 1] from summed outer products."""
    x = [F.col("x_median"), F.col("x_last"), F.col("x_profile"), F.lit(1.0)]
    y = F.col("temperature_c")
    sums = [F.sum(a * b) for i, a in enumerate(x) for b in x[i:]] + [F.sum(a * y) for a in x]
    row = train.agg(*sums).first()
    n = len(x)
    xtx = np.zeros((n, n))
    it = iter(row[: n * (n + 1) // 2])
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = next(it) or 0.0
    xty = np.array([v or 0.0 for v in row[n * (n + 1) // 2:]])
    if not xtx.any():
        # No training rows: fall back to the median of the last readings.
        return np.array([1.0, 0.0, 0.0, 0.0])
    return np.linalg.lstsq(xtx + 1e-9 * np.eye(n), xty, rcond=None)[0]


def forecast_next_temperature(observations: DataFrame, train_until: str = TRAIN_UNTIL,
                              bucket_hours: int = 1, most_change_c: float = GLITCH_C) -> DataFrame:
    """Predicted temperature of every reading at or after ``train_until`` that
    has an earlier reading in its city.

    All earlier readings train the forecast. One that is further than
    ``most_change_c`` from the median of the readings before it counts as if it
    were just that far, so that a sensor's glitches can't bend the weights.
    """
    observations = reuse(observations.where(F.col("temperature_c").isNotNull())
                         .select("partition", "seq", "city", "timestamp", "temperature_c"))
    feats = reuse(features(observations, bucket_hours).where(F.col("lag1").isNotNull()))
    split = as_of_column(train_until)
    history = observations.where(F.col("timestamp") < split)
    profile = history.groupBy("city", utc_hour_of_day(F.col("timestamp")).alias("hour")).agg(
        F.percentile_approx("temperature_c", 0.5, 1000).alias("x_profile"))
    feats = feats.join(profile, ["city", "hour"], "left") \
        .withColumn("x_profile", F.coalesce(F.col("x_profile"), F.col("x_median")))
    nearest = F.greatest(F.least("temperature_c", F.col("x_median") + most_change_c), F.col("x_median") - most_change_c)
    w = fit(feats.where(F.col("timestamp") < split).withColumn("temperature_c", nearest))
    prediction = (F.col("x_median") * float(w[0]) + F.col("x_last") * float(w[1])
                  + F.col("x_profile") * float(w[2]) + F.lit(float(w[3])))
    return feats.where(F.col("timestamp") >= split).select(
        "partition", "seq", "city", "timestamp", prediction.alias("predicted_c"))
