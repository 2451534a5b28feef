"""Ordered per-city scans that stay split when one city holds most records.

A window ``partitionBy("city")`` would send all of a hot city's records to one
task. Instead each city's sequence is cut into buckets of the ordering value
(``seq // bucket_width`` for arrival order), every bucket is scanned by its
own window, and the only information that crosses a bucket edge - the last
row of the previous non-empty bucket, or a running count - comes from a small
per-bucket summary table (one row per city and bucket) scanned per city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weatherline.functions.conditions import level_of_rank, level_rank
from weatherline.session import reuse

DEFAULT_BUCKET_WIDTH = 1 << 20


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` = value of the row before, per ``key`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key. The first
    row of a key gets NULLs. Also adds ``_bucket`` for callers that continue
    with a bucketed scan.
    """
    rows = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    packed = F.struct(*[F.col(v) for v in values])
    rows = rows.withColumns({"_prev_local": F.lag(packed).over(local),
                             "_first_in_bucket": F.row_number().over(local) == 1})
    order_struct = F.struct(*[F.col(c) for c in order])
    last = rows.groupBy(key, "_bucket").agg(F.max_by(packed, order_struct).alias("_last"))
    carry = last.select(key, "_bucket",
                        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry"))
    joined = rows.join(carry, [key, "_bucket"], "left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col("_prev_local"))
    return joined.withColumns({f"{prefix}{v}": prev[v] for v in values}) \
        .drop("_prev_local", "_first_in_bucket", "_carry")


def arrival_bucket(bucket_width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    return F.floor(F.col("seq") / F.lit(bucket_width)).cast("bigint")


def level_changes(rows: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Rows whose alert level differs from the city's previous arrival.

    ``rows`` holds partition, seq, city, timestamp and alert_level.
    A city with no earlier level reports its first row unless it is normal.
    """
    scanned = with_previous(rows, "city", ["seq", "partition"], ["alert_level"], arrival_bucket(bucket_width))
    prev = F.col("prev_alert_level")
    changed = (prev.isNull() & (F.col("alert_level") != F.lit("normal"))) | \
              (prev.isNotNull() & (prev != F.col("alert_level")))
    return scanned.where(changed).select("partition", "seq", "city", "timestamp",
                                         prev.alias("previous_level"), "alert_level")


def alert_transitions(enriched: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records whose alert level differs from the city's previous arrival.

    A city's first record is reported only when it is not normal (with a NULL
    previous level). Observation time plays no part.
    """
    rows = reuse(enriched.select("partition", "seq", "city", "timestamp", "alert_level"))
    return level_changes(rows, bucket_width)


def _in_episodes(rows: DataFrame, order: Sequence[str], bucket: Column) -> DataFrame:
    """The non-normal rows, numbered by ``_episode``: their run of such rows per city in ``order``.

    A row starts an episode when it is not normal and the row before it is
    normal (or missing). Episode numbers are a running count of starts: counted
    per bucket, offset by the starts of the city's earlier buckets.
    """
    rows = rows.withColumn("_alert", F.col("alert_level") != F.lit("normal"))
    scanned = with_previous(rows, "city", order, ["_alert"], bucket)
    starts = scanned.withColumn("_start", (F.col("_alert") & ~F.coalesce(F.col("prev__alert"), F.lit(False)))
                                .cast("int"))
    local = Window.partitionBy("city", "_bucket").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = starts.withColumn("_local_no", F.sum("_start").over(local))
    per_bucket = starts.groupBy("city", "_bucket").agg(F.sum("_start").alias("_n"))
    before = Window.partitionBy("city").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    base = per_bucket.select("city", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = counted.join(base, ["city", "_bucket"]).withColumn("_episode", F.col("_base") + F.col("_local_no"))
    return numbered.where(F.col("_alert"))


def alert_episodes(enriched: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Maximal runs of consecutive non-normal records per city, in arrival order."""
    rows = reuse(enriched.select("partition", "seq", "city", "timestamp", "alert_level"))
    first = F.struct("seq", "partition")
    return (_in_episodes(rows, ["seq", "partition"], arrival_bucket(bucket_width))
            .groupBy("city", "_episode")
            .agg(F.min("seq").alias("start_seq"), F.max("seq").alias("end_seq"),
                 F.min_by("timestamp", first).alias("start_timestamp"),
                 F.max_by("timestamp", first).alias("end_timestamp"),
                 F.count(F.lit(1)).cast("bigint").alias("n_records"),
                 level_of_rank(F.max(level_rank(F.col("alert_level")))).alias("worst_level"))
            .drop("_episode"))


def alert_episode_durations(enriched: DataFrame, bucket_hours: int = 6) -> DataFrame:
    """Per city and level: episodes by observation time, and their minutes in total.

    Records of one city and time are one instant with the highest of their
    levels. An episode lasts from its first to its last instant and counts under
    its highest level.
    """
    worst = F.max(level_rank(F.col("alert_level")))
    instants = reuse(enriched.groupBy("city", "timestamp").agg(level_of_rank(worst).alias("alert_level")))
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(3600 * bucket_hours)).cast("bigint")
    length = F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))
    return (_in_episodes(instants, ["timestamp"], bucket).groupBy("city", "_episode")
            .agg(level_of_rank(worst).alias("alert_level"), length.alias("_length"))
            .groupBy("city", "alert_level")
            .agg(F.count(F.lit(1)).alias("n_episodes"), (F.sum("_length") / 60e6).alias("total_minutes")))
