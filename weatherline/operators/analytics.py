"""Summaries and data-quality reports over decoded and enriched records.

All of these are aggregations keyed by city, code, level or hour. Spark runs
them as partial (map-side) plus final aggregation, so a hot city is combined
inside each task before the shuffle and never travels as one unbounded group.
Per-city statistics that must be joined back to the records (medians for the
anomaly check) are one row per city; adaptive execution broadcasts that side
only once its measured size is small and otherwise sort-merge joins it,
splitting skewed partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from weatherline.functions.conditions import level_of_rank, level_rank, weather_description
from weatherline.functions.timefmt import utc_hour_start
from weatherline.operators.decode import RECORD_KEY
from weatherline.session import reuse


def weather_code_counts(enriched: DataFrame) -> DataFrame:
    """Records per weather code (one row for NULL), with the code's text."""
    counts = enriched.groupBy("weather_code").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    return counts.select("weather_code", weather_description(F.col("weather_code")).alias("weather_description"),
                         "n_records")


def city_alert_counts(alert_rows: DataFrame) -> DataFrame:
    """Alert rows per city and level, with the first and last alert time."""
    return alert_rows.groupBy("city", "alert_level").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_alerts"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))


def hourly_city_summary(enriched: DataFrame) -> DataFrame:
    """Per city and UTC hour: count, temperature range and mean, peaks, worst level."""
    return enriched.groupBy("city", utc_hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.avg("temperature_c").alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.max("wind_speed_kmh").alias("max_wind_kmh"),
        F.max("precipitation_mm").alias("max_precip_mm"),
        level_of_rank(F.max(level_rank(F.col("alert_level")))).alias("worst_level"))


def top_message_cities(observations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most records; ties by city in code point order.

    ``orderBy().limit()`` plans as a map-side top-k, so only ``k`` rows per
    task reach the final ranking.
    """
    counts = observations.groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    top = counts.orderBy(F.col("n_records").desc(), F.col("city")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col("city")))
    return top.select(rank.cast("int").alias("rank"), "city", "n_records")


def approx_distinct_cities(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct city texts (mergeable sketches)."""
    return observations.agg(F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities"))


def approx_temperature_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact count and approximate p50, p90, p99 of temperature.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the count.
    """
    values = observations.where(F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("n_values"),
                                      q.alias("_q")) \
        .select("city", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def values_at(weighted: DataFrame, key: str, value: str, width: float, ranks: dict[str, Column]) -> DataFrame:
    """Per ``key``, the number of values (n_values) and those at the given ranks, exactly.

    ``weighted`` holds distinct values with their counts ``n``. A rank is an
    expression over ``_total``, the key's number of values. Values are summed up
    in ranges of ``width`` first, so no key's values meet in one window.
    """
    ranged = weighted.withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy(key, "_range").agg(F.sum("n").alias("_n"))
              .withColumns({"_before": F.coalesce(F.sum("_n").over(before), F.lit(0)),
                            "_total": F.sum("_n").over(Window.partitionBy(key))}))

    def holds(rank: Column, start: Column, n: Column) -> Column:
        return (start < rank) & (start + n >= rank)

    wanted = ranges.where(reduce(or_, [holds(r, F.col("_before"), F.col("_n")) for r in ranks.values()])).drop("_n")
    within = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.sum("n").over(within) - F.col("n")
    return (ranged.join(wanted, [key, "_range"]).withColumn("_start", start).groupBy(key)
            .agg(F.max("_total").alias("n_values"),
                 *[F.max(F.when(holds(r, F.col("_start"), F.col("n")), F.col(value))).alias(name) for name, r in ranks.items()]))


def _median(weighted: DataFrame, value: str, name: str) -> DataFrame:
    """(city, name): the mean of the two middle values, from distinct values with counts."""
    total = F.col("_total")
    middle = values_at(weighted, "city", value, 1.0, {"_low": F.floor((total + 1) / 2), "_high": F.floor(total / 2) + 1})
    return middle.select("city", ((F.col("_low") + F.col("_high")) / 2).alias(name))


def reading_anomalies(observations: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Temperatures more than ``threshold`` MADs from their city's median.

    Both medians are exact and come from the counts of each city's distinct
    values; only the small result is joined to the readings.
    """
    values = reuse(observations.where(F.col("temperature_c").isNotNull())
                   .select("partition", "seq", "city", "timestamp", "temperature_c"))
    counts = reuse(values.groupBy("city", "temperature_c").agg(F.count(F.lit(1)).alias("n")))
    medians = reuse(_median(counts, "temperature_c", "city_median"))
    distances = (counts.join(medians, "city")
                 .groupBy("city", "city_median", F.abs(F.col("temperature_c") - F.col("city_median")).alias("_far"))
                 .agg(F.sum("n").alias("n")))
    # One row per city; a table of its own lets Spark split a hot city's readings in the join.
    limits = reuse(_median(distances, "_far", "city_mad").join(medians, "city").where("city_mad > 0"))
    far = F.abs(F.col("temperature_c") - F.col("city_median")) > F.lit(threshold) * F.col("city_mad")
    return values.join(limits, "city").where(far).select(
        "partition", "seq", "city", "timestamp", "temperature_c", "city_median", "city_mad")


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Records sent more than once: same key and value bytes at other offsets.

    Values are compared by SHA-256 digest and length, so the shuffles carry a
    fixed-size fingerprint instead of the payload. Copies landed twice at one
    offset count once.
    """
    narrow = messages.where(F.col("value").isNotNull()).select(
        *RECORD_KEY, "key", F.sha2("value", 256).alias("_digest"),
        F.length("value").cast("bigint").alias("value_bytes"))
    records = narrow.distinct()
    groups = records.groupBy("key", "_digest", "value_bytes").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_copies"),
        F.min(F.struct("partition", "offset")).alias("_first"))
    return groups.where(F.col("n_copies") >= 2).select(
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "value_bytes", "n_copies",
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"))


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim white space and apply Unicode case folding (``ß`` -> ``ss``)."""
    return names.str.strip().str.casefold()


def unknown_cities(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Reported city names that match no catalog city, with the likely match.

    Folding runs on distinct names only (the catalog and the unmatched names),
    not per record.
    """
    reported = observations.groupBy("city").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
    catalog = stations.select("city").distinct()
    unknown = reported.join(catalog, "city", "left_anti")
    folded_catalog = (catalog.withColumn("_key", fold_name("city"))
                      .groupBy("_key").agg(F.min("city").alias("catalog_city")))
    return (unknown.withColumn("_key", fold_name("city"))
                   .join(folded_catalog, "_key", "left")
                   .select("city", "n_records", "catalog_city"))


def station_staleness(observations: DataFrame, stations: DataFrame, as_of_col,
                      limit_hours: float = 3.0) -> DataFrame:
    """Stations whose newest observation is older than ``as_of - limit`` or missing."""
    newest = observations.groupBy("city").agg(F.max("timestamp").alias("last_timestamp"))
    limit = as_of_col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(limit_hours * 3600.0))
    joined = stations.select("station_id", "city").join(newest, "city", "left")
    stale = F.col("last_timestamp").isNull() | (F.col("last_timestamp") < limit)
    return joined.select("station_id", "city", "last_timestamp", stale.alias("is_stale"))


def observation_gaps(observations: DataFrame, limit_minutes: float = 30.0, bucket_hours: int = 6) -> DataFrame:
    """Silences in each city's feed: consecutive observation times more than
    ``limit_minutes`` apart.

    The scan runs over the city's distinct observation times, bucketed by
    time, so a city that reports every minute is never one window.
    """
    from weatherline.operators.forecast import with_lags
    stamps = observations.select("city", F.unix_micros("timestamp").alias("_t")).distinct()
    bucket = F.floor(F.col("_t") / F.lit(3600 * 1_000_000 * bucket_hours)).cast("bigint")
    lagged = with_lags(stamps, "city", ["_t"], "_t", 1, bucket)
    gap = (F.col("_t") - F.col("lag1")) / F.lit(60_000_000.0)
    return lagged.where(F.col("lag1").isNotNull() & (gap > F.lit(limit_minutes))).select(
        "city", F.timestamp_micros("lag1").alias("gap_start"), F.timestamp_micros("_t").alias("gap_end"),
        gap.alias("gap_minutes"))


def rejects_by_reason_hourly(parsed: DataFrame) -> DataFrame:
    """Rejected records per reason and send hour (the message time), each record once."""
    rejects = (parsed.where(F.col("reason").isNotNull())
               .select(*RECORD_KEY, "reason", utc_hour_start(F.col("timestamp")).alias("hour"))
               .distinct())
    return rejects.groupBy("reason", "hour").agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
