"""Reading the landed tables: station catalog, poll responses, topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("stations", "api_responses", "messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """One landed table of ``folder`` (a Parquet file or folder named ``name.parquet``).

    A landing made of few large row groups scans as fewer tasks than the
    cluster has cores, which would leave the per-row work (JSON parsing) on
    a handful of cores. With ``spread``, such a scan is redistributed
    round-robin to the default parallelism; a landing with enough splits is
    left as it is, so large inputs pay no extra shuffle.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread_over_cores(df) if spread else df


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions.

    Inputs with at least as many partitions as cores are returned unchanged,
    so only small or single-split inputs pay the extra exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations", spread=False)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def station_catalog(stations: DataFrame) -> DataFrame:
    """The station list in its explicit order: ``position`` is the rank by id.

    Ranking goes through value buckets of ``station_id`` (see
    :func:`weatherline.operators.ranking.ordinal_rank`), so even a very large
    catalog is never ranked in a single task.
    """
    from weatherline.operators.ranking import ordinal_rank
    ranked = ordinal_rank(stations.select("station_id", "city", "country", "latitude", "longitude"),
                          "station_id", "position")
    return ranked.select("position", "station_id", "city", "country", "latitude", "longitude")
