"""Ranks and per-key picks that stay distributed.

``ordinal_rank`` numbers rows 1..n by a unique integral column without a
global single-partition window: rows are bucketed by value, each bucket is
ranked on its own, and bucket offsets come from a running sum over the (small)
per-bucket counts.

``last_per_key`` keeps one row per key. It is written as ``row_number() == 1``
so that Spark plans a partial ``WindowGroupLimit`` before the shuffle: each map
task keeps only its best row per key, and a hot key reaches the exchange as one
row per task rather than as all of its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ordinal_rank(df: DataFrame, order_col: str, rank_col: str = "position",
                 bucket_width: int = 4096) -> DataFrame:
    """Add ``rank_col`` = 1-based rank of ``order_col`` (unique, integral, not NULL)."""
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running total over buckets is a small window.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    ranked = with_bucket.withColumn("_local", local)
    return (ranked.join(offsets, "_bucket")
                  .withColumn(rank_col, (F.col("_base") + F.col("_local")).cast("bigint"))
                  .drop("_bucket", "_base", "_local"))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (give descending columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
