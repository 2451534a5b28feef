"""Observations to keyed JSON messages, and the message sink.

The key is the city text (NULL for an empty city); the value is a JSON object
with the 13 observation fields, NULLs written as ``null`` rather than left
out, and the timestamp as ISO-8601 UTC text with six fraction digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.functions.timefmt import iso_timestamp
from weatherline.schemas import MEASURES, MESSAGE_SCHEMA

_JSON = {"ignoreNullFields": "false"}


def message_key(city) -> F.Column:
    return F.when(city != F.lit(""), city)


def message_value(df: DataFrame) -> F.Column:
    fields = [F.col(c) for c in ["city", "country", "latitude", "longitude"]]
    fields.append(iso_timestamp(F.col("timestamp")).alias("timestamp"))
    fields += [F.col(c) for c in MEASURES]
    return F.to_json(F.struct(*fields), _JSON)


def encode_observations(observations: DataFrame, position_cols=("partition", "seq")) -> DataFrame:
    """Position columns, ``key_text`` and ``value_text`` for each observation."""
    return observations.select(*position_cols, message_key(F.col("city")).alias("key_text"),
                               message_value(observations).alias("value_text"))


def to_message_rows(encoded: DataFrame, topic: str, partition_col: str = "partition",
                    offset_col: str = "seq") -> DataFrame:
    """Encoded rows in the message source's seven columns (for a file sink)."""
    return encoded.select(
        F.encode("key_text", "UTF-8").alias("key"),
        F.encode("value_text", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col(partition_col).cast("int").alias("partition"),
        F.col(offset_col).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_message_files(messages: DataFrame, path: str) -> None:
    """Add messages to a landed topic, as Parquet with the source's columns.

    The write job commits only when every task has written its file, which is
    the flush: once it returns, a reader of ``path`` sees every message.
    """
    messages.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def publish_to_kafka(encoded: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyed messages to Kafka; the batch write returns after the flush."""
    (encoded.select(F.encode("key_text", "UTF-8").alias("key"), F.encode("value_text", "UTF-8").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save())


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)

