"""Structured Streaming consumer: topic -> decode -> enrich -> tables.

The source is the observation topic (Kafka) or its landed files with the same
columns. Each micro-batch goes through :func:`weatherline.plans.store.apply_batch`
inside ``foreachBatch``: rejects, history, alerts, snapshot, then the commit.
Progress is checkpointed by Spark; a batch that is re-run after a failure
rewrites only its own partitions, and one that was already committed is
skipped, so a restart from the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weatherline.plans.store import ALL_OUTPUTS, TableStore, apply_batch
from weatherline.plans.views import RETENTION_HOURS
from weatherline.schemas import MESSAGE_SCHEMA

DEFAULT_TRIGGER = "30 seconds"
DEFAULT_TOPIC = "wx-observations"


def first_start(spark: SparkSession, root: str) -> datetime:
    """When a consumer with its state under ``root`` first started; a restart gets the same instant."""
    spark.range(1).select(F.current_timestamp().alias("at")).write.mode("ignore").parquet(f"{root}/first-start")
    return spark.read.parquet(f"{root}/first-start").agg(F.min("at")).first()[0]


def message_stream(spark: SparkSession, folder: str | None = None, table: str = "messages.parquet",
                   bootstrap_servers: str | None = None, topic: str = DEFAULT_TOPIC,
                   starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                   max_offsets_per_trigger: int | None = None, landed_since: datetime | None = None) -> DataFrame:
    """The topic as a streaming DataFrame with the source's seven columns.

    With ``bootstrap_servers`` it reads Kafka (missing offsets are tolerated);
    otherwise it reads landed Parquet with the same columns: ``table`` in
    ``folder``, one file or a folder of part files. Starting at the latest
    offsets means, for files, to take those that landed from ``landed_since`` on
    (see :func:`first_start`). Nothing is parsed here.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if folder is None:
        raise ValueError("give a folder of landed files or Kafka bootstrap servers")
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The pattern matches the table itself, whether it is a file or a folder.
    rows = reader.parquet(f"{folder.rstrip('/')}/{table}*")
    if starting_offsets == "latest":
        if landed_since is None:
            raise ValueError("files need landed_since to start at the latest offsets")
        rows = rows.where(F.col("_metadata.file_modification_time") >= F.lit(landed_since))
    return rows


def _trigger(trigger: str | None) -> dict:
    if trigger in (None, "availableNow"):
        return {"availableNow": True}
    return {"processingTime": trigger}


def start_consumer(stream: DataFrame, store: TableStore, checkpoint: str,
                   trigger: str | None = DEFAULT_TRIGGER, as_of=None,
                   retention_hours: float = RETENTION_HOURS,
                   outputs: tuple[str, ...] = ALL_OUTPUTS, begun: Event | None = None) -> StreamingQuery:
    """Start the consumer; each micro-batch is applied to ``store``.

    ``trigger`` is a processing-time interval such as ``"30 seconds"``, or
    ``"availableNow"`` to process what exists and stop. ``as_of`` fixes the
    retention clock (default: the time each batch runs). ``begun`` is set once a
    batch has begun; its offsets are in the checkpoint by then.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if begun is not None:
            begun.set()
        apply_batch(batch.sparkSession, store, batch, batch_id,
                    as_of=as_of, retention_hours=retention_hours, outputs=outputs)

    return (stream.writeStream.foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint)
                  .trigger(**_trigger(trigger))
                  .start())


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an ``availableNow`` query has processed everything."""
    if query.awaitTermination(timeout_s) is False:
        raise TimeoutError(f"the stream had not caught up after {timeout_s} seconds")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
