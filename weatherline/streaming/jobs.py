"""Streaming jobs over the landed topic of a folder.

Each job reads ``messages`` as a stream, runs to the end of what is landed
(``availableNow``) with its checkpoint and outputs in a fresh folder under the
shared checkpoint root, and returns what a reader gets from the outputs. In
production the same functions run with a processing-time trigger against
Kafka (:func:`weatherline.streaming.consumer.message_stream`).
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.functions.conditions import level_of_rank, level_rank
from weatherline.functions.timefmt import utc_date
from weatherline.operators.decode import parse_records
from weatherline.operators.enrich import enrich
from weatherline.plans import store as tables
from weatherline.plans.jobs import publish_poll
from weatherline.plans.reports import AS_OF
from weatherline.plans.views import RETENTION_HOURS
from weatherline.schemas import ALERT_SCHEMA, DECODED_COLUMNS, HISTORY_SCHEMA, SNAPSHOT_SCHEMA, STORED_COLUMNS
from weatherline.session import scratch_path, stored
from weatherline.sources.landed import read_messages, read_responses, read_stations
from weatherline.streaming.consumer import first_start, message_stream, run_until_caught_up, start_consumer

HOURLY_WATERMARK = "48 hours"


def consume(spark: SparkSession, folder: str, name: str, outputs=tables.ALL_OUTPUTS, as_of=AS_OF,
            starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
            root: str | None = None, retention_hours: float | None = RETENTION_HOURS) -> tables.TableStore:
    """Run the consumer over the landed topic until caught up; returns its tables."""
    root = root or scratch_path(spark, name)
    store = tables.TableStore(f"{root}/tables")
    stream = message_stream(spark, folder, max_files_per_trigger=max_files_per_trigger,
                            starting_offsets=starting_offsets,
                            landed_since=first_start(spark, root) if starting_offsets == "latest" else None)
    query = start_consumer(stream, store, f"{root}/checkpoint", trigger="availableNow", as_of=as_of,
                           retention_hours=retention_hours, outputs=outputs)
    run_until_caught_up(query)
    return store


def stream_to_tables(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Consumer job; returns the snapshot it leaves (history, alerts, rejects too)."""
    store = consume(spark, folder, "consumer", as_of=as_of)
    return tables.read_snapshot(spark, store, tables.published_batch(spark, store))


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Decode and enrich continuously; returns every enriched record once."""
    store = consume(spark, folder, "enrich", outputs=("enriched", "rejects"))
    return tables.read_enriched(spark, store, tables.published_batch(spark, store))


def stream_resume(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """History after a consumer was stopped at work and started again from its checkpoint.

    The first run takes one landed file per micro-batch and is stopped as soon as
    one has begun, wherever it is then; a batch cut off half-way is run again and
    rewrites only its own partitions. All that landed since then is one more batch,
    so catching up does not take longer for many small files.
    """
    root = scratch_path(spark, "resume")
    store = tables.TableStore(f"{root}/tables")
    first = start_consumer(message_stream(spark, folder, max_files_per_trigger=1), store, f"{root}/checkpoint",
                           trigger="availableNow", as_of=as_of, begun=(begun := Event()))
    # Stopped while a batch's offsets are written to the checkpoint, it can't be resumed.
    while first.isActive and not begun.wait(0.1):
        pass
    first.stop()
    consume(spark, folder, "resume", as_of=as_of, root=root)
    return tables.read_history(spark, store, tables.published_batch(spark, store))


def store_upkeep(spark: SparkSession, folder: str, as_of=AS_OF, hours: float = RETENTION_HOURS) -> DataFrame:
    """Fill a store in several micro-batches, then take expired rows and replaced snapshots off its disk.

    Returns, for each table and UTC date, the rows that its data files hold
    afterwards and how many have expired.
    """
    root = scratch_path(spark, "upkeep")
    messages, offset = read_messages(spark, folder), F.col("offset")
    quarters = sorted(set(messages.agg(F.percentile_approx("offset", [0.25, 0.5, 0.75], 1000)).first()[0] or []))
    # The topic lands a quarter at a time, in its order and in as many files as it was read in splits.
    for after, last in zip([None, *quarters], [*quarters, None]):
        part = messages if after is None else messages.where(offset > after)
        (part if last is None else part.where(offset <= last)).write.mode("append").parquet(f"{root}/messages.parquet")
        store = consume(spark, root, "upkeep", as_of=as_of, root=root, retention_hours=None)
    batch = tables.published_batch(spark, store)
    snapshot = tables.read_snapshot(spark, store, batch)
    # Counted before upkeep replaces the files.
    before = stored(_daily("weather_history", tables.read_history(spark, store, batch))
                    .unionByName(_daily("weather_alerts", tables.read_alerts(spark, store, batch))), "rows-before")
    tables.upkeep(spark, store, as_of, hours)

    def on_disk(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{store.root}/{name}")

    after = (_daily("weather_history", on_disk("history", HISTORY_SCHEMA))
             .unionByName(_daily("weather_alerts", on_disk("alerts", ALERT_SCHEMA))).withColumnRenamed("n_rows", "n_kept"))
    kept = F.coalesce("n_kept", F.lit(0))
    current = _daily("current_weather", on_disk("snapshot", SNAPSHOT_SCHEMA)).withColumnRenamed("n_rows", "n_kept")
    dates = _daily("current_weather", snapshot).select("table_name", "event_date")
    return (before.join(after, ["table_name", "event_date"], "left")
            .select("table_name", "event_date", kept.alias("n_kept"), (F.col("n_rows") - kept).alias("n_expired"))
            .unionByName(dates.join(current, ["table_name", "event_date"], "left")
                         .select("table_name", "event_date", kept.alias("n_kept"), F.lit(0).cast("bigint").alias("n_expired"))))


def _daily(name: str, rows: DataFrame) -> DataFrame:
    return (rows.groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "event_date", "n_rows"))


def polls_to_tables(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Publish the landed polls day by day, the consumer catching up after each day.

    Returns the snapshot after the last day, with the number of messages that
    the topic holds for each city.
    """
    root = scratch_path(spark, "polls")
    polls, stations = read_responses(spark, folder), read_stations(spark, folder)
    day = F.date_trunc("day", F.col("requested_at"))
    store = None
    for row in polls.select(day.alias("day")).distinct().orderBy("day").collect():  # one row per day
        publish_poll(spark, polls.where(day == F.lit(row["day"])), stations, root)
        store = consume(spark, root, "polls", as_of=as_of, root=root)
    if store is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).select(*STORED_COLUMNS, F.lit(0).cast("bigint").alias("n_messages"))
    counts = (read_messages(spark, root).groupBy(F.col("key").cast("string").alias("city"))
              .agg(F.count(F.lit(1)).alias("n_messages")))
    snapshot = tables.read_snapshot(spark, store, tables.published_batch(spark, store))
    return snapshot.join(counts, "city").select(*STORED_COLUMNS, "n_messages")


def message_source(spark: SparkSession, folder: str, starting_offsets: str = "earliest") -> DataFrame:
    """The topic read as a stream: each record once, columns unchanged."""
    store = consume(spark, folder, "source", outputs=("landed",), starting_offsets=starting_offsets)
    return tables.read_landed(spark, store, tables.published_batch(spark, store))


def _enriched_stream(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parse_records(message_stream(spark, folder))
    decoded = parsed.where(F.col("reason").isNull()).select(
        "partition", *[F.col(f"obs_{c}").alias(c) for c in DECODED_COLUMNS if c != "partition"])
    return enrich(decoded)


def alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Level changes per city, from the levels that the stream stores.

    The bucketed per-city scan derives the changes when they are read, so late
    records take their place and no city's records are gathered into one group.
    """
    store = consume(spark, folder, "transitions", outputs=("transitions",))
    return tables.read_transitions(spark, store, tables.published_batch(spark, store))


def hourly_summary_stream(enriched_stream: DataFrame, watermark: str = HOURLY_WATERMARK) -> DataFrame:
    """Per city and event-time hour, emitted once the watermark passes the hour.

    Copies of a record are dropped within the watermark; readings later than
    the watermark are past their window and are not counted.
    """
    rows = (enriched_stream.withWatermark("timestamp", watermark)
            .dropDuplicatesWithinWatermark(["partition", "seq"]))
    return rows.groupBy(F.window("timestamp", "1 hour").alias("w"), "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.avg("temperature_c").alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.max("wind_speed_kmh").alias("max_wind_kmh"),
        F.max("precipitation_mm").alias("max_precip_mm"),
        level_of_rank(F.max(level_rank(F.col("alert_level")))).alias("worst_level"),
    ).select("city", F.col("w.start").alias("hour"), "n_records", "avg_temp_c", "min_temp_c",
             "max_temp_c", "max_wind_kmh", "max_precip_mm", "worst_level")


def stream_hourly_summary(spark: SparkSession, folder: str, watermark: str = HOURLY_WATERMARK) -> DataFrame:
    """Closed hourly windows per city from the streaming job."""
    root = scratch_path(spark, "hourly")
    out = hourly_summary_stream(_enriched_stream(spark, folder), watermark)
    query = (out.writeStream.format("parquet").option("path", f"{root}/out")
             .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/out")
