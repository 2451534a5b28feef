"""Jobs that write tables: producer poll, message sink, consumer tables, refresh.

Every job writes under a fresh folder inside the shared checkpoint root
(``spark.checkpoint.dir``) and returns what a reader gets back from the
written tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weatherline.functions.timefmt import utc_date
from weatherline.operators import archive, maps, responses
from weatherline.operators import forecast as forecast_ops
from weatherline.operators.decode import decode_messages, parse_records
from weatherline.operators.encode import (
    encode_observations, message_key, read_message_files, to_message_rows, write_message_files,
)
from weatherline.operators.enrich import enrich
from weatherline.operators.latest import latest_per_city
from weatherline.plans import store as tables
from weatherline.plans import views
from weatherline.plans.reports import AS_OF
from weatherline.schemas import OBSERVATION_FIELDS, STORED_COLUMNS
from weatherline.session import reuse, scratch_path
from weatherline.sources.api import fetch_current_conditions, offline_transport
from weatherline.sources.landed import read_messages, read_responses, read_stations

TOPIC = "wx-observations"
TOPIC_PARTITIONS = 48
# Split instant of the two-batch snapshot merge (message send time, UTC).
UPSERT_SPLIT = "2026-03-05 00:00:00"


# --- producer ---------------------------------------------------------------

def _next_offsets(spark: SparkSession, rows: DataFrame, topic_path: str) -> DataFrame:
    """``rows`` with ``_offset``: the next free offsets of their topic partition, in poll order.

    Rows are counted by hour of request first, so that a busy partition is
    numbered hour by hour and not in one window.
    """
    try:
        last = read_message_files(spark, topic_path).groupBy("partition").agg(F.max("offset").alias("_last"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        last = spark.createDataFrame([], "partition INT, _last BIGINT")
    rows = rows.withColumn("_hour", F.floor(F.unix_micros("timestamp") / F.lit(3600 * 1_000_000)))
    before = Window.partitionBy("_partition").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row per topic partition, and per partition and hour.
    starts = (rows.groupBy("_partition", "_hour").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .join(last.withColumnRenamed("partition", "_partition"), "_partition", "left")
              .select("_partition", "_hour", (F.col("_start") + F.coalesce("_last", F.lit(-1))).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_partition", "_hour").orderBy("timestamp", "request_id", "position"))
    return rows.join(starts, ["_partition", "_hour"]).withColumn("_offset", F.col("_start") + place)


def publish_poll(spark: SparkSession, responses_df: DataFrame, stations: DataFrame,
                 out_root: str, topic: str = TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Turn landed responses into one keyed message per station of each good request.

    Failed requests are recorded under ``failures/`` and publish nothing. The
    messages are added to the landed topic ``messages.parquet``, which keeps
    those of earlier polls: records with the same key go to the same partition
    (a hash of the key) and take its next offsets. Returns the published
    observations with ``key_text``.
    """
    path = f"{out_root}/messages.parquet"
    failures = responses.fetch_failures(responses_df)
    failures.write.mode("append").parquet(f"{out_root}/failures")
    rows = responses.response_flatten(responses_df, stations)
    key = message_key(F.col("city"))
    partition = F.pmod(F.coalesce(F.xxhash64(key), F.lit(0)), F.lit(partitions)).cast("int")
    placed = _next_offsets(spark, rows.withColumn("_partition", partition), path)
    write_message_files(to_message_rows(encode_observations(placed, ("_partition", "_offset")), topic,
                                        "_partition", "_offset"), path)
    return rows.select("request_id", "position", key.alias("key_text"), *OBSERVATION_FIELDS)


def poll_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Producer job over the landed responses of ``folder``; returns the published rows."""
    out = scratch_path(spark, "poll")
    return publish_poll(spark, read_responses(spark, folder), read_stations(spark, folder), out)


def api_fetch(spark: SparkSession, folder: str, url: str = "http://localhost.invalid/v1/forecast",
              transport=offline_transport, poll_id: int = 0) -> DataFrame:
    """Poll the API for every request batch of the catalog and land the bodies.

    Give each poll a ``poll_id`` of its own, so that request ids don't repeat.

    By default the transport is offline, so every request lands as a failure
    with its error text; give ``http_transport`` and the service URL to poll.
    """
    out = scratch_path(spark, "fetch")
    requests = responses.request_batches(read_stations(spark, folder))
    landed = fetch_current_conditions(requests, url, transport, poll_id=poll_id)
    landed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def message_sink(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Write every accepted observation as a keyed message, then read them back."""
    out = scratch_path(spark, "sink")
    encoded = encode_observations(decode_messages(read_messages(spark, folder)))
    write_message_files(to_message_rows(encoded, topic), out)
    landed = read_message_files(spark, out)
    read = parse_records(landed).where(F.col("reason").isNull())
    return read.select("partition", F.col("obs_seq").alias("seq"), F.col("key").cast("string").alias("key_text"),
                       *[F.col(f"obs_{c}").alias(c) for c in OBSERVATION_FIELDS])


# --- consumer tables --------------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> tables.TableStore:
    return tables.TableStore(scratch_path(spark, name))


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """All records appended as batch 0 to an empty history; no purge."""
    st = _fresh_store(spark, "history")
    tables.apply_batch(spark, st, read_messages(spark, folder), 0, outputs=("history",),
                       retention_hours=None)
    return tables.read_history(spark, st, tables.published_batch(spark, st), apply_retention=False)


def alerts_append(spark: SparkSession, folder: str) -> DataFrame:
    """All non-normal records appended as batch 0 to an empty alerts table; no purge."""
    st = _fresh_store(spark, "alerts")
    tables.apply_batch(spark, st, read_messages(spark, folder), 0, outputs=("alerts",),
                       retention_hours=None)
    return tables.read_alerts(spark, st, tables.published_batch(spark, st), apply_retention=False)


def retention_purge(spark: SparkSession, folder: str, as_of=AS_OF,
                    hours: float = views.RETENTION_HOURS) -> DataFrame:
    """History after upkeep at ``as_of``: rows older than the span are gone from the files."""
    st = _fresh_store(spark, "purge")
    tables.apply_batch(spark, st, read_messages(spark, folder), 0, outputs=("history", "alerts"),
                       retention_hours=None)
    tables.upkeep(spark, st, as_of, hours)
    return tables.read_history(spark, st, tables.published_batch(spark, st))


def batch_backfill(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Rebuild all tables from the whole topic in one batch; returns the history."""
    st = _fresh_store(spark, "backfill")
    batch = tables.backfill(spark, st, read_messages(spark, folder), as_of=as_of)
    return tables.read_history(spark, st, batch)


def current_upsert(spark: SparkSession, folder: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Snapshot after merging the later half of the topic into the earlier one.

    The topic is split by message send time; each half's snapshot version is
    written whole, and the second is the merge of the first with the later
    records (last arrival wins, absent cities kept).
    """
    st = _fresh_store(spark, "upsert")
    messages = read_messages(spark, folder)
    at = views.as_of_column(split)
    first = enrich(decode_messages(messages.where(F.col("timestamp") < at)))
    second = enrich(decode_messages(messages.where(F.col("timestamp") >= at)))
    tables.write_snapshot(st, latest_per_city(first), 1)
    old = tables.read_snapshot(spark, st, 1)
    tables.write_snapshot(st, tables.merge_snapshot(old, second), 2)
    return tables.read_snapshot(spark, st, 2)


def refresh_panels(spark: SparkSession, st: tables.TableStore, as_of=None, cities=None, hours: float = 6,
                   use_fahrenheit: bool = False) -> DataFrame:
    """One refresh over the tables of an existing store: every panel row as (panel, JSON row).

    The published batch is resolved once, and every panel is read from that
    batch, whatever the consumer adds meanwhile.
    """
    batch = tables.published_batch(spark, st)
    snapshot = tables.read_snapshot(spark, st, batch)
    history = tables.read_history(spark, st, batch)
    alerts = tables.read_alerts(spark, st, batch)
    window = views.history_window(history, as_of, hours, cities)
    panels = {
        "current_weather": views.current_weather(snapshot, cities),
        "kpi_cards": views.kpi_cards(views.kpi_summary(snapshot, history, as_of), use_fahrenheit),
        "temperature_series": views.temperature_series(window, use_fahrenheit),
        "wind_series": views.wind_series(window, use_fahrenheit),
        "comparison": views.comparison_unpivot(snapshot, cities, use_fahrenheit),
        "map_points": views.map_points(snapshot, cities),
        "alert_feed": views.alert_feed(views.active_alerts(alerts, as_of, cities)),
    }
    out = None
    for name, df in panels.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def dashboard_refresh(spark: SparkSession, folder: str, as_of=AS_OF, cities=None, hours: float = 6,
                      use_fahrenheit: bool = False) -> DataFrame:
    """Fill a new store from the landed topic and refresh the dashboard from it."""
    st = _fresh_store(spark, "dashboard")
    tables.backfill(spark, st, read_messages(spark, folder), as_of=as_of)
    return refresh_panels(spark, st, as_of, cities, hours, use_fahrenheit)


def _named_tables(spark: SparkSession, store: tables.TableStore) -> dict[str, DataFrame]:
    """The three tables of a store by name, with the columns that readers see."""
    batch = tables.published_batch(spark, store)
    return {
        "current_weather": tables.read_snapshot(spark, store, batch).select(*STORED_COLUMNS),
        "weather_history": tables.read_history(spark, store, batch).select("id", *STORED_COLUMNS),
        "weather_alerts": tables.read_alerts(spark, store, batch).select("id", "city", "timestamp", "alert_level", "alert_message"),
    }


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_init(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Create the tables of a new store, fill them from the topic and create them again.

    Returns one row per table and column, with the column's type and the
    table's number of rows: the second creation changes neither.
    """
    st = _fresh_store(spark, "init")
    tables.init_tables(spark, st)
    tables.backfill(spark, st, read_messages(spark, folder), as_of=as_of)
    tables.init_tables(spark, st)

    def described(name: str, table: DataFrame) -> DataFrame:
        columns = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"))
                            for i, f in enumerate(table.schema.fields, 1)])
        return (table.agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("table_name"), F.inline(columns), "n_rows")
                .select("table_name", "position", "column_name", "data_type", "n_rows"))

    return _stacked([described(*item) for item in _named_tables(spark, st).items()])


def table_scan(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Read the tables by name from a filled store and from one that was never created."""
    filled = _fresh_store(spark, "filled")
    tables.backfill(spark, filled, read_messages(spark, folder), as_of=as_of)
    stores = {"filled": filled, "absent": _fresh_store(spark, "absent")}
    return _stacked([
        table.agg(F.count(F.lit(1)).alias("n_rows"), F.max("timestamp").alias("newest_timestamp"))
        .select(F.lit(store).alias("store"), F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("n_columns"),
                "n_rows", "newest_timestamp")
        for store, st in stores.items() for name, table in _named_tables(spark, st).items()])


# --- archive ----------------------------------------------------------------

def update_archive(messages: DataFrame, stations: DataFrame, root: str, since: str | None = None) -> None:
    """Write the archive under ``root``, divided by UTC date; records without a station go to a side table.

    With ``since``, only the dates of records sent from then on are written
    again, from all records of those dates. Running it again changes nothing.
    """
    records = reuse(archive.with_station(archive.sent_records(messages), stations).withColumn("event_date", utc_date(F.col("timestamp"))))
    if since is not None:
        dates = records.where(F.col("sent") >= views.as_of_column(since)).select("event_date").distinct()
        records = records.join(F.broadcast(dates), "event_date", "left_semi")  # one row per day
    tables_by_name = {
        "observations": archive.archive_rows(records).withColumn("event_date", utc_date(F.col("timestamp"))),
        "without_station": records.where("station IS NULL").drop("station"),
    }
    for name, rows in tables_by_name.items():
        (rows.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date").parquet(f"{root}/{name}"))


def observation_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole topic by station and return the archive."""
    root = scratch_path(spark, "archive")
    update_archive(read_messages(spark, folder), read_stations(spark, folder), root)
    return spark.read.schema(archive.ARCHIVE_SCHEMA).parquet(f"{root}/observations").drop("event_date")


def temperature_map(spark: SparkSession, folder: str, reach_km: float = 1000.0) -> DataFrame:
    """Archive the whole topic and map its hourly temperatures on a grid of five degrees."""
    return maps.temperature_map(observation_archive(spark, folder), read_stations(spark, folder), reach_km)


# --- learned job ------------------------------------------------------------

def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-reading temperature forecast per city, trained before the split instant."""
    observations = decode_messages(read_messages(spark, folder), ["city", "timestamp", "temperature_c"])
    return forecast_ops.forecast_next_temperature(observations)

