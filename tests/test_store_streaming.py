"""Consumer tables and streaming jobs: laws of batching, replay and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weatherline.operators import sequences
from weatherline.operators.decode import decode_messages
from weatherline.operators.enrich import enrich
from weatherline.operators.latest import latest_per_city
from weatherline.plans import jobs, reports
from weatherline.plans import store as tables
from weatherline.plans import views
from weatherline.schemas import MESSAGE_SCHEMA, SNAPSHOT_COLUMNS
from weatherline.session import scratch_path
from weatherline.sources.landed import read_messages
from weatherline.streaming import consumer
from weatherline.streaming import jobs as stream_jobs
from weatherline.streaming.consumer import run_until_caught_up, start_consumer

AS_OF = "2026-03-08 18:00:00"


def _state(spark, store):
    batch = tables.published_batch(spark, store)
    key = ["partition", "seq"]
    history = sorted(tuple(r) for r in tables.read_history(spark, store, batch).collect())
    alerts = sorted(tuple(r) for r in tables.read_alerts(spark, store, batch).collect())
    snapshot = sorted(tuple(r) for r in tables.read_snapshot(spark, store, batch).orderBy(*key).collect())
    rejects = sorted(tuple(r) for r in tables.read_rejects(spark, store, batch).collect())
    return history, alerts, snapshot, rejects


def _land_split(spark, folder, out, parts, by="partition"):
    """Copy the landed topic into ``parts`` files, written one after another.

    ``by="partition"`` keeps each topic partition in one file; ``by="offset"``
    cuts every partition into consecutive offset ranges, one per file.
    """
    messages = read_messages(spark, folder)
    if by == "partition":
        piece = F.col("partition") % parts
    else:
        rank = F.percent_rank().over(Window.partitionBy("partition").orderBy("offset"))
        piece = F.least(F.floor(rank * parts), F.lit(parts - 1))
    numbered = messages.withColumn("_piece", piece)
    for i in range(parts):
        path = f"{out}/part-{i:03d}"
        numbered.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("overwrite").parquet(path)
        # Distinct modification times give the file source its arrival order.
        stamp = time.time() + i
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(os.path.join(path, name), (stamp, stamp))
    return out


@pytest.fixture(scope="module")
def one_batch(spark, odd):
    store = tables.TableStore(scratch_path(spark, "one"))
    tables.backfill(spark, store, read_messages(spark, odd), as_of=AS_OF)
    return _state(spark, store)


@pytest.mark.parametrize("by", ["partition", "offset"])
def test_any_split_into_batches_gives_the_same_tables(spark, odd, one_batch, by):
    root = scratch_path(spark, f"split-{by}")
    landing = _land_split(spark, odd, f"{root}/landing", 3, by)
    store = tables.TableStore(f"{root}/tables")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(landing)
    query = start_consumer(stream, store, f"{root}/checkpoint", trigger="availableNow", as_of=AS_OF)
    run_until_caught_up(query)
    assert tables.published_batch(spark, store) == 2
    assert _state(spark, store) == one_batch


def test_replayed_batch_changes_nothing(spark, odd, one_batch):
    store = tables.TableStore(scratch_path(spark, "replay"))
    messages = read_messages(spark, odd)
    assert tables.apply_batch(spark, store, messages, 0, as_of=AS_OF)
    assert not tables.apply_batch(spark, store, messages, 0, as_of=AS_OF)
    # A re-landed copy of everything, as a new batch, adds nothing either.
    assert not tables.apply_batch(spark, store, messages, 1, as_of=AS_OF)
    assert _state(spark, store) == one_batch


def test_restart_after_failure_inside_a_batch(spark, odd, one_batch, monkeypatch):
    root = scratch_path(spark, "restart")
    landing = _land_split(spark, odd, f"{root}/landing", 3, "partition")
    store = tables.TableStore(f"{root}/tables")

    def stream():
        return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(landing)

    real = tables.upsert_snapshot

    def failing(spark_, store_, enriched, batch_id, previous):
        if batch_id == 1:
            raise RuntimeError("made-up failure after history and alerts were written")
        return real(spark_, store_, enriched, batch_id, previous)

    monkeypatch.setattr(tables, "upsert_snapshot", failing)
    query = start_consumer(stream(), store, f"{root}/checkpoint", trigger="availableNow", as_of=AS_OF)
    with pytest.raises(Exception):
        run_until_caught_up(query)
    # Readers still see batch 0 only.
    assert tables.published_batch(spark, store) == 0
    monkeypatch.setattr(tables, "upsert_snapshot", real)
    query = start_consumer(stream(), store, f"{root}/checkpoint", trigger="availableNow", as_of=AS_OF)
    run_until_caught_up(query)
    assert _state(spark, store) == one_batch


def test_purge_boundary_is_inclusive(spark):
    rows = [("X", dt.datetime(2026, 3, 7, 18)), ("Y", dt.datetime(2026, 3, 7, 17, 59, 59, 999999))]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp")
    assert [r.city for r in views.retained(df, AS_OF).collect()] == ["X"]


def test_snapshot_merge_rules(spark):
    from weatherline.schemas import SNAPSHOT_SCHEMA
    base = {c: None for c in SNAPSHOT_COLUMNS}

    def row(city, seq, ts, temp):
        return {**base, "partition": 0, "seq": seq, "city": city,
                "timestamp": dt.datetime(2026, 3, 1, ts), "temperature_c": temp, "alert_level": "normal"}

    old = spark.createDataFrame([row("A", 1, 5, 10.0), row("B", 2, 5, 11.0)], SNAPSHOT_SCHEMA)
    # A arrives twice in the batch; the later arrival has an older stamp and a NULL measure.
    batch = spark.createDataFrame([row("A", 3, 9, 12.0), row("A", 4, 1, None), row("C", 5, 5, 1.0)],
                                  SNAPSHOT_SCHEMA)
    merged = {r.city: (r.seq, r.temperature_c) for r in tables.merge_snapshot(old, batch).collect()}
    assert merged == {"A": (4, None), "B": (2, 11.0), "C": (5, 1.0)}


def test_empty_store_reads_typed_empty(spark):
    store = tables.TableStore(scratch_path(spark, "empty"))
    assert tables.published_batch(spark, store) is None
    assert tables.read_history(spark, store, None).count() == 0
    assert tables.read_snapshot(spark, store, None).columns == SNAPSHOT_COLUMNS


def test_streaming_jobs_match_batch(spark, odd):
    batch_enriched = enrich(decode_messages(read_messages(spark, odd)))
    want = {(r.partition, r.seq) for r in batch_enriched.select("partition", "seq").collect()}
    got = stream_jobs.stream_enrich(spark, odd)
    assert {(r.partition, r.seq) for r in got.collect()} == want and got.count() == len(want)
    transitions = {tuple(r) for r in sequences.alert_transitions(batch_enriched).collect()}
    assert {tuple(r) for r in stream_jobs.alert_transitions(spark, odd).collect()} == transitions
    snapshot = {tuple(r) for r in stream_jobs.stream_to_tables(spark, odd).collect()}
    assert snapshot == {tuple(r) for r in latest_per_city(batch_enriched).collect()}
    source = stream_jobs.message_source(spark, odd)
    assert source.count() == read_messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]).count()
    assert stream_jobs.message_source(spark, odd, starting_offsets="latest").count() == 0


def test_init_tables_is_repeatable_and_typed(spark):
    store = tables.TableStore(scratch_path(spark, "init"))
    tables.init_tables(spark, store)
    tables.init_tables(spark, store)
    assert tables.read_history(spark, store, 0, apply_retention=False).count() == 0
    assert tables.read_alerts(spark, store, 0, apply_retention=False).columns[0] == "id"
    assert tables.read_rejects(spark, store, 0).count() == 0


def test_readers_prune_date_partitions(spark, odd):
    store = tables.TableStore(scratch_path(spark, "prune"))
    tables.backfill(spark, store, read_messages(spark, odd), as_of=AS_OF)
    batch = tables.published_batch(spark, store)
    window = views.history_window(tables.read_history(spark, store, batch), AS_OF, 6)
    plan = window._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]")[0]
    assert "event_date" in filters and "batch_id" in filters
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


@pytest.mark.parametrize("by", ["partition", "offset"])
def test_streamed_transitions_ignore_batch_boundaries(spark, odd, by):
    want = {tuple(r) for r in sequences.alert_transitions(enrich(decode_messages(read_messages(spark, odd)))).collect()}
    root = scratch_path(spark, f"transitions-{by}")
    landing = _land_split(spark, odd, f"{root}/landing", 3, by)
    store = tables.TableStore(f"{root}/tables")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(landing)
    query = start_consumer(stream, store, f"{root}/checkpoint", trigger="availableNow", as_of=AS_OF,
                           outputs=("transitions",))
    run_until_caught_up(query)
    got = tables.read_transitions(spark, store, tables.published_batch(spark, store))
    assert {tuple(r) for r in got.collect()} == want


def test_streamed_hourly_summary_matches_batch_for_closed_hours(spark, odd):
    batch = {(r.city, r.hour): r for r in reports.hourly_city_summary(spark, odd).collect()}
    newest = max(hour for _, hour in batch)
    streamed = stream_jobs.stream_hourly_summary(spark, odd, watermark="0 seconds").collect()
    assert streamed
    for r in streamed:
        b = batch[(r.city, r.hour)]
        assert (r.n_records, r.min_temp_c, r.max_temp_c, r.worst_level) == \
            (b.n_records, b.min_temp_c, b.max_temp_c, b.worst_level)
    # Every hour that closed before the newest observation was emitted.
    closed = {k for k in batch if k[1] + dt.timedelta(hours=1) <= newest}
    assert {(r.city, r.hour) for r in streamed} >= closed


def test_dashboard_refresh_panels(spark, odd):
    import json
    rows = jobs.dashboard_refresh(spark, odd)
    panels = {}
    for r in rows.collect():
        panels.setdefault(r.panel, []).append(json.loads(r.row))
    assert set(panels) == {"current_weather", "kpi_cards", "temperature_series", "wind_series", "comparison",
                           "map_points", "alert_feed"}
    assert len(panels["current_weather"]) == reports.current_weather(spark, odd).count()
    assert len(panels["temperature_series"]) == reports.history_window(spark, odd).count()
    assert len(panels["alert_feed"]) == reports.active_alerts(spark, odd).count()
    assert [c["label"] for c in sorted(panels["kpi_cards"], key=lambda c: c["position"])][0] == "Cities Tracked"


@pytest.mark.parametrize("order", ["hashed", "descending"])
def test_tables_are_the_same_for_batches_in_any_order(spark, odd, order):
    messages = read_messages(spark, odd)
    piece = F.pmod(F.hash("offset"), F.lit(3)) if order == "hashed" else 2 - F.ntile(3).over(
        Window.partitionBy("partition").orderBy("offset")) + 1
    parts = messages.withColumn("_piece", piece).cache()
    outputs = (*tables.ALL_OUTPUTS, "transitions")
    once, cut = (tables.TableStore(scratch_path(spark, f"order-{n}")) for n in ("once", order))
    tables.apply_batch(spark, once, messages, 0, as_of=AS_OF, outputs=outputs)
    for i in range(3):
        tables.apply_batch(spark, cut, parts.where(F.col("_piece") == i).drop("_piece"), i, as_of=AS_OF, outputs=outputs)
    for read in (tables.read_history, tables.read_alerts, tables.read_rejects, tables.read_snapshot, tables.read_transitions):
        want, got = (sorted(map(str, read(spark, st, tables.published_batch(spark, st)).collect())) for st in (once, cut))
        assert want == got and want


def test_a_folder_of_part_files_reads_like_one_file(spark, odd):
    root = scratch_path(spark, "parts")
    read_messages(spark, odd).repartition(5).write.parquet(f"{root}/messages.parquet")
    want, got = (sorted(map(str, stream_jobs.stream_to_tables(spark, folder).collect())) for folder in (odd, root))
    assert want == got and want
    assert stream_jobs.message_source(spark, root, starting_offsets="latest").count() == 0


def test_polls_add_to_the_topic(spark, odd):
    rows = stream_jobs.polls_to_tables(spark, odd).collect()
    published = jobs.poll_to_messages(spark, odd).where("key_text IS NOT NULL")
    want = {r.key_text: r["count"] for r in published.groupBy("key_text").count().collect()}
    assert {r.city: r.n_messages for r in rows} == want


def test_tables_can_be_created_twice_and_read_before_they_exist(spark, odd):
    columns = jobs.table_init(spark, odd).collect()
    assert [sum(r.table_name == t for r in columns) for t in ("current_weather", "weather_history", "weather_alerts")] == [19, 20, 5]
    scanned = {(r.store, r.table_name): r for r in jobs.table_scan(spark, odd).collect()}
    assert len(scanned) == 6
    for (store, name), row in scanned.items():
        assert row.n_rows == (next(r.n_rows for r in columns if r.table_name == name) if store == "filled" else 0)
    new = tables.TableStore(scratch_path(spark, "new"))
    tables.init_tables(spark, new)
    assert spark.read.parquet(new.path("history")).count() == 0


def test_upkeep_keeps_the_rows_and_the_consumer_goes_on(spark, odd, one_batch):
    messages = read_messages(spark, odd)
    piece = F.pmod(F.hash("offset"), F.lit(4))
    store = tables.TableStore(scratch_path(spark, "upkeep"))
    for i in range(4):
        tables.apply_batch(spark, store, messages.where(piece == i), i, as_of=AS_OF)
        if i == 1:
            tables.upkeep(spark, store, AS_OF)
    assert _state(spark, store) == one_batch
    for _ in range(2):  # the second changes nothing
        tables.upkeep(spark, store, AS_OF)
        assert _state(spark, store) == one_batch
        assert spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/snapshot").count() == len(one_batch[2])
    assert not tables.apply_batch(spark, store, messages, 4, as_of=AS_OF)
    assert tables.published_batch(spark, tables.TableStore(f"{store.root}-absent")) is None
    tables.upkeep(spark, tables.TableStore(f"{store.root}-absent"), AS_OF)


def test_bookkeeping_stays_level(spark, odd, monkeypatch):
    monkeypatch.setattr(tables, "SLOTS", 3)
    monkeypatch.setattr(tables, "SPAN_BITS", 12)
    store = tables.TableStore(scratch_path(spark, "level"))
    # Made-up records at successive offsets, none of them an observation.
    records = spark.range(900).select(F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value"), F.lit("t").alias("topic"),
                                      F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
                                      F.lit(0).alias("timestampType"))
    for i in range(6):
        assert tables.apply_batch(spark, store, records.where(f"offset BETWEEN {i * 100} AND {i * 100 + 99} AND offset != 150"), i)
        assert tables.commits(spark, store).count() <= 3
    bounds = [("t", 0, 140, 160)]
    near = tables._spans(spark, store, tables._state(spark, store), bounds)
    assert sorted((r["first"], r["last"]) for r in near.collect()) == [(100, 149), (151, 199)]
    assert tables.apply_batch(spark, store, records.where("offset BETWEEN 140 AND 160"), 6)
    assert tables.read_rejects(spark, store, 6).where("offset = 150").count() == 1
    assert tables.read_rejects(spark, store, 6).count() == 600


def test_upkeep_fills_its_store_in_the_order_of_the_topic(spark, odd, monkeypatch):
    spans, files = [], []
    apply_batch, upkeep = consumer.apply_batch, tables.upkeep

    def seen(*args, **kwargs):
        spans.append(args[2].agg(F.min("offset"), F.max("offset")).first())
        return apply_batch(*args, **kwargs)

    def filled(spark, store, *args):
        files.extend(spark.read.parquet(f"{store.root}/../messages.parquet").inputFiles())
        upkeep(spark, store, *args)

    monkeypatch.setattr(consumer, "apply_batch", seen)
    monkeypatch.setattr(tables, "upkeep", filled)
    stream_jobs.store_upkeep(spark, odd)
    assert len(spans) == 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    assert len(files) > 4  # no batch is left to a single task


def test_a_restarted_consumer_catches_up_at_once(spark, tmp_path, monkeypatch):
    # Records made up for the test.
    at = dt.datetime(2026, 3, 8, 12, tzinfo=dt.timezone.utc)
    rows = [(None, f'{{"city": "City {i % 3}", "timestamp": "{at.isoformat()}"}}'.encode(), "made-up", 0, i, at, 0) for i in range(50)]
    names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    (spark.createDataFrame([dict(zip(names, r)) for r in rows], MESSAGE_SCHEMA).repartition(5)
     .write.parquet(f"{tmp_path}/messages.parquet"))
    batches = []
    apply_batch = consumer.apply_batch
    monkeypatch.setattr(consumer, "apply_batch", lambda *args, **kwargs: batches.append(args[3]) or apply_batch(*args, **kwargs))
    assert sorted(r.seq for r in stream_jobs.stream_resume(spark, str(tmp_path)).collect()) == list(range(50))
    assert max(batches) <= 1
