"""The consumer's tables: history, alerts, rejects and the per-city snapshot.

Layout under one root folder (one root per stream checkpoint):

* ``history/``, ``alerts/`` - Parquet under ``version=V/``, partitioned by
  ``event_date`` (UTC date of the observation, for partition pruning of time
  windows) and ``batch_id``. A batch is written with dynamic partition
  overwrite, so writing batch N again replaces exactly what batch N wrote.
  ``rejects/`` has ``batch_id`` alone.
* ``snapshot/slot=S/`` - the whole snapshot after a batch. Batches take the
  slots in turn, so the last SLOTS versions stay readable and no more.
* ``commits/slot=S/`` - written last, in the same slots. One row per topic
  partition with the highest offset applied so far, the version of history and
  alerts, and the retention cutoff. A batch is published once its commit exists;
  readers take the highest committed N and never see a half-applied batch.
* ``positions/version=V/batch_id=N/`` - the topic positions that a batch applied,
  as spans of successive offsets in the order of the topic.
* ``work/`` - the rows of the batch being applied, parsed and enriched; empty
  between batches.

Applying a batch:

1. A batch up to the highest committed one is a replay and changes nothing.
2. Records above the highest offset applied in their topic partition are new.
   The others may be copies landed again, or late: they are compared with the
   stored positions and kept if they aren't there. Only the offsets between the
   first and the last of these records are read. Copies inside the batch are
   removed by the decoder. So each record is applied once for any split of the
   input into batches, in any order.
3. Decode once, keep the rows as a table, then write rejects, history, alerts and the new
   snapshot (for each city the record of the greatest offset so far), then the
   positions and the commit.

Readers keep rows stamped at or after the commit's cutoff (no upper bound), and
time windows also prune ``event_date`` partitions. :func:`upkeep` takes expired
rows off the disk: it writes what is left of history and alerts as a new version
in few files, commits that, and then overwrites the old version with nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from weatherline.functions.timefmt import utc_date
from weatherline.operators.decode import RECORD_KEY, accepted, parse_records, rejected
from weatherline.operators.enrich import enrich
from weatherline.operators.latest import latest_per_city
from weatherline.operators.row_ids import with_row_ids
from weatherline.operators.sequences import level_changes
from weatherline.plans.views import RETENTION_HOURS, as_of_column
from weatherline.schemas import (
    ALERT_COLUMNS, ALERT_SCHEMA, ENRICHED_COLUMNS, ENRICHED_TYPES, HISTORY_COLUMNS,
    HISTORY_SCHEMA, MESSAGE_SCHEMA, REJECT_COLUMNS, REJECT_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, struct_of,
)

SLOTS = 16           # snapshots and commits that are kept
SPAN_BITS = 20       # late records are compared with positions in ranges of so many offsets at a time
VERSIONED = ("history", "alerts", "positions")

COMMIT_SCHEMA = ("batch_id BIGINT, topic STRING, partition INT, max_offset BIGINT, "
                 "version INT, purge_cutoff TIMESTAMP, committed_at TIMESTAMP")
SPAN_SCHEMA = "topic STRING, partition INT, first BIGINT, last BIGINT, batch_id BIGINT"

ENRICHED_SCHEMA = struct_of(ENRICHED_COLUMNS, ENRICHED_TYPES)
LEVEL_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType()),
    T.StructField("city", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("alert_level", T.StringType()),
])

ALL_OUTPUTS = ("rejects", "history", "alerts", "snapshot")


@dataclass(frozen=True)
class TableStore:
    """Paths of one set of consumer tables."""

    root: str

    def path(self, name: str, version: int = 0) -> str:
        """The folder of a table; those that upkeep rewrites have two versions in turn."""
        part = f"/version={version % 2}" if name in VERSIONED else ""
        return f"{self.root.rstrip('/')}/{name}{part}"

    def slot(self, name: str, batch_id: int) -> str:
        return f"{self.root.rstrip('/')}/{name}/slot={batch_id % SLOTS}"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table, or a typed empty DataFrame when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def commits(spark: SparkSession, store: TableStore) -> DataFrame:
    """The last commits: one row per topic partition for each of SLOTS batches at most."""
    return _read_or_empty(spark, store.path("commits"), COMMIT_SCHEMA)


def published_batch(spark: SparkSession, store: TableStore) -> int | None:
    """The highest committed batch id, or None."""
    return _state(spark, store).batch_id


@dataclass(frozen=True)
class _State:
    """What holds since a commit: its batch, the version of the tables and the retention cutoff in microseconds."""

    batch_id: int | None = None
    version: int = 0
    cutoff: int | None = None


def _state(spark: SparkSession, store: TableStore, batch_id: int | None = None) -> _State:
    """The state at a commit, or at the newest one."""
    rows = commits(spark, store)
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") == batch_id)
    found = rows.agg(F.max(F.struct("batch_id", "version", F.unix_micros("purge_cutoff").alias("cutoff")))).first()[0]
    return _State(*found) if found else _State(batch_id)


def _commit(spark: SparkSession, store: TableStore, state: _State, marks: dict[tuple[str, int], int], mode: str) -> None:
    rows = spark.createDataFrame([(state.batch_id, topic, partition, last, state.version, state.cutoff)
                                  for (topic, partition), last in marks.items()],
                                 "batch_id BIGINT, topic STRING, partition INT, max_offset BIGINT, version INT, cutoff BIGINT")
    (rows.select("batch_id", "topic", "partition", "max_offset", "version", F.timestamp_micros("cutoff").alias("purge_cutoff"),
                 F.current_timestamp().alias("committed_at"))
         .coalesce(1).write.mode(mode).parquet(store.slot("commits", state.batch_id)))


def _high_water(spark: SparkSession, store: TableStore, state: _State) -> DataFrame:
    return (commits(spark, store).where((F.col("batch_id") == state.batch_id) & (F.col("version") == state.version))
            .select("topic", "partition", "max_offset"))


def _write_partitioned(df: DataFrame, path: str, overwrite: str = "dynamic") -> None:
    """Write by date; rows of a date are brought together first, and split again where they are many."""
    (df.withColumn("event_date", utc_date(F.col("timestamp"))).hint("rebalance", "event_date")
       .sortWithinPartitions("event_date", "batch_id", "city", "timestamp")
       .write.mode("overwrite").option("partitionOverwriteMode", overwrite)
       .partitionBy("event_date", "batch_id").parquet(path))


def _cutoff_micros(spark: SparkSession, as_of, retention_hours: float | None) -> int | None:
    """``as_of - retention_hours`` in microseconds since the epoch."""
    if retention_hours is None:
        return None
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(retention_hours) * 3600.0))
    return spark.range(1).select(F.unix_micros(as_of_column(as_of) - span)).first()[0]


def _later(a: int | None, b: int | None) -> int | None:
    return max((cutoff for cutoff in (a, b) if cutoff is not None), default=None)


def upkeep(spark: SparkSession, store: TableStore, as_of=None, retention_hours: float = RETENTION_HOURS) -> None:
    """Take history and alert rows older than ``as_of - retention_hours`` off the disk, and merge small files.

    What is left is written as a new version, with one batch for all earlier
    ones, and published by one more file in the newest commit. Then the old
    version and all snapshots but the newest are overwritten with nothing. A
    reader sees one version or the other; one that began before the switch may
    have to start again. The consumer must not run meanwhile, and goes on from
    its checkpoint afterwards. The newest snapshot is never purged, and a cutoff
    never moves back.
    """
    state = _state(spark, store)
    if state.batch_id is None:
        return
    cutoff = _cutoff_micros(spark, as_of, retention_hours)
    new = _State(state.batch_id, state.version + 1, _later(cutoff, state.cutoff))
    one = F.lit(state.batch_id).cast("bigint").alias("batch_id")
    for name, schema in (("history", HISTORY_SCHEMA), ("alerts", ALERT_SCHEMA)):
        kept = _retained(_read_log(spark, store, name, schema, state.batch_id, False), new.cutoff)
        _write_partitioned(kept.select("*", one), store.path(name, new.version), "static")
    spans = _joined_spans(_spans(spark, store, state).select("topic", "partition", "first", "last"))
    _write_spans(spans, f"{store.path('positions', new.version)}/batch_id={state.batch_id}")
    marks = {(r["topic"], r["partition"]): r["max_offset"] for r in _high_water(spark, store, state).collect()}
    others = {batch for batch, in commits(spark, store).select("batch_id").distinct().collect()} - {state.batch_id}
    _commit(spark, store, new, marks, "append")

    empty = {"history": HISTORY_SCHEMA, "alerts": ALERT_SCHEMA, "positions": SPAN_SCHEMA}
    for name, schema in empty.items():
        _overwrite_with_nothing(spark, store.path(name, state.version), schema)
    for batch in others:
        _overwrite_with_nothing(spark, store.slot("snapshot", batch), SNAPSHOT_SCHEMA)


def _overwrite_with_nothing(spark: SparkSession, path: str, schema) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _work(spark: SparkSession, store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once for all that a batch writes; columns that a reader doesn't need are not read again."""
    path = store.path(f"work/{name}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _retained(rows: DataFrame, cutoff: int | None) -> DataFrame:
    return rows if cutoff is None else rows.where(F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff)))


def init_tables(spark: SparkSession, store: TableStore) -> None:
    """Create the empty, typed tables of a store; running it again changes nothing."""
    # An empty file in a partition of its own gives plain readers the columns.
    first = {"history": "event_date=1970-01-01/batch_id=-1", "alerts": "event_date=1970-01-01/batch_id=-1",
             "rejects": "batch_id=-1", "snapshot": "slot=0"}
    schemas = {"history": HISTORY_SCHEMA, "alerts": ALERT_SCHEMA, "rejects": REJECT_SCHEMA, "snapshot": SNAPSHOT_SCHEMA}
    for name, part in first.items():
        spark.createDataFrame([], schemas[name]).write.mode("ignore").parquet(f"{store.path(name)}/{part}")


def apply_batch(spark: SparkSession, store: TableStore, batch: DataFrame, batch_id: int,
                as_of=None, retention_hours: float | None = RETENTION_HOURS,
                outputs: tuple[str, ...] = ALL_OUTPUTS) -> bool:
    """Apply one micro-batch of raw topic records to the tables.

    Returns False when the batch was a replay or empty (nothing written).
    """
    state = _state(spark, store)
    if state.batch_id is not None and batch_id <= state.batch_id:
        return False
    known = {} if state.batch_id is None else {
        (r["topic"], r["partition"]): r["max_offset"] for r in _high_water(spark, store, state).collect()}
    fresh = batch
    if known:
        # One row per topic partition: a bounded broadcast side.
        marks = spark.createDataFrame([(*k, v) for k, v in known.items()], "topic STRING, partition INT, max_offset BIGINT")
        marked = fresh.join(F.broadcast(marks), ["topic", "partition"], "left")
        new = F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset"))
        fresh = marked.where(new).drop("max_offset")
        late = marked.where(~new).drop("max_offset")
        bounds = late.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
        if bounds:
            fresh = fresh.unionByName(late.join(_applied(late, _spans(spark, store, state, bounds)), RECORD_KEY, "left_anti"))
    # Parsed once. The raw bytes are kept only where the rejects need them. The splits of landed files may hold
    # most rows in a few of them, and parsing costs far more than dealing the rows out.
    records = fresh
    if outputs != ("landed",):
        tasks = max(spark.sparkContext.defaultParallelism, batch.rdd.getNumPartitions())
        undecoded = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")}
        records = _work(spark, store, "parsed", parse_records(fresh.repartition(tasks)).withColumns(undecoded))
    # The new high marks are one row per topic partition, so they can be
    # brought to the driver; no rows at all means an empty batch.
    batch_marks = records.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset")).collect()
    if not batch_marks:
        return False
    for topic, partition, last in batch_marks:
        known[topic, partition] = max(known.get((topic, partition), last), last)
    if "landed" in outputs:
        # Raw records, each once: copies of a record are identical rows.
        (fresh.select(*MESSAGE_SCHEMA.fieldNames()).distinct()
              .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(store.path("landed")))
    if outputs != ("landed",):
        _write_outputs(spark, store, records, batch_id, state, outputs)
    spans = _joined_spans(records.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last")))
    _write_spans(spans, f"{store.path('positions', state.version)}/batch_id={batch_id}")
    cutoff = _later(_cutoff_micros(spark, as_of, retention_hours), state.cutoff)
    _commit(spark, store, _State(batch_id, state.version, cutoff), known, "overwrite")
    if outputs != ("landed",):
        for name in ("parsed", "enriched"):
            _overwrite_with_nothing(spark, store.path(f"work/{name}"), SPAN_SCHEMA)
    return True


def _joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of offsets, those that touch within a range of 2^SPAN_BITS offsets made one."""
    part = ["topic", "partition", "range"]
    order = Window.partitionBy(*part).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    # With the range as a column, both windows and the totals need the rows dealt out and sorted only once.
    numbered = (spans.distinct().withColumn("range", F.shiftright("first", SPAN_BITS)).repartition(*part)
                .withColumn("begins", begins).withColumn("run", F.sum("begins").over(order)))
    return (numbered.groupBy(*part, "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).select("topic", "partition", "first", "last"))


def _write_spans(spans: DataFrame, path: str) -> None:
    """In the order of the topic, so that readers skip what lies outside the offsets they ask for."""
    (spans.repartitionByRange("topic", "partition", "first").sortWithinPartitions("topic", "partition", "first")
          .write.mode("overwrite").parquet(path))


def _spans(spark: SparkSession, store: TableStore, state: _State, bounds: list | None = None) -> DataFrame:
    """The spans of offsets applied so far, of each topic partition between its ``bounds`` only."""
    rows = _read_or_empty(spark, store.path("positions", state.version), SPAN_SCHEMA).where(F.col("batch_id") <= state.batch_id)
    if bounds is not None:
        rows = rows.where(reduce(Column.__or__, [
            (F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("last") >= first) & (F.col("first") <= last)
            for topic, partition, first, last in bounds]))
    return rows


def _applied(late: DataFrame, spans: DataFrame) -> DataFrame:
    """The positions of ``late`` that lie in one of the spans.

    Both go in the order of offsets, a range at a time; a record was applied if
    the span that begins last before it reaches it.
    """
    both = (spans.select("topic", "partition", F.col("first").alias("offset"), "last")
            .unionByName(late.select(*RECORD_KEY, F.lit(None).cast("bigint").alias("last"))))
    order = Window.partitionBy("topic", "partition", F.shiftright("offset", SPAN_BITS)).orderBy("offset", F.col("last").isNull())
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("reached", reached).where(F.col("last").isNull() & (F.col("reached") >= F.col("offset"))).select(*RECORD_KEY)


def _write_outputs(spark: SparkSession, store: TableStore, parsed: DataFrame, batch_id: int,
                   state: _State, outputs: tuple[str, ...]) -> None:
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    if "rejects" in outputs:
        rejects = rejected(parsed).select(*REJECT_COLUMNS, bid)
        (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(store.path("rejects")))
    enriched = _work(spark, store, "enriched", enrich(accepted(parsed)))
    if "enriched" in outputs:
        _write_partitioned(enriched.select(*ENRICHED_COLUMNS, bid), store.path("enriched"))
    if "history" in outputs:
        history = with_row_ids(enriched.select(*SNAPSHOT_COLUMNS))
        _write_partitioned(history.select(*HISTORY_COLUMNS, bid), store.path("history", state.version))
    if "alerts" in outputs:
        alerts = with_row_ids(enriched.where(F.col("alert_level") != F.lit("normal"))
                              .select(*[c for c in ALERT_COLUMNS if c != "id"]))
        _write_partitioned(alerts.select(*ALERT_COLUMNS, bid), store.path("alerts", state.version))
    if "transitions" in outputs:
        # A late record can change what came before and after it, so the
        # levels are stored and readers derive the changes from them.
        (enriched.select(*LEVEL_SCHEMA.fieldNames(), bid)
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(store.path("levels")))
    if "snapshot" in outputs:
        upsert_snapshot(spark, store, enriched, batch_id, state.batch_id)


def merge_snapshot(old: DataFrame, batch_enriched: DataFrame) -> DataFrame:
    """Old snapshot with the batch's cities replaced by their last arrival.

    Whole rows are replaced (NULL measures included); cities absent from the
    batch keep their old row. Both sides are one row per city, so the anti
    join shuffles the number of cities, not the number of records.
    """
    newest = latest_per_city(batch_enriched)
    kept = old.select(*SNAPSHOT_COLUMNS).join(newest.select("city"), "city", "left_anti")
    return kept.unionByName(newest.select(*SNAPSHOT_COLUMNS))


def upsert_snapshot(spark: SparkSession, store: TableStore, batch_enriched: DataFrame,
                    batch_id: int, previous: int | None) -> None:
    """Write the snapshot after ``batch_id`` as a whole new version.

    A batch may bring a city's older records late; the greatest offset stays.
    """
    old = read_snapshot(spark, store, previous)
    merged = latest_per_city(old.select(*SNAPSHOT_COLUMNS).unionByName(latest_per_city(batch_enriched)))
    write_snapshot(store, merged, batch_id)


def write_snapshot(store: TableStore, rows: DataFrame, batch_id: int) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(store.slot("snapshot", batch_id))


# ---------------------------------------------------------------------------
# Readers: everything as of one published batch.
# ---------------------------------------------------------------------------

def read_snapshot(spark: SparkSession, store: TableStore, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(store.slot("snapshot", batch_id))


def _read_log(spark: SparkSession, store: TableStore, name: str, schema, batch_id: int | None,
              apply_retention: bool = True) -> DataFrame:
    columns = schema.fieldNames()
    if batch_id is None:
        return spark.createDataFrame([], schema)
    state = _state(spark, store, batch_id) if name in VERSIONED else _State(batch_id)
    table = _read_or_empty(spark, store.path(name, state.version), schema)
    if "batch_id" not in table.columns:
        return spark.createDataFrame([], schema)
    rows = table.where(F.col("batch_id") <= F.lit(batch_id))
    if apply_retention and state.cutoff is not None:
        # The date predicate prunes whole event_date folders.
        first = utc_date(F.timestamp_micros(F.lit(state.cutoff)))
        rows = _retained(rows.where(F.col("event_date") >= first), state.cutoff)
    return rows.select(*columns)


def read_history(spark: SparkSession, store: TableStore, batch_id: int | None,
                 apply_retention: bool = True) -> DataFrame:
    return _read_log(spark, store, "history", HISTORY_SCHEMA, batch_id, apply_retention)


def read_alerts(spark: SparkSession, store: TableStore, batch_id: int | None,
                apply_retention: bool = True) -> DataFrame:
    return _read_log(spark, store, "alerts", ALERT_SCHEMA, batch_id, apply_retention)


def read_rejects(spark: SparkSession, store: TableStore, batch_id: int | None) -> DataFrame:
    return _read_log(spark, store, "rejects", REJECT_SCHEMA, batch_id, False)


def read_transitions(spark: SparkSession, store: TableStore, batch_id: int | None) -> DataFrame:
    """Alert-level changes among all records that the ``transitions`` output has stored."""
    return level_changes(_read_log(spark, store, "levels", LEVEL_SCHEMA, batch_id, False))


def read_landed(spark: SparkSession, store: TableStore, batch_id: int | None) -> DataFrame:
    """Raw topic records stored by the ``landed`` output, each once."""
    return _read_log(spark, store, "landed", MESSAGE_SCHEMA, batch_id, False)


def read_enriched(spark: SparkSession, store: TableStore, batch_id: int | None) -> DataFrame:
    return _read_log(spark, store, "enriched", ENRICHED_SCHEMA, batch_id, False)


def backfill(spark: SparkSession, store: TableStore, messages: DataFrame, as_of=None,
             retention_hours: float = RETENTION_HOURS) -> int | None:
    """Apply a whole landed topic as batch 0 of an empty store."""
    apply_batch(spark, store, messages, 0, as_of=as_of, retention_hours=retention_hours)
    return published_batch(spark, store)
