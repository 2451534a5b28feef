"""Reports on the feed itself: fields sent, delivery delays, polls against the topic."""

from __future__ import annotations

import json
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from weatherline.functions.timefmt import utc_hour_start
from weatherline.operators.analytics import values_at
from weatherline.operators.decode import RECORD_KEY
from weatherline.session import reuse

# JSON kinds by the Python type that a value is read as; constants such as NaN are read as complex.
KINDS = {int: "integer", float: "fraction", complex: "nonfinite", str: "string", bool: "boolean",
         type(None): "null", list: "array", dict: "object"}


@lru_cache(10_000)
def _shape(fields: tuple[tuple[str, str], ...]) -> str:
    return json.dumps(sorted(fields))


@F.udf(T.StringType(), useArrow=True)
def field_kinds(value: bytes) -> str | None:
    """The names and kinds of a JSON object's top-level fields, in order, as JSON; NULL for other values.

    The last of repeated names counts. One text for each object costs far less
    to return, and to compare, than a map.
    """
    try:
        # Only kinds matter, so numbers of any length are read as 0.
        fields = json.loads(bytes(value or b"").decode().removeprefix("\ufeff"), parse_int=lambda _: 0, parse_constant=lambda _: 0j)
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    return _shape(tuple({name.encode("utf-8", "replace").decode(): KINDS[type(v)] for name, v in fields.items()}.items()))


def _time_without(shapes: DataFrame, time: str, order: Column) -> DataFrame:
    """(field_name, time): the first time in ``order`` of a shape that lacks the field.

    Shapes are numbered in that order. A field's own shapes carry the numbers
    1, 2, 3 and so on up to the first shape without it.
    """
    numbered = shapes.select("names", time, F.row_number().over(Window.orderBy(order, "names")).alias("number"))
    held = numbered.select(F.explode("names").alias("field_name"), "number")
    place = F.row_number().over(Window.partitionBy("field_name").orderBy("number"))
    gaps = (held.withColumn("place", place).groupBy("field_name")
            .agg((F.count_if(F.col("place") == F.col("number")) + 1).alias("number")))
    return gaps.join(numbered, "number").select("field_name", time)


def message_fields(parsed: DataFrame) -> DataFrame:
    """Per field name and JSON kind: the objects that have it so, and when they were sent.

    Kind ``missing`` counts the objects without the field. Objects are first
    counted by their set of fields and kinds; all that follows works on those
    few sets.
    """
    objects = parsed.where("reason is null or reason in ('no_city', 'bad_timestamp')")
    times = [F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")]
    profiles = reuse(objects.select(*RECORD_KEY, "timestamp", field_kinds("value").alias("shape")).where("shape is not null").distinct()
                     .groupBy("shape").agg(F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_sent"),
                                           F.max("timestamp").alias("last_sent"))
                     .withColumn("fields", F.transform(F.from_json("shape", "array<array<string>>"),
                                                       lambda pair: F.struct(pair[0].alias("key"), pair[1].alias("value")))))
    present = (profiles.select(F.inline("fields").alias("field_name", "kind"), "n_records", "first_sent", "last_sent")
               .groupBy("field_name", "kind").agg(F.sum("n_records").alias("n_records"), *times))
    shapes = profiles.groupBy(F.col("fields.key").alias("names")).agg(F.sum("n_records").alias("n_records"), *times)
    total = profiles.agg(F.coalesce(F.sum("n_records"), F.lit(0))).first()[0]
    missing = (present.groupBy("field_name").agg((F.lit(total) - F.sum("n_records")).alias("n_records"))
               .join(_time_without(shapes, "first_sent", F.col("first_sent")), "field_name")
               .join(_time_without(shapes, "last_sent", F.col("last_sent").desc()), "field_name")
               .select("field_name", F.lit("missing").alias("kind"), "n_records", "first_sent", "last_sent"))
    return present.unionByName(missing)


def delivery_delays(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of observation: records, and median, 99th percentile and longest delay.

    A delay is the time from the observation to its message. All three are
    delays that occur: the least that the share of the hour's records do not
    exceed.
    """
    delay = F.unix_micros("timestamp") - F.unix_micros("obs_timestamp")
    records = (parsed.where("reason is null")
               .select(*RECORD_KEY, utc_hour_start(F.col("obs_timestamp")).alias("hour"), delay.alias("delay")).distinct())
    counts = reuse(records.groupBy("hour", "delay").agg(F.count(F.lit(1)).alias("n")))
    total = F.col("_total")
    found = values_at(counts, "hour", "delay", 1_000_000, {
        "median": F.floor((total + 1) / 2), "p99": F.floor((99 * total + 99) / 100), "max": total})
    return found.select("hour", F.col("n_values").alias("n_records"), *[(F.col(c) / 1e6).alias(f"{c}_delay_s") for c in ("median", "p99", "max")])


def poll_topic_check(polled: DataFrame, observations: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Each polled row beside the city's newest topic record that is not younger.

    Both sides lie on one time line per city, cut into buckets of
    ``bucket_hours``. The newest record before a bucket is carried into it, so
    a busy city is never one window.
    """
    record = F.struct("timestamp", "seq", "partition", "temperature_c")
    newest = observations.groupBy("city", "timestamp").agg(F.max_by(record, F.struct("seq", "partition")).alias("record"))
    asked = polled.select("city", "timestamp", F.struct("request_id", "position", "temperature_c").alias("poll"))
    line = newest.unionByName(asked, allowMissingColumns=True).withColumn(
        "bucket", F.floor(F.unix_seconds("timestamp") / F.lit(3600 * bucket_hours)))
    line = reuse(line)
    # At equal times the record comes first.
    up_to_here = (Window.partitionBy("city", "bucket").orderBy("timestamp", F.col("poll").isNotNull())
                  .rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("city").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (line.groupBy("city", "bucket").agg(F.max("record").alias("newest"))
               .select("city", "bucket", F.last("newest", ignorenulls=True).over(earlier).alias("carried")))
    matched = (line.withColumn("here", F.last("record", ignorenulls=True).over(up_to_here)).where("poll is not null")
               .join(carried, ["city", "bucket"], "left").withColumn("match", F.coalesce("here", "carried")))
    age = (F.unix_micros("timestamp") - F.unix_micros("match.timestamp")) / 1e6
    return matched.select(
        "poll.request_id", "poll.position", "city", "timestamp", "poll.temperature_c", "match.partition", "match.seq",
        F.col("match.timestamp").alias("topic_timestamp"), F.col("match.temperature_c").alias("topic_temperature_c"),
        age.alias("age_seconds"), (F.col("poll.temperature_c") - F.col("match.temperature_c")).alias("diff_c"))
