"""Decode topic records into typed observations, and quarantine the rest.

A record is accepted when its value is a UTF-8 JSON object (a leading byte
order mark is ignored) whose ``city`` is non-empty text and whose ``timestamp``
is ISO-8601 text with an offset. Accepted records keep their arrival position
(``partition`` and ``seq`` = offset). Everything else goes to the rejects with
the first reason that applies: ``no_value``, ``not_object``, ``no_city``,
``bad_timestamp``.

The value is parsed once, strictly: text after the object makes it no object.
``city`` and ``country`` are read as variants so that a number or an object in
them is recognised as "not text" rather than turned into its JSON spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherline.functions.jsontext import document, is_whole, parse_document
from weatherline.functions.timefmt import parse_iso_timestamp
from weatherline.schemas import DECODED_COLUMNS, MEASURES, OBSERVATION_TYPES

RECORD_KEY = ["topic", "partition", "offset"]

_NUMERIC = [c for c in ["latitude", "longitude", *MEASURES] if c != "weather_code"]

_PARSE_SCHEMA = T.StructType(
    [T.StructField("city", T.VariantType()), T.StructField("country", T.VariantType())]
    + [T.StructField(c, T.DoubleType()) for c in ["latitude", "longitude"]]
    + [T.StructField("timestamp", T.StringType())]
    + [T.StructField(c, OBSERVATION_TYPES[c]) for c in MEASURES]
)


def _text_or_null(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _finite_or_null(x: Column) -> Column:
    return F.when(~(F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), x)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted) and the decoded fields to raw records.

    The raw columns are kept so that callers can split accepted records from
    rejects after a single parse.
    """
    raw = F.col("value").cast("string")
    text = F.regexp_replace(raw, "^\ufeff", "")
    j = document(F.col("_j"))
    # Fields that the reason needs too are columns first, so that each is worked out once.
    df = (records.withColumns({"_text": text, "_j": parse_document(text, _PARSE_SCHEMA)})
          .withColumns({"_city": _text_or_null(j["city"]), "_ts": parse_iso_timestamp(j["timestamp"]),
                        "_whole": is_whole(F.col("_j"), F.col("_text"), _PARSE_SCHEMA)}))
    is_object = F.is_valid_utf8(raw) & j.isNotNull() & F.col("_whole")
    city, ts = F.col("_city"), F.col("_ts")
    reason = (F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("no_value"))
               .when(~is_object, F.lit("not_object"))
               .when(city.isNull() | (city == F.lit("")), F.lit("no_city"))
               .when(ts.isNull(), F.lit("bad_timestamp")))
    fields = {
        "reason": reason,
        "seq": F.col("offset"),
        "city": city,
        "country": _text_or_null(j["country"]),
        "timestamp": ts,
        "weather_code": j["weather_code"],
        **{c: j[c] for c in _NUMERIC},
    }
    # The parse result goes through a one-row ``inline``. Filters on the
    # decoded fields then stop at the generator instead of being pushed below
    # it with ``from_json`` copied into each predicate, so every value is
    # parsed once. Decoded fields are prefixed so they never clash with the
    # message's own ``timestamp`` (send time) column.
    packed = F.array(F.struct(*[v.alias(k if k == "reason" else f"obs_{k}") for k, v in fields.items()]))
    parsed = df.select(*records.columns, F.inline(packed))
    return parsed.withColumns({f"obs_{c}": _finite_or_null(F.col(f"obs_{c}")) for c in _NUMERIC})


def accepted(parsed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The decoded observations of :func:`parse_records` output, each record once.

    Copies of a record (same topic, partition and offset) decode to identical
    rows, so a hash ``distinct`` over the record key and the decoded columns
    removes them. It runs on the narrow decoded rows rather than the raw JSON,
    with map-side partial de-duplication, and the exchange hashes on all of
    its columns, so no key is hot. ``columns`` limits the decoded fields to
    what the caller needs, which narrows that shuffle further.
    """
    wanted = [c for c in DECODED_COLUMNS if c not in ("partition", "seq")
              and (columns is None or c in columns)]
    return (parsed.where(F.col("reason").isNull())
                  .select("topic", "partition", F.col("obs_seq").alias("seq"),
                          *[F.col(f"obs_{c}").alias(c) for c in wanted])
                  .distinct()
                  .drop("topic"))


def rejected(parsed: DataFrame) -> DataFrame:
    """The rejects of :func:`parse_records` output, with readable key and value."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        "reason").dropDuplicates(RECORD_KEY)


def decode_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed observations of the distinct records that can be decoded.

    With ``columns``, only those observation fields (besides ``partition``
    and ``seq``) are returned.
    """
    return accepted(parse_records(messages), columns)


def message_rejects(messages: DataFrame) -> DataFrame:
    """The distinct records that cannot become observations, with the reason."""
    return rejected(parse_records(messages))
