"""Remove runs of lines that repeat across the corpus.

A run of lines repeats if each two neighbouring lines of it do, so every pair of
neighbours is looked up, wherever it stands in its document. Pairs that an
earlier place has too are removed, after their bytes were compared; those of a
longer passage overlap, so the passage goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherline.llm.common import read_table, row_key, slices
from weatherline.session import stored

PARTS = 64  # tasks that share the places of one pair of lines

_PAIR = "doc_id BIGINT, key BIGINT, line BIGINT, start BIGINT, stop BIGINT, hash BIGINT"


def line_pairs(text: bytes) -> list[tuple[int, int, int, int]]:
    """(line, start, stop, hash) of each two neighbouring lines; start and stop are in bytes.

    A line includes its line end. Lines without a word don't count; those between
    two neighbours belong to the pair.
    """
    spans, at = [], 0
    for part in text.split(b"\n"):
        if part and not part.isspace():
            spans.append((at, min(at + len(part) + 1, len(text))))
        at += len(part) + 1
    return [(i, start, stop, xxhash.xxh64_intdigest(text[start:stop].rstrip(b"\n")))
            for i, ((start, _), (_, stop)) in enumerate(zip(spans, spans[1:]))]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        found = [line_pairs(t) for t in texts]
        owner = pa.array(np.repeat(np.arange(len(texts)), [len(f) for f in found]))
        line, start, stop, hashes = (np.array([p[i] for f in found for p in f], kind)
                                     for i, kind in enumerate((np.int64, np.int64, np.int64, np.uint64)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(owner), rows.column("key").take(owner),
                                          *map(pa.array, (line, start, stop, hashes.view(np.int64)))],
                                         ["doc_id", "key", "line", "start", "stop", "hash"])


def _pair_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        found = [(p["hash"], text[p["start"]:p["stop"]].rstrip(b"\n"))
                 for text, pairs in zip(texts, rows.column("pairs").to_pylist()) for p in pairs]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                          pa.array([f[1] for f in found], pa.binary())], ["hash", "bytes"])


def repeated_pairs(documents: DataFrame) -> DataFrame:
    """(doc_id, key, start, stop, hash, later): the pairs of lines whose hash occurs in several places.

    All are ``later`` but the one of the smallest doc_id, and one that shares a line with it.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text")
    pairs = stored(rows.mapInArrow(_pairs, _PAIR), "line-pairs")
    place = F.struct("doc_id", "key", "line")
    # A table of its own, so that Spark can split the rows of a hot pair in the join.
    again = stored(pairs.groupBy("hash").agg(F.count("*").alias("places"), F.min(place).alias("first")).where("places > 1"),
                   "pair-counts")
    next_to_first = F.struct("doc_id", "key", (F.col("line") - 1).alias("line"))
    return stored(pairs.join(again, "hash").select("doc_id", "key", "start", "stop", "hash",
                                                   (~F.col("first").isin(place, next_to_first)).alias("later")),
                  "repeated-pairs")


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Documents with what was found in them, by id and key."""
    named = spans.withColumnsRenamed({"doc_id": "__doc_id", "key": "__key"})
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("key") == F.col("__key"))
    return rows.join(named, same, "left").drop("__doc_id", "__key")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, at, parts = text or b"", 0, []
        for span in found:
            parts.append(text[at:span["start"]])
            at = span["stop"]
        kept.append((b"".join(parts) + text[at:]).decode("utf-8", "replace"))
    return pa.array(kept, pa.string())


cut_spans = F.arrow_udf(_cut, T.StringType())


def without_repeated_chunks(documents: DataFrame) -> DataFrame:
    """The documents, each without the runs of lines that an earlier place already has.

    All rows and columns stay; ``text`` gets shorter, down to empty for copies of
    several lines, and ``n_chars``, if present, follows it. Null texts stay null.
    Rows that repeat both id and text are one document and lose the same.
    """
    found = repeated_pairs(documents)
    in_document = found.groupBy("doc_id", "key")
    every = in_document.agg(F.collect_set(F.struct("start", "stop", "hash")).alias("pairs"))
    # Both joins take the same rows, so Spark moves the texts once and reads them twice.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("others"), "text",
                            F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"))
    # Pairs that share a hash by chance differ between the least and the greatest of their bytes.
    chance = (with_spans(rows, every).where(F.col("pairs").isNotNull()).mapInArrow(_pair_bytes, "hash BIGINT, bytes BINARY")
              .groupBy("hash").agg((F.min("bytes") != F.max("bytes")).alias("differ")).where("differ"))
    # There are next to none, so they are spread over all parts of a pair; a hot one is split that way.
    parts = F.array(*map(F.lit, range(PARTS)))
    later = (found.where("later").withColumn("part", F.pmod(F.xxhash64("doc_id", "key", "start"), F.lit(PARTS)).cast("int"))
             .join(chance.select("hash", F.explode(parts).alias("part")), ["hash", "part"], "left_anti").groupBy("doc_id", "key")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    text = F.when(F.col("spans").isNotNull(), cut_spans("text", F.coalesce("spans", F.array()))).otherwise(F.col("text"))
    whole = with_spans(rows, later).withColumn("text", text)
    changed = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)}
                                         if "n_chars" in documents.columns else {})
    return whole.select(*[changed.get(c, F.col(f"others.`{c}`")).alias(c) for c in documents.columns])


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that the corpus already has elsewhere."""
    return without_repeated_chunks(read_table(spark, folder, "documents"))
