"""Helpers that several corpus operators share: tables, row keys and words.

A word is a run of characters other than ASCII white space. Texts are handled
as UTF-8 bytes in tasks, where ``bytes.split()`` cuts at exactly that white
space.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts that a task turns into words at a time, so that its memory follows this
# size (or the longest text) and not the size of an Arrow batch.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """A key that follows from a row's content, so that every scan gives the same one.

    Rows with the same id and the same text share their key.
    """
    return F.xxhash64(doc_id, text)


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, falls in the fold kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into pieces of about ``limit`` bytes of text; null texts become empty."""
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        ends = np.cumsum(pc.binary_length(column.fill_null(b"")).to_numpy())
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start), [t or b"" for t in column.slice(start, stop - start).to_pylist()]
            start = stop


def word_hashes(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text after text, and the offset of each text (one more than texts)."""
    offsets = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=offsets[1:])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, offsets[-1])
    return hashes, offsets


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums of them make good hashes of sequences."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` successive values; empty if there are fewer."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = mix(out + hashes[i:i + count])
    return out
