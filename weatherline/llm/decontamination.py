"""Find benchmark items inside documents, however long the documents are.

Containment search by MinHash with one permutation: documents are partitioned
by size, and a document of a size class keeps the smallest shingle hash in each
of as many bins as suit the class. An item has a signature for each class. It is
a candidate for a document if they agree on a bin, and the shingles themselves
then decide. Signatures grow with the documents, so an item of thirty words is
found in a text of a million as surely as in one of fifty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import read_table, slices, window_hashes, word_hashes

SPARE_BITS = 5         # bins of a class: 32 for each shingle, so that few shingles share one
FEW_SHINGLES = 8       # items with fewer are looked for by all of their shingles
BLOCK_BYTES = 32 << 20  # benchmark text that is searched for in one pass over the documents
_PREFIX_BITS = 22


def first_classes(hashes: np.ndarray) -> np.ndarray:
    """The smallest size class in which each hash is the least of its bin; ``hashes`` are sorted and distinct.

    Bins halve from class to class, so a hash stays the least of its bin from
    where the one before it falls into another.
    """
    apart = hashes ^ np.r_[~hashes[:1], hashes[:-1]]
    for shift in (1, 2, 4, 8, 16, 32):
        apart |= apart >> np.uint64(shift)
    alike = 64 - np.bitwise_count(apart).astype(np.int8)  # leading bits that both share
    return np.maximum(alike - SPARE_BITS + 1, 0)


def shingle_set(words: list[bytes], width: int) -> set[bytes]:
    return set(map(b" ".join, zip(*(words[i:] for i in range(width)))))


@dataclass
class Items:
    """Benchmark items, ready to be searched for."""

    ids: list[int | None]
    texts: list[bytes]
    few: np.ndarray              # whether an item has few shingles
    values: np.ndarray           # the shingle hashes of all items, sorted
    owners: np.ndarray           # the item of each hash
    classes: np.ndarray          # the size class from which on each hash is in its item's signature
    present: np.ndarray          # for each prefix of a hash, whether any item has it

    @classmethod
    def build(cls, rows: list[tuple[int | None, str | None]], width: int) -> Items:
        texts = [(text or "").encode().lower() for _, text in rows]
        hashes = [np.unique(window_hashes(word_hashes([t.split()])[0], width)) for t in texts]
        value, size_class = np.concatenate([np.zeros(0, np.uint64), *hashes]), [first_classes(h) for h in hashes]
        order = np.argsort(value, kind="stable")
        present = np.zeros(1 << _PREFIX_BITS, bool)
        present[value >> np.uint64(64 - _PREFIX_BITS)] = True
        counts = np.array([len(h) for h in hashes], np.int64)
        return cls([r[0] for r in rows], texts, counts < FEW_SHINGLES, value[order],
                   np.repeat(np.arange(len(rows), dtype=np.int32), counts)[order],
                   np.concatenate([np.zeros(0, np.int8), *size_class])[order], present)

    def candidates(self, hashes: np.ndarray) -> list[int]:
        """Items that agree with a document's signature on a bin."""
        hashes = np.unique(hashes)
        size_class = int(len(hashes)).bit_length()
        signature = first_classes(hashes) <= size_class
        low = np.searchsorted(self.values, hashes, "left")
        counts = np.searchsorted(self.values, hashes, "right") - low
        place = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        agree = np.repeat(signature, counts) & (self.classes[place] <= size_class)
        owners = self.owners[place]
        return np.unique(owners[agree | self.few[owners]]).tolist()

    def matches(self, texts: list[bytes], width: int, least: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, its shingles, shared ones) for every item of which a text contains the share ``least`` or more."""
        words = [t.lower().split() for t in texts]
        hashes, offsets = word_hashes(words)
        windows = window_hashes(hashes, width)
        hits = np.flatnonzero(self.present[windows >> np.uint64(64 - _PREFIX_BITS)])
        # A text without any hash of an item agrees with none and needs no signature.
        for i in np.unique(np.searchsorted(offsets, hits, "right") - 1):
            own = windows[offsets[i]:max(offsets[i], offsets[i + 1] - width + 1)]
            candidates = self.candidates(own)
            there = shingle_set(words[i], width) if candidates else set()
            for item in candidates:
                wanted = shingle_set(self.texts[item].split(), width)
                shared = len(wanted & there)
                if shared >= least * len(wanted) > 0:
                    yield int(i), item, len(wanted), shared


def _item_blocks(benchmark: DataFrame, width: int) -> Iterator[Items]:
    """The benchmark in blocks of about BLOCK_BYTES of text; a block is what each executor is sent."""
    rows = benchmark.select("item_id", "text").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Items.build([(r["item_id"], r["text"]) for r in part.collect()], width)


def _searching(documents: DataFrame, items: Items) -> Callable[[], Items]:
    """What tasks call to get the items that were sent to their executor."""
    sent = documents.sparkSession.sparkContext.broadcast(items)
    return lambda: sent.value


def contained_items(documents: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) for each item that a document contains.

    An item is contained if the document has at least the share ``least`` of its
    distinct shingles of ``width`` words, A-Z in lower case, anywhere in it. Texts
    and items of fewer words, empty and null ones among them, match nothing.
    Items that repeat with their id count once; documents that repeat are
    reported each.
    """
    schema = "doc_id BIGINT, item_id BIGINT, n_shingles BIGINT, n_shared BIGINT, containment DOUBLE"
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = None
    for items in _item_blocks(benchmark, width):
        here = _searching(documents, items)

        def search(batches: Iterator[pa.RecordBatch], here: Callable[[], Items] = here) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches):
                ids, items = part.column("doc_id").to_pylist(), here()
                hits = [(ids[i], items.ids[k], wanted, shared, shared / wanted)
                        for i, k, wanted, shared in items.matches(texts, width, least)]
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array([h[c] for h in hits], kind) for c, kind in enumerate(kinds)],
                                                 ["doc_id", "item_id", "n_shingles", "n_shared", "containment"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that contain no item of the benchmark, by the rule of :func:`contained_items`."""
    for items in _item_blocks(benchmark, width):
        here = _searching(documents, items)

        def clean(batches: Iterator[pa.RecordBatch], here: Callable[[], Items] = here) -> Iterator[pa.RecordBatch]:
            for part, texts in slices(batches):
                kept = np.ones(len(texts), bool)
                kept[[i for i, *_ in here().matches(texts, width, least)]] = False
                yield part.filter(pa.array(kept))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it that is there."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
