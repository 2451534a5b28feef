"""Near duplicates by SimHash fingerprints that differ in a few bits.

A fingerprint within d bits of another agrees with it on two of d + 2 segments,
so fingerprints meet in buckets by pairs of segments: with four bits, one in four
million meets another by chance. In a bucket they are sorted by
their rank in Gray order, which puts alike ones side by side, and grouped into
a hierarchy: a node holds the bits that all below it share, without those that
its own parents already hold. A search adds up differences from the top down
and leaves a whole group as soon as they pass d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import read_table, row_key, slices
from weatherline.operators.components import connected_components
from weatherline.session import stored

FAN = 16                  # members of a group
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
SEARCH_ROWS = 1 << 21     # comparisons that a task holds at a time
INDEX_ROWS = 1 << 18      # fingerprints after which a task searches the whole buckets it has


def fingerprint(text: bytes, width: int) -> int:
    """Bitwise majority of the hashes of all shingles of ``width`` words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count).astype(">u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, count, 65536))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, key, fingerprint) of every whole text; null texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            found = pa.array([fingerprint(t, width) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("key"), found], ["doc_id", "key", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text")
            .mapInArrow(compute, "doc_id BIGINT, key BIGINT, fingerprint BIGINT"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes of several buckets, grouped level by level; level 0 holds the codes themselves."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(codes), buckets))
        self.codes, bucket = codes[order], buckets[order]
        pattern, shared = self.codes, np.full(len(codes), ALL_BITS)
        self.levels: list[dict[str, np.ndarray]] = []
        while True:
            first_of = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
            sizes = np.diff(np.r_[first_of, len(bucket)])
            level = {"pattern": pattern, "own": shared.copy(), "free": 64 - np.bitwise_count(shared).astype(np.int64)}
            self.levels.append(level)
            if sizes.max(initial=1) == 1:
                self.root = np.repeat(np.arange(len(bucket)), self._below(len(bucket)))
                return
            place = np.arange(len(bucket)) - np.repeat(first_of, sizes)
            starts = np.flatnonzero(place % FAN == 0)
            counts = np.diff(np.r_[starts, len(bucket)])
            every, some = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
            above = np.bitwise_and.reduceat(shared, starts) & ~(every ^ some)
            level["own"] &= ~np.repeat(above, counts)
            pattern, shared, bucket = every & above, above, bucket[starts]
            self.levels[-1]["starts"], self.levels[-1]["counts"] = starts, counts

    def _below(self, nodes: int) -> np.ndarray:
        """How many codes lie below each node of the top level."""
        below = np.ones(len(self.codes), np.int64)
        for level in self.levels[:-1]:
            below = np.add.reduceat(below, level["starts"])
        return below

    def links(self, distance: int) -> np.ndarray:
        """For each code, the place of the first code that it is linked to, directly or through others."""
        label = np.arange(len(self.codes))
        first = [label]
        for level in self.levels[:-1]:
            first.append(first[-1][level["starts"]])
        work = np.cumsum(np.bincount(self.root)[self.root])
        start = 0
        while start < len(label):
            stop = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + SEARCH_ROWS, "right")))
            query = np.arange(start, stop)
            node, apart = self.root[query], np.zeros(stop - start, np.int64)
            for depth in range(len(self.levels) - 1, -1, -1):
                level = self.levels[depth]
                apart = apart + np.bitwise_count((self.codes[query] ^ level["pattern"][node]) & level["own"][node])
                near = apart <= distance
                # All below such a node are near the code and near each other.
                whole = near & (apart + level["free"][node] <= distance)
                join(label, query[whole], first[depth][node[whole]])
                query, node, apart = (x[near & ~whole] for x in (query, node, apart))
                if depth:
                    below = self.levels[depth - 1]
                    counts = below["counts"][node]
                    ahead = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    node = np.repeat(below["starts"][node], counts) + ahead
                    query, apart = np.repeat(query, counts), np.repeat(apart, counts)
            start = stop
        return label


def join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair; a group's label is its smallest place."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label != label[label]).any():
            label[:] = label[label]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, at most one a fingerprint and bucket."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    segments = [(low, high - low) for low, high in zip(edges, edges[1:])]
    pairs = list(combinations(segments, 2))

    def bits(low: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))

    buckets = F.array(*[F.shiftleft(bits(*one), other[1]).bitwiseOR(bits(*other)) * len(pairs) + i
                        for i, (one, other) in enumerate(pairs)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(codes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
            same = buckets[1:] == buckets[:-1]
            met = np.r_[False, same] | np.r_[same, False]
            index = GrayIndex(codes[met].view(np.uint64), buckets[met])
            label = index.links(distance)
            linked = label != np.arange(len(label))
            plain = index.codes.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(plain[linked]), pa.array(plain[label[linked]])], ["a", "b"])

        codes, buckets = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            codes = np.append(codes, batch.column("fingerprint").to_numpy())
            buckets = np.append(buckets, batch.column("bucket").to_numpy())
            if len(codes) > INDEX_ROWS and buckets[0] != buckets[-1]:
                last = int(np.searchsorted(buckets, buckets[-1]))  # this bucket may go on
                yield found(codes[:last], buckets[:last])
                codes, buckets = codes[last:], buckets[last:]
        if len(codes):
            yield found(codes, buckets)

    return (distinct.select("fingerprint", F.explode(buckets).alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a BIGINT, b BIGINT"))


def linked_documents(documents: DataFrame, width: int, distance: int) -> DataFrame:
    """(doc_id, key, fingerprint, root, component_id); root is the smallest fingerprint that links reach."""
    rows = stored(fingerprints(documents, width), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = stored(connected_components(fingerprint_links(distinct, distance)), "fingerprint-roots")
    smallest = (roots.join(distinct, roots["node"] == distinct["fingerprint"])
                .groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "root", "component_id")
    # A table of its own, so that Spark can split the rows of a hot fingerprint in the join.
    named = stored(distinct.join(groups, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"),
                           F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return rows.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "root", "component_id")


def near_duplicates(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, key, fingerprint, component_id): the group of near duplicates of every document.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    component_id is the smallest doc_id that links reach. Shingles are of
    ``width`` words, A-Z in lower case. Texts without words, null ones too, have
    fingerprint 0. Copies are one fingerprint here, so large groups of them cost
    one comparison. A group without any id has a null component_id.
    """
    return linked_documents(documents, width, distance).drop("root")


def keep_one_of_each(documents: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Groups are told apart by their fingerprints, so different texts stay even if
    they share an id or have none. Rows that repeat both id and text count as
    copies too, and one stays.
    """
    groups = stored(linked_documents(documents, width, distance), "near-duplicates")
    identity = F.struct("doc_id", "key")
    # A table of its own, so that Spark can split the rows of a large group in the join.
    firsts = stored(groups.groupBy("root").agg(F.min(identity).alias("kept")), "kept-of-groups")
    dropped = stored(groups.join(firsts, "root").where(identity != F.col("kept"))
                     .select(identity.alias("__dropped")).distinct(), "dropped")
    repeated = stored(groups.groupBy("doc_id", "key").count().where("count > 1")
                      .select(F.struct("doc_id", "key").alias("__repeated")), "repeated")
    here = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"))
    kept = documents.join(dropped, here.eqNullSafe(F.col("__dropped")), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, here.eqNullSafe(F.col("__repeated")), "left_anti")
    several = kept.join(repeated, here.eqNullSafe(F.col("__repeated")), "left_semi")
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document: four-word shingles, at most four bits apart."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
