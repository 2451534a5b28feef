"""Remove long passages that occur more than once in a corpus, byte for byte.

A sparse suffix array over all texts finds them. Each passage of ``length``
bytes has an anchor, the place of its smallest 8-byte hash, which depends on the
passage alone; so the suffixes that begin at anchors are enough. Suffixes that
share their first bytes meet in a task, sorted. A scan with a stack over the
common prefixes of neighbours yields the tree of prefix intervals, and in each
interval the bytes to the left of the anchors tell which suffixes repeat one
another on both sides. That gives the maximal repeats with all of their
occurrences.

Most repeats are whole copies. Places with the same bytes all around are one
row here, with a count, so copies of any number cost one suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import mix, read_table, row_key, slices
from weatherline.llm.lines import with_spans
from weatherline.session import stored

GRAM = 8           # bytes of the hashes that choose anchors
MOST_SUFFIXES = 20_000  # of one prefix that a task sorts; more are matched passage by passage

_PLACE = "doc_id BIGINT, key BIGINT, low INT, anchor INT, high INT"


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, anchor, last start) for the runs of passages that share an anchor.

    The anchor of the passage at ``s`` is the leftmost place of the smallest
    hash in the first half of it.
    """
    count = len(data) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray(len(data) - GRAM + 1, "<u8", np.ascontiguousarray(data), 0, (1,))
    keys = (mix(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = length // 2, 1
    while 2 * width <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < span:
        keys = np.minimum(keys[:width - span], keys[span - width:])
    anchors = (keys[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return first, anchors[first], np.r_[first[1:], count] - 1


def find_places(documents: DataFrame, length: int) -> DataFrame:
    """Runs of passages with an anchor, with hashes of the anchor's suffix (prefix) and of all their bytes (around)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            runs = [anchor_runs(np.frombuffer(t, np.uint8), length) for t in texts]
            low, anchor, high = (np.concatenate([r[i] for r in runs]) for i in range(3))
            owner = pa.array(np.repeat(np.arange(len(texts)), [len(r[0]) for r in runs]))
            shared = length - length // 2 + 1
            prefixes = [xxhash.xxh64_intdigest(t[a:a + shared]) for t, r in zip(texts, runs) for a in r[1].tolist()]
            around = [xxhash.xxh64_intdigest(t[a:c + length], b - a) for t, r in zip(texts, runs)
                      for a, b, c in zip(*(x.tolist() for x in r))]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(owner), rows.column("key").take(owner),
                 *(pa.array(x.astype(np.int32)) for x in (low, anchor, high)),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (prefixes, around))],
                ["doc_id", "key", "low", "anchor", "high", "prefix", "around"])

    return documents.mapInArrow(search, _PLACE + ", prefix BIGINT, around BIGINT")


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(common prefix, first, last) of every interval of sorted suffixes, inner ones first."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(suffixes) + 1):
        common = common_length(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else -1
        first = i - 1
        while stack and stack[-1][0] > common:
            shared, first = stack.pop()
            yield shared, first, i - 1
        if common >= 0 and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def maximal_repeats(lefts: list[bytes], suffixes: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of at least ``length`` bytes among places, given the bytes to the left and from the anchor on.

    Yields the common prefix and all (place, bytes to the left that another
    place in the interval has too). ``lefts`` come reversed, so that the order of
    their bytes brings those together that extend alike.
    """
    for shared, first, last in prefix_intervals(suffixes):
        least = max(0, length - shared)
        places = sorted((lefts[i], i) for i in range(first, last + 1) if len(lefts[i]) >= least)
        alike = [common_length(a[0], b[0]) for a, b in zip(places, places[1:])]
        extents = [max(pair) for pair in zip([-1, *alike], [*alike, -1])]
        group = [(place, extent) for (_, place), extent in zip(places, extents) if extent >= least]
        if group:
            yield shared, group


def _scan(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered starts, as distances left of the anchor, for each group of repeats among the sorted suffixes of a prefix."""
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist()
                                                          for c in ("prefix", "around", "places", "left", "suffix"))))
        found: list[tuple[int, int, int, int, int]] = []
        for prefix, alike in groupby(rows, key=lambda r: r[0]):
            members = list(alike)
            for _, around, places, left, _ in members:
                if places > 1:
                    found.append((prefix, around, 0, len(left), around))
            for shared, repeat in maximal_repeats([m[3] for m in members], [m[4] for m in members], length):
                group = xxhash.xxh64_intdigest(members[repeat[0][0]][4][:shared]) - (1 << 63)
                found += [(prefix, members[i][1], max(0, length - shared), extent, group) for i, extent in repeat]
            if len(found) > 50_000:
                yield _ranges(found)
                found = []
        yield _ranges(found)

    return scan


def _ranges(found: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(5)],
                                      ["prefix", "around", "least", "most", "group"])


def _contexts(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around each wanted place of a text."""
        for rows, texts in slices(batches):
            found = [(p["prefix"], p["around"], p["places"], p["many"], text[p["low"]:p["anchor"]][::-1],
                      text[p["anchor"]:p["high"] + length]) for text, wanted in zip(texts, rows.column("wanted").to_pylist())
                     for p in wanted]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)],
                                             ["prefix", "around", "places", "many", "left", "suffix"])

    return read


def _passages(length: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A 128-bit hash of every single passage around a place."""
        for batch in batches:
            for prefix, around, places, left, suffix in zip(*(batch.column(c).to_pylist()
                                                              for c in ("prefix", "around", "places", "left", "suffix"))):
                text, last = left[::-1] + suffix, len(left) + len(suffix) - length
                digests = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(last + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([prefix] * len(digests), pa.int64()), pa.array([around] * len(digests), pa.int64()),
                     pa.array([places] * len(digests), pa.int64()), pa.array(range(len(left), len(left) - last - 1, -1), pa.int64()),
                     pa.array(digests, pa.binary())], ["prefix", "around", "places", "distance", "passage"])

    return hashes


def _repeats(documents: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Places whose prefix occurs elsewhere, and the passages around them that repeat.

    The second table has (prefix, around, least, most, group): passages that
    start from ``most`` to ``least`` bytes left of the anchor, and the group of
    places that they repeat in.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text")
    places = stored(find_places(rows, length), "passages")
    # A prefix of one place repeats nothing. If all of its places have the same bytes around, they are copies.
    # Totals are tables of their own, so that Spark can split the rows of a hot prefix in the joins with them.
    prefixes = stored(places.groupBy("prefix")
                      .agg(F.count("*").alias("count"), F.min("around").alias("a"), F.max("around").alias("b"))
                      .where("count > 1").select("prefix", (F.col("a") == F.col("b")).alias("copies")), "shared-prefixes")
    found = stored(places.join(prefixes, "prefix"), "repeated-prefixes")

    distinct = stored(found.where("not copies").groupBy("prefix", "around")
                      .agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "key", "low", "anchor", "high")).alias("at")),
                      "distinct-passages")
    many = stored(distinct.groupBy("prefix").count().select("prefix", (F.col("count") > MOST_SUFFIXES).alias("many")), "prefix-sizes")
    wanted = (distinct.join(many, "prefix").groupBy("at.doc_id", "at.key")
              .agg(F.collect_list(F.struct("prefix", "around", "places", "many", "at.low", "at.anchor", "at.high")).alias("wanted")))
    # Of rows that repeat their id and text, each would give the same bytes; one is enough.
    contexts = stored(with_spans(rows, wanted).where(F.col("wanted").isNotNull()).select("text", "wanted")
                      .mapInArrow(_contexts(length), "prefix BIGINT, around BIGINT, places BIGINT, many BOOLEAN, "
                                                     "left BINARY, suffix BINARY"), "passage-bytes")
    scanned = (contexts.where("not many").repartition("prefix").sortWithinPartitions("prefix", "suffix")
               .mapInArrow(_scan(length), "prefix BIGINT, around BIGINT, least BIGINT, most BIGINT, group BIGINT"))
    passages = contexts.where("many").mapInArrow(
        _passages(length), "prefix BIGINT, around BIGINT, places BIGINT, distance BIGINT, passage BINARY")
    again = passages.groupBy("passage").agg(F.sum("places").alias("count")).where("count > 1")
    single = passages.join(again, "passage").select("prefix", "around", F.col("distance").alias("least"),
                                                    F.col("distance").alias("most"), F.xxhash64("passage").alias("group"))
    return found, scanned.union(single)


def _span(length: int, least: Column | str, most: Column | str) -> Column:
    """What passages cover that start from ``most`` to ``least`` bytes left of the anchor, as far as they are in the run."""
    start, last = F.greatest("low", F.col("anchor") - F.col(most)), F.least("high", F.col("anchor") - F.col(least))
    return F.when(start <= last, F.struct(start.cast("bigint").alias("start"), (last + length).cast("bigint").alias("stop")))


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, key, spans): the byte spans that strings of ``length`` bytes cover which start elsewhere too."""
    found, ranges = _repeats(documents, length)
    covered = stored(ranges.groupBy("prefix", "around").agg(F.collect_set(F.struct("least", "most")).alias("ranges")), "covered-passages")
    copies = found.where("copies").select("doc_id", "key", F.struct(
        F.col("low").cast("bigint").alias("start"), (F.col("high") + length).cast("bigint").alias("stop")).alias("span"))
    parts = (found.where("not copies").join(covered, ["prefix", "around"])
             .select("doc_id", "key", "low", "anchor", "high", F.explode("ranges").alias("r"))
             .select("doc_id", "key", _span(length, "r.least", "r.most").alias("span")).where("span IS NOT NULL"))
    return copies.union(parts).groupBy("doc_id", "key").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def repeat_groups(documents: DataFrame, length: int = 400) -> DataFrame:
    """(group, doc_id, start, stop): every group of repeats with all of its places, in bytes.

    Each place of a group repeats at least ``length`` bytes of another one in it.
    A passage that goes on longer in some places than in others is in a group for
    each of its lengths. Null texts have no places; repeated rows repeat each other.
    """
    found, ranges = _repeats(documents, length)
    groups = stored(ranges.distinct(), "repeat-groups")
    copies = found.where("copies").select(F.xxhash64("prefix", "around").alias("group"), "doc_id", F.struct(
        F.col("low").cast("bigint").alias("start"), (F.col("high") + length).cast("bigint").alias("stop")).alias("span"))
    parts = (found.where("not copies").join(groups, ["prefix", "around"])
             .select("group", "doc_id", _span(length, "least", "most").alias("span")).where("span IS NOT NULL"))
    return copies.union(parts).select("group", "doc_id", "span.start", "span.stop")


def merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Sorted spans, joined where they touch."""
    runs: list[tuple[int, int]] = []
    for span in spans:
        if runs and span["start"] <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], span["stop"]))
        else:
            runs.append((span["start"], span["stop"]))
    return runs


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        done = []
        for text, spans in zip(texts, rows.column("spans").to_pylist()):
            runs, parts, at = merged(spans or []), [], 0
            for start, stop in runs:
                parts.append(text[at:start])
                at = stop
            kept = b"".join(parts) + text[at:]
            done.append((len(text), sum(b - a for a, b in runs), len(runs), hashlib.sha256(kept).hexdigest(),
                         kept.decode(errors="ignore")))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array([d[i] for d in done], k) for i, k in enumerate(kinds))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def without_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each document without its repeated passages: sizes, a digest of the remaining bytes, and the text.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts anywhere else, in the same document or another; all occurrences go,
    the first too. Null texts are empty. Rows that repeat are documents of their
    own, so they repeat each other. ``text`` leaves out characters of which only a
    part was removed; the digest has their other bytes.
    """
    spans = stored(repeated_spans(documents, length), "repeated-spans")
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("key"), "text")
    return with_spans(rows, spans).select("doc_id", "text", "spans").mapInArrow(
        _digests, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept_sha256 STRING, text STRING")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without the passages of 400 bytes that occur elsewhere."""
    return without_repeats(read_table(spark, folder, "documents"))
