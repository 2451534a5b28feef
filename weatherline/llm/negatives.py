"""Mine hard negatives: rows of another label that are almost as near to an anchor as its positives.

All rows hang in a tree. Each of its nodes has several split points, and a row
belongs to the nearest of them. Beside a split point stand the least and the
greatest distance from it to the rows of every sibling. A search wants the rows
whose score lies in a window, which is a ring around the anchor; a sibling whose
distances from some split point can't meet the ring is left out whole. What is
left is compared row by row, so results are exact.

The first level of the tree deals rows and anchors to tasks, the second guides
the search within a task. Only split points, distances and a bounded sample of
rows are sent around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherline.session import stored

SPLITS = 16             # split points of a node
SAMPLE = 4096           # rows that split points are chosen from, and that bound each search from the start
MOST_ROWS = 1 << 16     # rows, and anchors, that a task holds at once
BLOCK = 256             # anchors that are compared with part of a leaf at once
SLACK = 1e-6            # of distances, for rounding

_ROW = "vec_id BIGINT, label BIGINT, vector ARRAY<BIGINT>"
_FOUND = "anchor_id BIGINT, search INT, vec_id BIGINT, score BIGINT"


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2 ** 53 else a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a.astype(float) ** 2).sum(axis=1)[:, None] + (b.astype(float) ** 2).sum(axis=1) - 2.0 * products(a, b)
    return np.sqrt(np.maximum(squares, 0))


def far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct rows, each as far as possible from those before it."""
    chosen, gaps = [0], distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


@dataclass
class Node:
    """Split points, and for each (split point, sibling) the range of distances; ``squares`` of lengths by sibling."""

    points: np.ndarray
    least: np.ndarray
    most: np.ndarray
    squares: np.ndarray

    @classmethod
    def new(cls, points: np.ndarray) -> Node:
        count = len(points)
        return cls(points, np.full((count, count), np.inf), np.full((count, count), -np.inf),
                   np.stack([np.full(count, np.inf), np.full(count, -np.inf)]))

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Widen the ranges by these rows; returns the sibling that each belongs to."""
        gaps = distances(rows, self.points)
        nearest = gaps.argmin(axis=1)
        squares = (rows.astype(float) ** 2).sum(axis=1)
        for j in np.unique(nearest):
            mine = nearest == j
            self.least[:, j] = np.minimum(self.least[:, j], gaps[mine].min(axis=0))
            self.most[:, j] = np.maximum(self.most[:, j], gaps[mine].max(axis=0))
            self.squares[:, j] = (min(self.squares[0, j], squares[mine].min()), max(self.squares[1, j], squares[mine].max()))
        return nearest

    def meets(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """(anchor, sibling): whether rows there may have a score in one of the anchor's windows."""
        gaps = distances(anchors, self.points)[:, :, None]                       # anchor, split point, 1
        nearest = np.maximum(np.maximum(gaps - self.most, self.least - gaps), 0).max(axis=1) - SLACK
        farthest = (gaps + self.most).min(axis=1) + SLACK                        # anchor, sibling
        own = (anchors.astype(float) ** 2).sum(axis=1)[:, None, None]
        inner = own + self.squares[0] - 2.0 * high[:, :, None]                   # anchor, window, sibling
        outer = own + self.squares[1] - 2.0 * low[:, :, None]
        ring = (outer >= 0) & (nearest[:, None] ** 2 * (nearest[:, None] > 0) <= outer + SLACK) & (
            np.maximum(farthest, 0)[:, None] ** 2 >= inner - SLACK) & (low <= high)[:, :, None]
        return ring.any(axis=1) & (self.squares[1] >= 0)


def first_of(found: np.ndarray, take: int) -> np.ndarray:
    """The first ``take`` of (anchor, window, -score, id) rows for each anchor and window."""
    found = found[np.lexsort(found.T[::-1])]
    new = np.r_[True, (found[1:, :2] != found[:-1, :2]).any(axis=1)] if len(found) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    return found[np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)])) < take]


def compare(anchors: np.ndarray, wanted: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
            rows: np.ndarray, labels: np.ndarray, keys: np.ndarray, same: bool) -> np.ndarray:
    """(anchor, window, -score, id) of the rows in each anchor's windows that have its label, or another one."""
    scores = products(anchors, rows)
    fits = ((wanted[:, None] == labels) == same) & (ids[:, None] != keys)
    parts = []
    for window in range(low.shape[1]):
        a, r = np.nonzero(fits & (scores >= low[:, window, None]) & (scores <= high[:, window, None]))
        parts.append(np.stack([a, np.full(len(a), window), -scores[a, r], keys[r]], axis=1))
    return np.concatenate(parts)


def search(anchors: np.ndarray, wanted: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
           rows: np.ndarray, labels: np.ndarray, keys: np.ndarray, same: bool, take: int) -> np.ndarray:
    """The first ``take`` rows in each window of each anchor, found through a node over ``rows``."""
    node = Node.new(far_apart(rows[:: max(1, len(rows) // SAMPLE)], SPLITS))
    leaf = node.add(rows)
    leaves = [np.flatnonzero(leaf == j) for j in range(len(node.points))]
    done = []
    for start in range(0, len(anchors), BLOCK):
        block = slice(start, start + BLOCK)
        mine, low_now, high_now = anchors[block], low[block].copy(), high[block]
        found = np.zeros((0, 4), np.int64)
        # Leaves near the block first: what they give narrows the windows for the others.
        for j in np.argsort(distances(mine, node.points).mean(axis=0)):
            for at in range(0, len(leaves[j]), 1 << 13):
                part = leaves[j][at:at + (1 << 13)]
                near = np.flatnonzero(node.meets(mine, low_now, high_now)[:, j])
                more = compare(mine[near], wanted[block][near], ids[block][near], low_now[near], high_now[near],
                               rows[part], labels[part], keys[part], same)
                more[:, 0] = near[more[:, 0]]
                found = first_of(np.concatenate([found, more]), take)
                narrow(low_now, found, take)
        found[:, 0] += start
        done.append(found)
    return np.concatenate(done)


def narrow(low: np.ndarray, found: np.ndarray, take: int) -> None:
    """Raise the lower end of windows that have ``take`` rows to the last one's score."""
    if len(found) >= take:
        full = np.flatnonzero((found[take - 1:, :2] == found[:len(found) - take + 1, :2]).all(axis=1)) + take - 1
        anchor, window = found[full, 0], found[full, 1]
        low[anchor, window] = np.maximum(low[anchor, window], -found[full, 2])


class VectorTree:
    """All rows, dealt to tasks by the first level of the tree."""

    def __init__(self, vectors: DataFrame, sample: int = SAMPLE):
        self.width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        few = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "vector").limit(sample).toArrow()
        self.sample = (matrix(few["vector"], self.width), few["label"].to_numpy(), few["vec_id"].to_numpy())
        self.top = Node.new(far_apart(self.sample[0], SPLITS) if len(self.sample[0]) else self.sample[0])
        top, width = self.top, self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = distances(matrix(batch.column("vector"), width), top.points).argmin(axis=1)
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            node = Node.new(top.points)
            for batch in batches:
                node.add(matrix(batch.column("vector"), width))
            i, j = (x.ravel() for x in np.indices(node.least.shape))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                i.astype(np.int32), j.astype(np.int32), node.least.ravel(), node.most.ravel(), node.squares[0][j], node.squares[1][j])],
                ["point", "cell", "least", "most", "shortest", "longest"])

        if not self.width:
            return
        self.rows = stored(vectors.mapInArrow(place, _ROW + ", cell INT"), "placed-vectors")
        found = (self.rows.select("vector").mapInArrow(ranges, "point INT, cell INT, least DOUBLE, most DOUBLE, shortest DOUBLE, longest DOUBLE")
                 .groupBy("point", "cell").agg(F.min("least"), F.max("most"), F.min("shortest"), F.max("longest")).collect())
        for point, cell, least, most, shortest, longest in found:  # a number for each two split points
            top.least[point, cell], top.most[point, cell], top.squares[:, cell] = least, most, (shortest, longest)
        counts = dict(self.rows.groupBy("cell").count().collect())
        self.shares = np.array([-(-counts.get(cell, 0) // MOST_ROWS) for cell in range(len(top.points))])

    def find(self, anchors: DataFrame, same: bool, take: int) -> DataFrame:
        """(anchor_id, search, vec_id, score): the first ``take`` rows in each of the anchors' windows.

        ``anchors`` has the columns of a row and the arrays ``low`` and ``high``,
        one score each for every search. Rows with the label of the anchor count,
        or with ``same`` false all others; higher scores come first, then smaller ids.
        """
        width, top, sample, shares = self.width, self.top, self.sample, self.shares
        parts = -(-anchors.count() // MOST_ROWS)

        def windows(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
            searches = max(rows["low"].combine_chunks().value_lengths().to_pylist() if isinstance(rows, pa.Table)
                           else rows["low"].value_lengths().to_pylist(), default=0)
            low, high = matrix(rows["low"], searches), matrix(rows["high"], searches)
            sizes = np.array([len(x) for x in rows["low"].to_pylist()])
            low[np.arange(searches) >= sizes[:, None]] = 1  # from 1 to 0: nothing
            return [matrix(rows["vector"], width), rows["label"].to_numpy(), rows["vec_id"].to_numpy(), low, high]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors, labels, ids, low, high = windows(batch)
                for start in range(0, len(ids), BLOCK):
                    block = slice(start, start + BLOCK)
                    narrow(low[block], first_of(compare(vectors[block], labels[block], ids[block], low[block], high[block],
                                                        *sample, same), take), take)
                near = [np.flatnonzero(n) for n in top.meets(vectors, low, high)]
                tasks = [[int(cell) + len(shares) * share for cell in cells for share in range(shares[cell])] for cells in near]
                lows = pa.array([x[:len(y)] for x, y in zip(low.tolist(), batch["low"].to_pylist())], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["vector"], lows, batch["high"],
                                                  pa.array(tasks, pa.list_(pa.int64()))],
                                                 ["vec_id", "label", "vector", "low", "high", "tasks"])

        def scan(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            found = np.zeros((0, 4), np.int64)
            ids = anchors["vec_id"].to_numpy()
            if len(ids) and rows.num_rows:
                found = search(*windows(anchors), matrix(rows["vector"], width), rows["label"].to_numpy(),
                               rows["vec_id"].to_numpy(), same, take)
            return pa.table({"anchor_id": ids[found[:, 0]], "search": found[:, 1].astype(np.int32), "vec_id": found[:, 3],
                             "score": -found[:, 2]})

        part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).alias("part")
        dealt = (anchors.select("vec_id", "label", "vector", "low", "high")
                 .mapInArrow(route, _ROW + ", low ARRAY<BIGINT>, high ARRAY<BIGINT>, tasks ARRAY<BIGINT>")
                 .select("vec_id", "label", "vector", "low", "high", part, F.explode("tasks").alias("task")))
        of_cell = F.element_at(F.lit(shares.tolist()), F.col("cell") + 1)
        every_part = F.explode(F.expr(f"sequence(0L, {max(1, parts) - 1}L)"))
        rows = self.rows.select("vec_id", "label", "vector", every_part.alias("part"),
                                (F.col("cell") + len(shares) * F.pmod(F.xxhash64("vec_id", "vector"), of_cell)).cast("bigint").alias("task"))
        found = dealt.groupBy("task", "part").cogroup(rows.groupBy("task", "part")).applyInArrow(scan, _FOUND)
        order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def on_grid(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a vector of finite numbers, each once, their vectors in whole steps of 1 / ``scale``."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(sound)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), steps.alias("vector"))
            .distinct())


def hard_negatives(vectors: DataFrame, anchors: Column, take: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that score almost as high.

    ``vectors``: vec_id, label, embedding; ``anchors`` says which rows are
    anchors. Scores are inner products of the vectors in whole steps of
    1 / ``scale``. An anchor's positives are its first ``take`` other rows of the
    same label, its negatives for each positive the first ``take`` of another
    label with ``percent`` to 100 percent of the positive's score; ties go to
    smaller ids.

    Rows with a null or a number that isn't finite take no part. Repeated rows
    count once. Rows with the anchor's id are never its positives or negatives.
    Shorter vectors count as ending in zeros. Other columns are ignored.
    """
    rows = stored(on_grid(vectors, scale), "vectors")
    tree = VectorTree(rows)
    if not tree.width:
        return rows.sparkSession.createDataFrame([], "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, "
                                                     "positive_score BIGINT, negative_score BIGINT")
    chosen = rows.where(anchors)
    everything = chosen.withColumns({"low": F.array(F.lit(-2 ** 62)), "high": F.array(F.lit(2 ** 62))})
    positives = stored(tree.find(everything, True, take), "positives")
    scores = F.array_sort(F.collect_list(F.struct("rank", "score")))
    windows = (positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("positives"))
               .select("vec_id", F.expr(f"transform(positives, p -> ({percent} * p.score + 99) div 100)").alias("low"),
                       F.col("positives.score").alias("high")))
    negatives = tree.find(chosen.join(windows, "vec_id"), False, take)
    return (negatives.select("anchor_id", (F.col("search") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"),
                             F.col("score").alias("negative_score"))
            .join(positives.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
