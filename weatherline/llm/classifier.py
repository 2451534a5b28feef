"""Quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over the whole document, eight bytes at a time. The
document is cut into chunks that overlap by a filter's width; each chunk keeps
the strongest response of every filter, and a document's chunks together give
one probability. The network is plain numpy: it is trained in the driver on a
bounded sample of labelled documents and applied where the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherline.llm.common import held_out, read_table, slices

WIDTH, STRIDE = 8, 4     # bytes that a filter sees, and between its places
DEPTH, FILTERS = 4, 24   # numbers for a byte, and filters
CHUNK = 128              # places of a filter in a chunk
CHUNK_BYTES = CHUNK * STRIDE + WIDTH - STRIDE

# Bounds of the training sample, which the driver holds: rows, and bytes of each.
MOST_ROWS, MOST_BYTES = 6_000, 1 << 20


@dataclass
class Network:
    """Bytes to numbers, filters with bias, and the weights that join pooled filters (their bias last)."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    joint: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
                   rng.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
                   np.zeros(FILTERS, np.float32), np.append(rng.normal(0, 0.2, FILTERS), 0).astype(np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.joint]

    def responses(self, data: np.ndarray) -> np.ndarray:
        """What each filter gives at each of its places over each row of ``data``: (filter, row, place).

        A filter sees several strides. Each stride meets each part of the filters once,
        and the parts are added where they belong together.
        """
        strides = np.take(self.bytes, data.ravel(), axis=0).reshape(-1, STRIDE * DEPTH).T
        parts = [(part.T @ strides).reshape(FILTERS, len(data), -1) for part in np.split(self.filters, WIDTH // STRIDE)]
        places = data.shape[1] // STRIDE - len(parts) + 1
        return sum(part[:, :, i:i + places] for i, part in enumerate(parts))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text being good, from all of its chunks."""
        # Zero bytes after each text keep filters from seeing two texts at once.
        padded = [t + bytes(WIDTH + -len(t) % STRIDE) for t in map(marked, texts)]
        places = np.array([len(p) // STRIDE for p in padded])
        firsts = np.cumsum(places) - places
        counts = -(-places // CHUNK)
        owner = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        responses = self.responses(np.frombuffer(b"".join(padded) + bytes(WIDTH - STRIDE), np.uint8)[None])[:, 0]
        responses[:, firsts + places - 1] = -np.inf  # these reach into the next text
        pooled = np.maximum(np.maximum.reduceat(responses, firsts[owner] + within * CHUNK, axis=1).T + self.bias, 0)
        together = np.add.reduceat(pooled, np.cumsum(counts) - counts) / counts[:, None]
        return 1 / (1 + np.exp(-(together @ self.joint[:-1] + self.joint[-1]).astype(float)))


def marked(text: bytes) -> bytes:
    """The text with each word that repeats the one before it written as byte 1, which filters can see."""
    words = text.split(b" ")
    return b" ".join([b"\x01" if word == last else word for word, last in zip(words, [None, *words])])


def example(text: bytes) -> np.ndarray:
    """All chunks of a text as training input."""
    text = marked(text) + bytes(WIDTH)
    starts = np.arange(0, max(1, len(text) - WIDTH + STRIDE), CHUNK * STRIDE)
    return np.stack([np.frombuffer(text[s:s + CHUNK_BYTES].ljust(CHUNK_BYTES, b"\0"), np.uint8) for s in starts])


def train(examples: list[np.ndarray], good: np.ndarray, steps: int = 1200, batch: int = 48, rate: float = 0.01,
          seed: int = 0) -> Network:
    """Fit a network by gradient descent (Adam) on batches with as many good as bad texts.

    Without examples of both kinds there is nothing to learn, and the network
    gives every text the share of good ones (a half without any examples).
    """
    network, rng = Network.new(seed), np.random.default_rng(seed)
    kinds = [np.flatnonzero(good), np.flatnonzero(~good)]
    if not all(len(k) for k in kinds):
        share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
        network.joint[:] = [*[0] * FILTERS, np.log(share / (1 - share))]
        return network
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parts()]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
        chunks = [examples[r] for r in rows]
        counts = np.array([len(c) for c in chunks])
        owner = np.repeat(np.arange(batch), counts)
        data = np.concatenate(chunks)
        responses = network.responses(data)
        strongest = responses.argmax(axis=2)                                   # filter, chunk -> place
        pooled = np.take_along_axis(responses, strongest[:, :, None], axis=2)[:, :, 0].T + network.bias
        active = np.maximum(pooled, 0)
        together = np.add.reduceat(active, np.cumsum(counts) - counts) / counts[:, None]
        given = 1 / (1 + np.exp(-(together @ network.joint[:-1] + network.joint[-1])))
        error = (given - good[rows]) / batch
        back = (error / counts)[owner][:, None] * network.joint[:-1] * (pooled > 0)
        places = strongest.T[:, :, None] * STRIDE + np.arange(WIDTH)
        found = data[np.arange(len(data))[:, None, None], places]              # chunk, filter, byte
        windows = network.bytes[found].reshape(*back.shape, -1)                # chunk, filter, number
        given_back = (back[:, :, None] * network.filters.T).reshape(-1, DEPTH)
        to_bytes = np.stack([np.bincount(found.ravel(), column, 256) for column in given_back.T], axis=1)
        slopes = [to_bytes, np.einsum("cf,cfk->kf", back, windows), back.sum(axis=0),
                  np.append(error @ together, error.sum()) + 1e-4 * network.joint]
        for part, slope, (first, second) in zip(network.parts(), slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            part -= (rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step))
                     / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in slices(batches):
        chunks = [example(t).tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(chunks, pa.binary())],
                                         ["doc_id", "quality", "chunks"])


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, most_bytes: int = MOST_BYTES) -> Network:
    """Train on at most ``most_rows`` labelled documents, half of them bad if there are so many.

    They are those with the smallest hashes of each label, and count with their
    whole texts. Documents of more than ``most_bytes`` bytes are not trained on.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                                             F.col("quality").cast("int").alias("quality"))
    halves = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(most_rows // 2) for q in (0, 1)]
    sample = halves[0].union(halves[1])
    rows = (documents.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .join(F.broadcast(sample), "doc_id")  # most_rows bounds it
            .mapInArrow(_examples, "doc_id BIGINT, quality INT, chunks BINARY")
            .orderBy(F.xxhash64("doc_id", "chunks")).limit(most_rows).toArrow())
    examples = [np.frombuffer(c, np.uint8).reshape(-1, CHUNK_BYTES) for c in rows["chunks"].to_pylist()]
    return train(examples, rows["quality"].to_numpy() == 1)


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score): the probability of each whole text being good.

    Null texts score as empty ones. Repeated rows give a row each, an empty table none.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, limit=1 << 20):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(network.score(texts))], ["doc_id", "score"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id BIGINT, score DOUBLE"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fifth."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    network = fit(documents, labels.where(~held_out("doc_id", 5, 0)))
    return (score_documents(documents, network)
            .select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
