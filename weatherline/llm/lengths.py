"""Token counts of a corpus for every context limit, from one exact histogram.

Tasks encode the texts and count them by length, so only lengths and counts are
shuffled. Sums over all greater lengths then tell how many documents a context
limit cuts and how many tokens it leaves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherline.llm.common import read_table, slices
from weatherline.session import stored

# How the vocabulary's tokenizer splits texts before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE = 1024  # lengths that are summed together


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; a worker keeps it for its next tasks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def length_histogram(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(n_tokens, documents): how many whole texts have each encoded length; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: dict[int, int] = {}
        for _, texts in slices(batches):
            for text in texts:
                size = len(encoding(ranks).encode_ordinary(text.decode("utf-8", "replace")))
                lengths[size] = lengths.get(size, 0) + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.fromiter(x, np.int64, len(lengths)))
                                          for x in (lengths.keys(), lengths.values())], ["n_tokens", "documents"])

    return (documents.select("text").mapInArrow(count, "n_tokens BIGINT, documents BIGINT")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length of a histogram means as a context limit.

    Returns n_tokens, documents (of just this length), longer_documents,
    shorter_share (documents that fit, as a share: the quantile of this length),
    tokens (in documents that fit) and kept_tokens (in all documents, cut to the
    limit). Sums run over ranges of lengths first and then within a range. An
    empty histogram gives no rows.
    """
    rows = histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE)).withColumn(
        "tokens", F.col("n_tokens") * F.col("documents"))
    ranges = rows.groupBy("range").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    greater = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = ranges.select("range", *[F.coalesce(F.sum(c).over(greater), F.lit(0)).alias(f"{c}_beyond")
                                      for c in ("documents", "tokens")],
                           *[F.sum(c).over(everything).alias(f"all_{c}") for c in ("documents", "tokens")])
    longer = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    more, cut = (F.col(f"{c}_beyond") + F.coalesce(F.sum(c).over(longer), F.lit(0)) for c in ("documents", "tokens"))
    return (rows.join(ranges, "range")
            .withColumns({"longer_documents": more, "fits": F.col("all_tokens") - cut})
            .select("n_tokens", "documents", "longer_documents",
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("shorter_share"),
                    F.col("fits").alias("tokens"),
                    (F.col("fits") + F.col("longer_documents") * F.col("n_tokens")).alias("kept_tokens")))


def kept_at(limits: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: its longer_documents, shorter_share, tokens and kept_tokens.

    ``limits`` comes from :func:`context_limits`. Below the shortest text nothing fits.
    """
    below = limits.where(F.col("n_tokens") <= limit)
    total = F.max(F.col("documents") + F.col("longer_documents"))
    last = below.agg(F.max_by(F.struct("longer_documents", "shorter_share", "tokens"), "n_tokens").alias("last"))
    none = limits.agg(F.struct(F.coalesce(total, F.lit(0)).alias("longer_documents"), F.lit(0.0).alias("shorter_share"),
                               F.lit(0).cast("bigint").alias("tokens")).alias("none"))
    return (last.join(none).select(F.coalesce("last", "none").alias("r")).select("r.*")
            .withColumn("kept_tokens", F.col("tokens") + F.col("longer_documents") * limit))


def token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the documents for every context limit at which they change.

    ``vocabulary`` is a byte-pair rank file; without it, byte_bpe_multi_50k.tiktoken
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return context_limits(stored(length_histogram(read_table(spark, folder, "documents"), ranks), "lengths"))
