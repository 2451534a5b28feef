"""Stable row ids for the history and alert tables.

The id is a pure function of where a record arrived: ``partition`` in the high
bits and the topic offset (``seq``) in the low 40 bits. That makes it

* unique over the table and over every later batch (each topic position is
  stored once),
* increasing with ``seq`` within a city (a city's records share a partition),
* the same when a batch is computed again or replayed,

and it needs no shuffle, no global window and no running counter. The limits
are 2^40 offsets per partition and 2^23 partitions per topic; a greater offset
is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OFFSET_BITS = 40


def row_id(partition: Column, seq: Column) -> Column:
    fits = (seq >= 0) & (seq < F.lit(1 << OFFSET_BITS))
    wrong = F.raise_error(F.concat(F.lit("offset outside the range of row ids: "), seq.cast("string"))).cast("bigint")
    return F.when(fits | seq.isNull(), F.shiftleft(partition.cast("bigint"), OFFSET_BITS) + seq.cast("bigint")).otherwise(wrong)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend ``id`` computed from ``partition`` and ``seq``."""
    return df.select(row_id(F.col("partition"), F.col("seq")).alias("id"), *df.columns)
