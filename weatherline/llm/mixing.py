"""Mix sources to target weights, in words, repeating sources that are too small.

Every document draws a random key from the hash of its id and text. Within a
source the keys are split into ranges; the word counts of the ranges give
distributed prefix sums, which lead to the one range where the source's budget
ends, and only that range is sorted to find the exact cut. A document is then
taken or not by comparing its key with its source's cut, without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherline.llm.common import SPACE_PATTERN, read_table, word_count
from weatherline.session import stored

# Ranges of keys in each source, as the top bits of the key. A range of a source
# with 10 billion documents still sorts in one task.
RANGE_BITS = 12


def draw_key(seed: int = 0) -> Column:
    """A document's place in its source's random order; reruns draw the same."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def cyclic_weights(documents: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """(source, weight): the sources in code point order, null last, weigh the cycle's values in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle_array = F.array(*[F.lit(float(w)) for w in cycle])
    return (documents.select("source").distinct()
            .select("source", F.get(cycle_array, place % len(cycle)).alias("weight")))


def fill_targets(totals: DataFrame, weights: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words, dealt to the sources by weight.

    A source's target stops at ``most_repeats`` times its size, and the others
    share the excess by weight. Sources in the order in which they fill up see
    the level that those before them leave; the first that doesn't fill up sets
    the level of the rest. The tables hold one row per source.
    """
    same = F.col("t.source").eqNullSafe(F.col("w.source"))
    rows = (totals.alias("t").join(weights.alias("w"), same, "left")
            .select("t.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                    (F.col("source_size") * F.lit(float(most_repeats))).alias("most"))
            .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))))
    everything = Window.partitionBy()
    before = (Window.orderBy(F.col("fills_at").asc_nulls_last(), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    words_left = (F.sum("source_size").over(everything) * F.lit(float(share))
                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
    rows = rows.withColumn("level", F.when(F.col("weight") > 0, words_left / weight_left))
    full = F.col("level") >= F.col("fills_at")
    # Levels fall from the first source that stays below its limit on.
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.when(full, F.col("most"))
                       .otherwise(F.coalesce(F.col("weight") * level, F.lit(0.0))).alias("target"))


def source_cuts(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Where each source's budget ends: (source, source_size, target, epochs, cut_key, cut_share).

    ``sizes`` has source, size and key of every document. The mix takes every
    document ``epochs`` times, those with a smaller key than ``cut_key`` once
    more, and of those at the cut itself the share ``cut_share`` of their words.
    """
    ranged = sizes.select("source", "size", "key", F.shiftright("key", 64 - RANGE_BITS).alias("range"))
    ranges = stored(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stored(fill_targets(totals, weights, share, most_repeats)
                     .withColumn("epochs", epochs)
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    def reached(sums: DataFrame, by: str) -> DataFrame:
        """The row of each source in which the running sum of words passes what is left of its target."""
        before = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        start = F.col("offset") + F.coalesce(F.sum("words").over(before), F.lit(0))
        return sums.withColumn("start", start).where(
            (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words")))

    in_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    cut_range = reached(ranges.alias("r").join(targets.alias("t"), in_source)
                        .select("r.source", "range", "words", "rest", F.lit(0).cast("long").alias("offset")), "range")
    in_range = F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range"))
    cut = reached(ranged.alias("d").join(cut_range.alias("c"), in_range)
                  .groupBy("d.source", "key", "rest", F.col("start").alias("offset"))
                  .agg(F.sum("size").alias("words")), "key")
    return (targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.source", "source_size", "target", "epochs", F.col("key").alias("cut_key"),
                    ((F.col("c.rest") - F.col("start")) / F.col("words")).alias("cut_share")))


def taken_words(size: Column, key: Column) -> Column:
    """Words that the mix takes from a document, repeats counted, next to its source's cut."""
    last = (F.when(key < F.col("cut_key"), size)
            .when(key == F.col("cut_key"), F.round(size * F.col("cut_share")).cast("long"))
            .otherwise(F.lit(0)))
    return (F.col("epochs") * size + last).cast("long")


def mix_sizes(documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
              most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, source, size (words), source_size, target and taken, one row
    per document. Without ``weights`` the sources weigh 3, 1, 2 in turn. A null
    text has no words; documents without words are never taken. A null source is
    a source of its own. Rows that repeat both id and text share what the mix
    takes of them. An empty table gives an empty mix.
    """
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size"),
                                    draw_key(seed).alias("key")), "mix-sizes")
    cuts = stored(source_cuts(sizes, cyclic_weights(sizes) if weights is None else weights, share, most_repeats),
                  "mix-cuts")
    return (sizes.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .select("doc_id", "d.source", "size", "source_size", "target",
                    taken_words(F.col("size"), F.col("key")).alias("taken")))


def mix_documents(documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
                  most_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed corpus: the documents' columns and ``epoch``, one row for each copy taken.

    The last copy of the document at a source's cut ends at the last word that
    the budget allows. ``n_chars``, if present, follows the text. An ``epoch``
    that the documents bring from an earlier mix is replaced.
    """
    documents = documents.drop("epoch")
    inner = documents.select(*[F.col(f"`{c}`") for c in documents.columns])
    size, key = word_count("text"), draw_key(seed)
    sizes = stored(documents.select("source", size.alias("size"), key.alias("key")), "mix-sizes")
    cuts = stored(source_cuts(sizes, cyclic_weights(sizes) if weights is None else weights, share, most_repeats)
                  .select(F.struct("source", "epochs", "cut_key", "cut_share").alias("__cut")), "mix-cuts")
    rows = (inner.withColumns({"__size": size, "__key": key})
            .join(cuts, F.col("source").eqNullSafe(F.col("__cut.source"))))
    last = (F.when(F.col("__key") < F.col("__cut.cut_key"), F.col("__size"))
            .when(F.col("__key") == F.col("__cut.cut_key"),
                  F.round(F.col("__size") * F.col("__cut.cut_share")).cast("long")).otherwise(F.lit(0)))
    rows = rows.withColumn("__last", last).withColumn(
        "__copies", F.col("__cut.epochs") + F.when(F.col("__last") > 0, 1).otherwise(0))
    rows = (rows.where((F.col("__copies") > 0) & (F.col("__size") > 0))
            .withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))))
    cut_short = (F.col("epoch") > F.col("__cut.epochs")) & (F.col("__last") < F.col("__size"))
    text = F.when(cut_short, first_words(F.col("text"), F.col("__last"))).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(documents.schema["n_chars"].dataType)}
                                if "n_chars" in documents.columns else {})
    return rows.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns], "epoch")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of white space after its first ``count`` words; it has more words than that."""
    leading = F.when(text.rlike("^" + SPACE_PATTERN), 1).otherwise(0)
    rest = F.element_at(F.split(text, F.lit(SPACE_PATTERN), (count + leading + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(rest))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return (mix_sizes(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
