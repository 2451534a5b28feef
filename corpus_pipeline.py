"""Prepare a training corpus: quality rules, line and near duplicates, benchmark leaks, source mix.

Each stage is a function of (spark, docs, folder). It takes the documents that
the stage before it kept and returns those that it keeps, with the columns of
the ``documents`` table; the last returns the mixed corpus. ``folder`` holds the
landed tables. Every stage's result is written once, in the shared checkpoint
folder, before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherline.llm.common import read_table
from weatherline.llm.decontamination import without_benchmark
from weatherline.llm.lines import without_repeated_chunks
from weatherline.llm.mixing import mix_documents
from weatherline.llm.rules import good_documents
from weatherline.llm.simhash import keep_one_of_each
from weatherline.session import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the fixed limits or the learned rules reject."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that another document, or the same one, already has."""
    return without_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in four bits at most."""
    return keep_one_of_each(docs, width=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, with the copies that this takes."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made from the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
