"""Prepares a training corpus: quality filter, deduplication, decontamination, packing.

``STAGES`` run in order. Each takes the documents that the one before has
kept, and all but the last return documents with the same columns. ``run``
writes every stage's result to the session's shared folder and reads it again, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import decontamination, exact_duplicates, jobs, line_quality, near_duplicates
from parley.llm.rows import numbered
from parley.session import run_dir


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` gives, from (row, text). Ids play no part, as they may be null or repeat."""
    rows = numbered(docs)
    dropped = find(rows.select("row", "document.text")).select("row")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are good for the most part, by the labelled ones. A null text counts as an empty one."""
    return line_quality.keep_good(docs, line_quality.learn_quality(docs, jobs.read_table(spark, sf_dir, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return _without(docs, lambda rows: exact_duplicates.exact_duplicates(rows, "row").where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return _without(docs, lambda rows: near_duplicates.near_duplicates(rows, "row").where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: decontamination.benchmark_matches(rows, benchmark, "row").where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and place of each piece of each document."""
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the documents in ``sf_dir``."""
    docs, folder = jobs.read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
