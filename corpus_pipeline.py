"""Prepare a text corpus: from raw documents to a mixed, sharded training set.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes what the one before it kept. TABLES is a folder with the tables
``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linecut.llm.decontamination import without_leaks
from linecut.llm.mixing import mixed
from linecut.llm.near_duplicates import without_near_duplicates
from linecut.llm.sharding import assign_shards
from linecut.llm.toxicity import learn_toxicity, without_toxic
from linecut.session import new_run_dir
from linecut.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't find toxic."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return without_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in the proportions of their weights; a document may be taken up to three times, or not at all."""
    return mixed(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard, from 0 to 7."""
    return assign_shards(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_weight),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result but the last is written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), tables).write.partitionBy("shard").parquet(output)
