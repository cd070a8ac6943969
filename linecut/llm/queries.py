"""The operators of this package on a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecut.llm import (
    context_tree,
    decontamination,
    filter_audit,
    licenses,
    line_dedup,
    line_quality,
    mixing,
    near_duplicates,
    repeated_passages,
    sharding,
    source_divergence,
    toxicity,
)
from linecut.sources.tables import read_table


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of each document."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def license_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents name or contain."""
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.remove_repeats(docs, 400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = toxicity.is_held_out(5)
    model = toxicity.learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_hits")


def line_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents keep at least half of their words when bad lines are removed."""
    return line_quality.clean_lines(read_table(spark, sf_dir, "documents")).drop("clean_text")


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in eight shards, with each one's place in its shard."""
    return sharding.shard_manifest(read_table(spark, sf_dir, "documents"), 8)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, some words replaced or none."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of each document under a context tree learned from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = toxicity.is_held_out(10)
    return context_tree.score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from each source, alone and in every order."""
    return filter_audit.audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without lines that three or more documents share."""
    kept = line_dedup.drop_common_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergence(read_table(spark, sf_dir, "documents"))
