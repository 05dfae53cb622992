"""Each operator applied to a folder of tables, ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.llm import (
    exact_dedup, fingerprints, license_scan, mixing, personal_data, phrases, pieces, quality_rules, sharding, similarity_join, toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mix_sizes(documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in sixteen shards of equal row counts."""
    return sharding.shard_rows(documents(spark, folder), 16)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.scan_licences(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules.judge_quality(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return toxicity.score_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similarity_join.similar_documents(documents(spark, folder), width=4, similar=85)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, with the checksum of the text that they decode to."""
    return pieces.encode_documents(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or secrets."""
    return personal_data.find_personal_data(documents(spark, folder))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of those with nearly the same one."""
    return fingerprints.similar_prints(documents(spark, folder))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return phrases.top_phrases(documents(spark, folder))
