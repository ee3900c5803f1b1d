"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    additive, decontamination, jaccard, language, licences, lines, mixing, personal_data as personal, quality, search, sharding,
    toxicity as toxic,
)
from ledgerlens.sources.tables import default_output, read_table

SHARDS = 40
TOXICITY_CHAIN = ["low_quality", "toxic"]


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled categories of the chain: poor text first, which tells about toxic text."""
    return read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and a likelihood verdict of every document, to keep readable text."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality.quality_rules(read_table(spark, folder, "documents"), trusted)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, which would spoil an evaluation."""
    return decontamination.benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, for training jobs that read shards in parallel.

    The slot map is kept for each folder, so a later run moves few documents.
    """
    documents = read_table(spark, folder, "documents")
    return sharding.assign_shards(documents, SHARDS, default_output(spark, folder, "slot-map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, to keep abuse out of the training data."""
    return toxic.toxicity(read_table(spark, folder, "documents"), toxicity_labels(spark, folder), TOXICITY_CHAIN)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles are at least 80% alike."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occur, alike or nearly so, earlier in the corpus."""
    return lines.without_repeated_lines(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the labels is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identify_languages(read_table(spark, folder, "documents"), F.coalesce(held_out, F.lit(False)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their weights."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document, to mask or drop them."""
    return personal.personal_data(read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in every document, to decide what may be used."""
    return licences.licence_scan(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest in words to each benchmark item, to review what resembles it."""
    return search.ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document reads; a quarter of the labels is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return additive.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
