"""Text-preparation queries over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.length_histogram import context_limits
from featurewright.llm.licenses import license_scan
from featurewright.llm.line_templates import drop_recurring_lines
from featurewright.llm.multiset_hash import edit_fingerprints
from featurewright.llm.packing import pack
from featurewright.llm.quality_classifier import QualityModel, fit_quality, quality_scores
from featurewright.llm.quality_rules import quality_measures
from featurewright.llm.segmentation import segmentations
from featurewright.llm.shuffled_shards import write_shuffled_shards
from featurewright.llm.simhash import near_duplicates
from featurewright.llm.token_alignment import align_tokens, link_strength
from featurewright.llm.token_lengths import token_lengths
from featurewright.llm.toxicity import fit_toxicity, toxicity_scores
from featurewright.session import new_run_dir
from featurewright.sources.tables import table_path


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "documents"))


def _remainder(divisor: int) -> Column:
    """Remainder that splits documents for testing, from the CRC-32 of their id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(-1))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(_documents(spark, base))


def compression_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality counts, compression ratio and verdict."""
    return quality_measures(_documents(spark, base))


def multiset_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's order-independent fingerprint, and how it changes with an edit."""
    return edit_fingerprints(_documents(spark, base))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every document's licence notices, tags and the restriction they imply."""
    return license_scan(_documents(spark, base))


#: A document is good from this calibrated score on.
GOOD = 0.3


def fitted_quality_model(spark: SparkSession, base: str) -> QualityModel:
    """The quality classifier, fitted on the labels outside the held-out fifth."""
    labels = spark.read.parquet(table_path(base, "labels")).where(_remainder(5) != 0)
    return fit_quality(_documents(spark, base), labels)


def classifier_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, with the fifth whose labels the model never saw marked."""
    scored = quality_scores(_documents(spark, base), fitted_quality_model(spark, base))
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


#: A document is toxic from this score on.
TOXIC = 0.7


def lexicon_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, with the third whose labels the model never saw marked."""
    docs = _documents(spark, base)
    labels = spark.read.parquet(table_path(base, "labels")).where(_remainder(3) != 1)
    scored = toxicity_scores(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def context_limit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return context_limits(token_lengths(_documents(spark, base)))


def packed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in length-bucketed training batches."""
    return pack(token_lengths(_documents(spark, base)))


def line_template_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The documents without lines that recur across them."""
    return drop_recurring_lines(_documents(spark, base))


def piece_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Every document's three best segmentations into vocabulary pieces."""
    return segmentations(_documents(spark, base))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document, and how common their links are."""
    aligned = align_tokens(_documents(spark, base))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    strong = link_strength(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return strong.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def shuffled_corpus_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write the documents in random order to sixteen shards of equal row counts; report where each went."""
    written = write_shuffled_shards(_documents(spark, base), new_run_dir(spark, "shuffled_shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
