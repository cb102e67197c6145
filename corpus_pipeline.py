"""From raw documents to training batches: filter, clean, deduplicate and pack a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.jobs import GOOD, fitted_quality_model
from featurewright.llm.line_templates import drop_recurring_lines
from featurewright.llm.packing import pack
from featurewright.llm.quality_classifier import quality_score
from featurewright.llm.quality_rules import passes_rules
from featurewright.llm.simhash import one_per_group
from featurewright.llm.token_lengths import token_lengths
from featurewright.session import new_run_dir
from featurewright.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones of the folder, takes for good."""
    return docs.where(quality_score(fitted_quality_model(spark, sf_dir), docs["text"]) >= GOOD)


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents long enough, not too repetitive, and compressible like prose."""
    return docs.where(passes_rules(docs["text"]))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in length-bucketed batches."""
    return pack(token_lengths(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each result is written before the next starts.

    A stage that fails can so be run again from its predecessor's files, which lie in a new
    folder for every run under the shared output folder.
    """
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
