"""Training rows for text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, doc_id: str, text: str, max_rows: int
) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents, each text once.

    The rows are those with the lowest hash of their id, so the choice is the same on every
    run. As their number is bounded, the labels are broadcast and the texts are not shuffled
    to meet them. Rows without an id or a label are left out; of the several labels
    of an id or a text the lowest counts.
    """
    own = labels.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{label}`").cast("double").alias("label"))
    own = own.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select(
        docs[f"`{doc_id}`"].alias("doc_id"), F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")).alias("text")
    )
    found = rows.join(F.broadcast(chosen), "doc_id").groupBy("text")
    return found.agg(F.min("doc_id").alias("doc_id"), F.min("label").alias("label")).select("doc_id", "text", "label")
