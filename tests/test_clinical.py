import os

import pytest
from pyspark.sql import functions as F

from featurewright.functions.stopwords import ENGLISH_STOP_WORDS
from featurewright.operators.text import tokens
from featurewright.plans.clinical import text as C

PKG = "featurewright.plans.clinical"
CHECKED = ["clinical_text_parse", "clinical_variant_text_join", "clinical_class_counts", "clinical_term_counts",
           "clinical_tfidf"]


def test_tokens_laws(spark):
    # Made-up lines for the test, including a header, a bad id and an embedded delimiter.
    lines = spark.createDataFrame(
        [("training_text", "ID,Text"), ("training_text", "1||The BRAF V600E, in cells—±2 ||more"),
         ("training_text", "x||bad id"), ("test_text", "2||null"), ("test_text", "no delimiter")],
        "source string, line string")
    parsed = C.parse_texts(lines)
    rows = {(r["split"], r["ID"]): r["Text"] for r in parsed.collect()}
    assert rows == {("train", 1): "The BRAF V600E, in cells—±2 ||more", ("test", 2): None}
    toks = {r["ID"]: r["tokens"] for r in C.with_tokens(parsed).collect()}
    assert toks[1] == ["braf", "v600e", ",", "cells", "—", "±", "2", "|", "|"]
    assert toks[2] == []
    assert not any(t in ENGLISH_STOP_WORDS for t in toks[1])


def test_ingest_counts(spark, sf01, tmp_path):
    out = C.ingest_clinical(spark, sf01, str(tmp_path / "ingest"))
    got = {(r["table"], r["outcome"]): r["rows"] for r in out.collect()}
    assert got[("texts", "kept")] + got[("texts", "quarantined")] == spark.read.parquet(
        os.path.join(sf01, "clinical_texts.parquet")).filter(F.col("line") != "ID,Text").count()


def test_ingest_quarantines_bad_lines(spark, tmp_path):
    # Made-up text lines and variants for the test: a duplicated id, a line without
    # a delimiter, a non-numeric id and a variant with a missing gene.
    data = str(tmp_path / "tables")
    spark.createDataFrame(
        [("training_text", "ID,Text"), ("training_text", "0||alpha"), ("training_text", "1||beta"),
         ("training_text", "1||beta again"), ("training_text", "no delimiter"), ("training_text", "x1||gamma"),
         ("test_text", "0||delta")], "source string, line string").write.parquet(f"{data}/clinical_texts.parquet")
    spark.createDataFrame(
        [(0, "G1", "V1", 1, "train"), (1, None, "V2", 2, "train"), (0, "G3", "V3", None, "test")],
        "ID long, Gene string, Variation string, Class long, split string").write.parquet(
        f"{data}/clinical_variants.parquet")
    out = str(tmp_path / "out")
    got = {(r["table"], r["outcome"]): r["rows"] for r in C.ingest_clinical(spark, data, out).collect()}
    assert got == {("texts", "kept"): 2, ("texts", "quarantined"): 4,
                   ("variants", "kept"): 2, ("variants", "quarantined"): 1}
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["bad_id", "duplicate_id", "duplicate_id", "missing_field", "no_delimiter"]


def test_classifier_predicts_each_test_variant(spark, sf01):
    pred = C.clinical_text_classifier(spark, sf01).collect()
    v = spark.read.parquet(os.path.join(sf01, "clinical_variants.parquet"))
    test_ids = sorted(r["ID"] for r in v.filter("split = 'test'").select("ID").distinct().collect())
    classes = {r["Class"] for r in v.filter("split = 'train' AND Class IS NOT NULL").select("Class").distinct().collect()}
    assert sorted(r["ID"] for r in pred) == test_ids
    assert all(r["Class"] in classes for r in pred)


def test_letters_are_lowered_one_by_one(spark):
    # Made-up words: a dotted capital I, and a capital sigma at the end of a word.
    row = spark.createDataFrame([("İX ΟΔΟΣ",)], "Text string").select(tokens("Text").alias("t")).first()
    assert row["t"] == ["ix", "οδοσ"]


def test_vocabulary_keeps_every_term(spark):
    terms = spark.range(0, 2**18 + 100, 1000).select(
        F.transform(F.sequence("id", F.least(F.col("id") + 999, F.lit(2**18 + 99))), lambda i: i.cast("string")).alias("tokens"))
    assert len(C.fit_vocabulary(terms).vocabulary) == 2**18 + 100
