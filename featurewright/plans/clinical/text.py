"""Clinical texts and variants: parsing, ingest, tokens, TF-IDF and the
text classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, ElementwiseProduct, IDF, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col, md5_bucket
from featurewright.functions.stopwords import ENGLISH_STOP_WORDS
from featurewright.operators.text import restrict_to_vocabulary, term_counts, tfidf, tokens
from featurewright.session import materialize, new_run_dir
from featurewright.sources.csv import write_csv
from featurewright.sources.tables import read_table, table_path

HEADER = "ID,Text"
DELIM = "||"
TEXT_SCHEMA = "source string, line string"
VARIANT_SCHEMA = "ID long, Gene string, Variation string, Class long, split string"
SPLITS = {"training_text": "train", "test_text": "test"}
KEYS = ["split", "ID"]


def _split_of(source):
    return (F.when(source == "training_text", "train").when(source == "test_text", "test"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """All non-header lines with split, raw ID text, parsed ID, Text and a
    validity reason (NULL when the line is well formed)."""
    body = lines.filter(~F.coalesce(col("line") == HEADER, F.lit(False)))
    pos = F.instr(col("line"), DELIM)
    id_text = F.when(pos > 0, F.substring_index(col("line"), DELIM, 1))
    text = F.when(pos > 0, F.expr("substr(line, instr(line, '||') + 2)"))
    id_ok = id_text.rlike(r"^[+-]?[0-9]+$")
    parsed_id = F.when(id_ok, F.expr("try_cast(substring_index(line, '||', 1) AS BIGINT)"))
    reason = F.when(pos == 0, "no_delimiter").when(parsed_id.isNull(), "bad_id")
    return body.select(
        _split_of(col("source")).alias("split"), col("line"), parsed_id.alias("ID"),
        F.when(~text.isin("", "null"), text).alias("Text"), reason.alias("reason"))


def parse_texts(lines: DataFrame) -> DataFrame:
    """One row per well-formed ``ID||text`` line: split, ID, Text."""
    return parsed_lines(lines).filter(F.col("reason").isNull()).select("split", "ID", "Text")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_texts(read_table(spark, data_dir, "clinical_texts"))


def clinical_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed variant texts with their length in code points."""
    t = load_texts(spark, data_dir)
    return t.select("split", "ID", "Text", F.coalesce(F.char_length("Text"), F.lit(0)).cast("int").alias("n_chars"))


def clinical_variant_text_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants with their texts by (split, ID); variants without text kept."""
    v = read_table(spark, data_dir, "clinical_variants")
    return v.join(load_texts(spark, data_dir), KEYS, "left").select("split", "ID", "Gene", "Variation", "Class", "Text")


def with_tokens(texts: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    return texts.select("*", tokens(col("Text"), stop_words).alias("tokens"))


def clinical_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of every parsed text, stop words removed."""
    return with_tokens(load_texts(spark, data_dir)).select("split", "ID", "tokens")


def vocab_counts(texts: DataFrame, stop_words=ENGLISH_STOP_WORDS):
    """Counts of vocabulary terms per (split, ID); vocabulary fitted on train texts."""
    counts = term_counts(with_tokens(texts, ()), KEYS, stop_words=stop_words)
    vocab = counts.filter(col("split") == "train").select("term")
    return restrict_to_vocabulary(counts, vocab)


def clinical_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-text counts of terms in the train vocabulary."""
    return vocab_counts(load_texts(spark, data_dir)).select("split", "ID", "term", F.col("count").cast("long"))


def clinical_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights with document frequencies from train texts."""
    texts = load_texts(spark, data_dir)
    counts = materialize(vocab_counts(texts))
    n = texts.filter(col("split") == "train").select(*KEYS).distinct().count()
    return tfidf(counts, KEYS, counts.filter(col("split") == "train"), n)


def clinical_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train variants per (gene, class) with the class share within the gene."""
    v = read_table(spark, data_dir, "clinical_variants").filter((col("split") == "train") & col("Class").isNotNull())
    per = v.groupBy("Gene", "Class").agg(F.count(F.lit(1)).alias("n"))
    genes = v.groupBy("Gene").agg(F.count(F.lit(1)).alias("gene_n"))
    return per.join(genes, "Gene").select("Gene", "Class", "n", "gene_n", (F.col("n") / F.col("gene_n")).alias("share"))


def ingest_clinical(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate and write clean text and variant tables keyed by (split, ID),
    with a quarantine of bad rows and their reasons; returns row counts."""
    lines = parsed_lines(spark.read.schema(TEXT_SCHEMA).parquet(table_path(data_dir, "clinical_texts")))
    dup = lines.filter(F.col("reason").isNull()).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    texts = lines.join(dup.select(*KEYS, F.lit(True).alias("__dup")), KEYS, "left").select(
        "split", "ID", "Text", "line",
        F.coalesce(F.col("reason"), F.when(F.col("__dup"), F.lit("duplicate_id"))).alias("reason"))
    texts = materialize(texts)
    variants = spark.read.schema(VARIANT_SCHEMA).parquet(table_path(data_dir, "clinical_variants"))
    vdup = variants.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    variants = variants.join(vdup.select(*KEYS, F.lit(True).alias("__dup")), KEYS, "left").select(
        *[col(c) for c in variants.columns],
        F.when(F.col("__dup"), "duplicate_id").when(col("Gene").isNull() | col("Variation").isNull(),
                                                     "missing_field").alias("reason"))
    variants = materialize(variants)
    texts.filter(F.col("reason").isNull()).select("split", "ID", "Text").write.partitionBy("split").parquet(f"{out_dir}/texts")
    variants.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/variants")
    q = texts.filter(F.col("reason").isNotNull()).select(F.lit("texts").alias("table"), "reason", F.col("line").alias("row"))
    q = q.unionByName(variants.filter(F.col("reason").isNotNull()).select(
        F.lit("variants").alias("table"), "reason", F.to_json(F.struct("ID", "Gene", "Variation", "Class", "split")).alias("row")))
    q.write.parquet(f"{out_dir}/quarantine")
    counts = []
    for name, df in (("texts", texts), ("variants", variants)):
        counts.append(df.groupBy(F.lit(name).alias("table")).agg(
            F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")))
    c = reduce(DataFrame.unionByName, counts)
    return c.select("table", F.inline(F.array(
        F.struct(F.lit("kept").alias("outcome"), F.col("kept").cast("long").alias("rows")),
        F.struct(F.lit("quarantined").alias("outcome"), F.col("quarantined").cast("long").alias("rows")))))


def clinical_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean keyed text and variant tables plus a quarantine, in a fresh run folder."""
    return ingest_clinical(spark, data_dir, new_run_dir(spark, "clinical_text_ingest"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per variant: its texts joined by (split, ID); no text is an empty text."""
    texts = load_texts(spark, data_dir).groupBy(*KEYS).agg(
        F.array_join(F.collect_list(F.coalesce(col("Text"), F.lit(""))), " ").alias("Text"))
    v = read_table(spark, data_dir, "clinical_variants").select("split", "ID", "Class").distinct()
    docs = v.join(texts, KEYS, "left").select("split", "ID", "Class", F.coalesce(col("Text"), F.lit("")).alias("Text"))
    return docs.select("*", tokens(col("Text"), ENGLISH_STOP_WORDS).alias("tokens"))


def fit_vocabulary(rows: DataFrame) -> CountVectorizerModel:
    """All terms of the ``tokens`` column, whatever their number."""
    return CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=2**31 - 1, minDF=1.0).fit(rows)


def fit_text_model(fit_rows: DataFrame, reg_param: float = 1e-3):
    """TF-IDF (smoothed, unit length) and a one-vs-rest linear SVM fitted on ``fit_rows``.

    Every term of the fitted texts counts. A linear model has a weight for each
    term and class, so the driver needs room for those and for the vocabulary.
    """
    cv = fit_vocabulary(fit_rows)
    counted = cv.transform(fit_rows)
    idf_model = IDF(inputCol="tf", outputCol="__idf_unused").fit(counted)
    scale = ElementwiseProduct(inputCol="tf", outputCol="tfidf_raw",
                               scalingVec=Vectors.dense([v + 1.0 for v in idf_model.idf.toArray()]))
    norm = Normalizer(inputCol="tfidf_raw", outputCol="features", p=2.0)
    classes = sorted(r[0] for r in fit_rows.select("Class").distinct().collect())
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    back = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(float(i)), F.lit(c))])
    train = norm.transform(scale.transform(counted)).select(
        "features", F.element_at(index, col("Class")).alias("label"))
    ovr = None
    if len(classes) > 1:
        ovr = OneVsRest(classifier=LinearSVC(regParam=reg_param, maxIter=100, standardization=False),
                        parallelism=8).fit(train)

    def predict(rows: DataFrame) -> DataFrame:
        feats = norm.transform(scale.transform(cv.transform(rows)))
        if ovr is None:
            return feats.select("*", F.lit(classes[0]).cast("long").alias("predicted"))
        return ovr.transform(feats).select("*", F.element_at(back, F.col("prediction")).cast("long").alias("predicted"))

    return predict


def clinical_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clinical job: holdout accuracy report, refit on all train variants,
    headered CSV of predicted test classes."""
    docs = materialize(_documents(spark, data_dir))
    train = docs.filter((col("split") == "train") & col("Class").isNotNull())
    hold = md5_bucket(1001, col("ID"), 5) == 0
    predict = fit_text_model(train.filter(~hold))
    scored = predict(train.filter(hold))
    report = scored.agg(F.count(F.lit(1)).alias("rows"),
                        F.avg((F.col("predicted") == col("Class")).cast("double")).alias("accuracy"))
    out_dir = new_run_dir(spark, "clinical_text_classifier")
    write_csv(report.coalesce(1), f"{out_dir}/holdout_accuracy", header=True)
    final = fit_text_model(train)
    test = docs.filter(col("split") == "test")
    pred = materialize(final(test).select("ID", F.col("predicted").alias("Class")))
    write_csv(pred, f"{out_dir}/submission", header=True)
    return pred
