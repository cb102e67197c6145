"""Text operators: tokenising, term counts and TF-IDF as distributed
DataFrame plans (one row per document and term)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import as_col, col

# Maximal runs of Unicode letters and digits, or any single other non-space character.
TOKEN_PATTERN = r"(?U)[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]"


def lower_simple(text: Column) -> Column:
    """Lower case letter by letter (Unicode simple mapping).

    ``lower`` alone turns a dotted capital I into two characters and picks the Greek final
    sigma by its place in the word."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def tokens(text: str | Column, stop_words: Iterable[str] = ()) -> Column:
    """Lower-cased word and punctuation tokens in text order, stop words removed
    (repeats kept); a NULL text gives an empty array."""
    found = F.regexp_extract_all(lower_simple(as_col(text)), F.lit(TOKEN_PATTERN), 0)
    found = F.coalesce(found, F.array().cast("array<string>"))
    stop = sorted(set(stop_words))
    if not stop:
        return found
    return F.filter(found, lambda t: ~t.isin(stop))


def term_counts(docs: DataFrame, keys: Sequence[str], token_col: str = "tokens",
                stop_words: Iterable[str] = ()) -> DataFrame:
    """(keys..., term, count) for every term occurring in a document.

    Stop words are removed after exploding, by an anti-join with the fixed
    (and therefore safely broadcast) stop-word table, instead of testing
    every token against the whole list."""
    terms = docs.select(*[col(k) for k in keys], F.explode(token_col).alias("term"))
    stop = sorted(set(stop_words))
    if stop:
        stop_df = docs.sparkSession.createDataFrame([(w,) for w in stop], "term string")
        terms = terms.join(F.broadcast(stop_df), "term", "left_anti")
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))


def restrict_to_vocabulary(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep only terms of a fitted vocabulary (a frame with a ``term`` column)."""
    return counts.join(vocabulary.select("term").distinct(), "term", "left_semi")


def tfidf(counts: DataFrame, keys: Sequence[str], fit_counts: DataFrame, n_fit_docs: int) -> DataFrame:
    """Smoothed TF-IDF, ``count * (ln((1 + n) / (1 + df)) + 1)``, scaled to unit
    Euclidean length per document. Document frequencies come from
    ``fit_counts``; norms are a keyed aggregate joined back (no window)."""
    df_ = fit_counts.groupBy("term").agg(F.count(F.lit(1)).alias("__df"))
    idf = df_.select("term", (F.log((1.0 + n_fit_docs) / (1.0 + F.col("__df"))) + 1.0).alias("__idf"))
    w = counts.join(idf, "term").select(*keys, "term", (F.col("count") * F.col("__idf")).alias("__w"))
    norms = w.groupBy(*keys).agg(F.sqrt(F.sum(F.col("__w") * F.col("__w"))).alias("__norm"))
    return w.join(norms, list(keys)).select(*keys, "term", (F.col("__w") / F.col("__norm")).alias("tfidf"))
