"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.columns import add_per_text, strings
from featurewright.llm.fuzzy_lexicon import Entry, FuzzyLexicon
from featurewright.llm.labelled import labelled_sample
from featurewright.session import materialize

#: Labelled documents used for the fit, at most.
MAX_TRAINING_ROWS = 50_000
#: An entry is at least so many times as frequent in toxic texts, and so many uses are needed.
MIN_RATIO = 8
MIN_USES = 5
#: Letters of a stem.
MIN_STEM, MAX_STEM = 4, 10

#: Words on either side of a hit that tell quotation from abuse.
WINDOW = 6
QUOTED = 0.25
PUNCTUATION = ".,;:!?\"'()[]{}<>#*$%&|«»„“”‘’`"
QUOTES = frozenset("\"'«»„“”‘’`")
#: Words that report what someone else said, and words that address the reader.
REPORTING = frozenset("said says wrote quote quoted called word term slur dit écrit mot sagte schrieb wort dijo palabra".split())
ADDRESSING = frozenset("you your you're u toi vous du dich ihr eres usted".split())


def distinct_words(text: str) -> set[str]:
    """Lower-case words without the punctuation around them."""
    return {w.strip(PUNCTUATION) for w in set(text.lower().split())}


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts of a partition have each word."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(strings(batch.column(0)), batch.column(1).to_pylist()):
            (toxic if label > 0 else other).update(distinct_words(text) - {""})
        words = list(toxic.keys() | other.keys())
        counts = {"word": words, "toxic": [toxic[w] for w in words], "other": [other[w] for w in words]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts["word"], pa.string()), pa.array(counts["toxic"], pa.int64()), pa.array(counts["other"], pa.int64())],
            list(counts),
        )


def learn_lexicon(sample: DataFrame) -> list[Entry]:
    """Words and word stems that mark toxic texts, weighted by their log-odds.

    ``sample`` has columns ``text, label``; as its size is bounded, so is the lexicon's. A stem
    stands for three or more words.
    """
    sizes = {row.toxic: row["count"] for row in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return []
    words = sample.select("text", "label").mapInArrow(count_words, "word string, toxic long, other long")
    words = materialize(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    lengths = F.sequence(F.lit(MIN_STEM), F.least(F.length("word") - 1, F.lit(MAX_STEM)))
    stems = (
        words.where(F.length("word") > MIN_STEM)
        .select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("word"), "toxic", "other")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum(F.signum("toxic")).alias("words"))
        .where("words >= 3")
    )
    odds = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((F.col("other") + 0.5) / (sizes[False] + 1))
    found = (
        words.withColumn("stem", F.lit(False))
        .unionByName(stems.drop("words").withColumn("stem", F.lit(True)))
        .withColumn("weight", odds)
        .where((F.col("toxic") >= MIN_USES) & (F.col("weight") >= log(MIN_RATIO)))
        .orderBy("word", "stem")
    )
    return [Entry(row.word, row.weight, row.stem) for row in found.collect()]


def context_factor(words: list[str], at: int, hits: dict[str, float]) -> float:
    """1 for a word used in abuse, less for one that the text only quotes."""
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    opened = any(w[0] in QUOTES for w in [*before, words[at]])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in [words[at], *after])
    near = [w.strip(PUNCTUATION) for w in [*before, *after]]
    quoting = 2 * (opened and closed) + sum(w in REPORTING for w in near)
    abusive = sum(w in ADDRESSING for w in near) + sum(w in hits for w in {*before, *after} - {words[at]})
    return QUOTED if quoting > abusive else 1.0


def evidence(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """Four figures for the classifier: weight of all hits, its density, distinct hits, length."""
    words = text.lower().split()
    hits = {w: v for w in set(words) if (v := lexicon.weight(w.strip(PUNCTUATION)))}
    total = sum(hits[w] * context_factor(words, i, hits) for i, w in enumerate(words) if w in hits) if hits else 0.0
    return [log1p(total), log1p(100 * total / max(1, len(words))), log1p(len(hits)), log1p(len(words))]


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon with the weights of its evidence."""

    entries: list[Entry]
    coefficients: list[float]
    intercept: float

    def score(self, texts: list[str], lexicon: FuzzyLexicon) -> np.ndarray:
        rows = np.array([evidence(t, lexicon) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(rows @ self.coefficients + self.intercept, -30, 30)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Learn the lexicon and its logistic weights from up to ``max_rows`` labelled documents.

    Without toxic or without other labelled documents there is nothing to learn, and every
    score is one half.
    """
    sample = materialize(labelled_sample(docs, labels, label, doc_id, text, max_rows))
    entries = learn_lexicon(sample)
    if not entries:
        return ToxicityModel([], [0.0] * 4, 0.0)

    def compute(column: pa.Array) -> dict[str, list]:
        lexicon = FuzzyLexicon(entries)
        return {"evidence": [evidence(t, lexicon) for t in strings(column)]}

    rows = add_per_text(sample, ["label"], "text", "evidence array<double>", compute)
    rows = materialize(rows).select("label", array_to_vector("evidence").alias("features"))
    fit = LogisticRegression(labelCol="label", regParam=1e-3).fit(rows)
    return ToxicityModel(entries, [float(c) for c in fit.coefficients], float(fit.intercept))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance that its text is toxic.

    Null and empty texts have no hits and a low score. Repeated rows each get their own row,
    ids may be null, other columns are ignored.
    """
    lexicons: list[FuzzyLexicon] = []

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        if not lexicons:
            lexicons.append(FuzzyLexicon(model.entries))
        return {"score": model.score(strings(column), lexicons[0])}

    return add_per_text(docs, [doc_id], text, "score double", compute)
