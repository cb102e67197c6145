"""Text-quality classifier: kernel ridge scores from random Fourier features, calibrated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.llm.columns import add_per_text, utf8
from featurewright.llm.labelled import labelled_sample
from featurewright.session import materialize

SEED = 7
N_FEATURES = 128
RIDGE = 1e-3
#: Labelled documents used for the fit, at most.
MAX_TRAINING_ROWS = 50_000

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SENTENCE_MARKS = b".,;:?'\"()-"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
STATISTICS = 12


def statistics(text: bytes) -> list[float]:
    """Twelve numbers that describe a UTF-8 text's make-up, whatever its language."""
    size = max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    lines = text.split(b"\n")
    letters, upper, digits, marks, space = (
        (len(text) - len(text.translate(None, group))) / size
        for group in (LETTERS, UPPER, DIGITS, SENTENCE_MARKS, WHITE_SPACE)
    )
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n * np.log1p(n),
        repeats / n,
        letters,
        upper / max(letters, 1e-9) if text else 0.0,
        digits,
        marks,
        1 - letters - digits - marks - space if text else 0.0,
        np.log1p(n / len(lines)),
        len(set(lines)) / len(lines),
        len(zstandard.compress(text, 3)) / size * np.log1p(size) if text else 0.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; small enough to travel with each task."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    levels: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return fourier((rows - self.mean) / self.scale) @ self.weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text is good, from 0 to 1.

        Calibration is flat in places; a thousandth of the uncalibrated score keeps the order.
        """
        if not texts:
            return np.zeros(0)
        raw = self.raw(np.array([statistics(t) for t in texts]))
        return 0.999 * np.interp(raw, self.boundaries, self.levels) + 0.001 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fourier(rows: np.ndarray) -> np.ndarray:
    """Random Fourier features, whose dot products approximate a Gaussian kernel; a 1 leads each row."""
    random = np.random.default_rng(SEED)
    directions = random.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, N_FEATURES))
    shifts = random.uniform(0, 2 * np.pi, N_FEATURES)
    waves = np.sqrt(2 / N_FEATURES) * np.cos(np.clip(rows, -8, 8) @ directions + shifts)
    return np.hstack([np.ones((len(rows), 1)), waves])


def _normal_equations(rows: DataFrame, mean: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of the features with each other and with the label.

    Every partition adds up its own; Spark adds the partitions' cells. The driver gets one
    number per pair of features.
    """
    width = N_FEATURES + 2
    above = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = np.array(batch.column(0).to_pylist()).reshape(-1, STATISTICS)
            table = np.hstack([fourier((values - mean) / scale), batch.column(1).to_numpy()[:, None]])
            total += table.T @ table
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(above[0]), dtype=np.int32), "part": total[above]})

    cells = rows.select("statistics", "label").mapInArrow(run, "cell int, part double")
    sums = cells.groupBy("cell").agg(F.sum("part").alias("total")).toPandas().sort_values("cell")
    full = np.zeros((width, width))
    full[above] = sums["total"]
    full = np.triu(full) + np.triu(full, 1).T
    return full[:-1, :-1], full[:-1, -1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit on up to ``max_rows`` labelled documents (1 good, 0 bad).

    Ridge regression on the Fourier features of standardised text statistics, then isotonic
    regression from its scores, rounded to thousandths, to the share of good documents.
    Without any labelled document every score is about one half.
    """
    sample = labelled_sample(docs, labels, label, doc_id, text, max_rows)
    rows = materialize(
        add_per_text(
            sample, ["label"], "text", "statistics array<double>",
            lambda column: {"statistics": [statistics(t) for t in utf8(column)]},
        )
    )
    values = [F.col("statistics")[i] for i in range(STATISTICS)]
    summary = rows.agg(F.count(F.lit(1)), *map(F.avg, values), *map(F.stddev_pop, values)).first()
    if not summary[0]:
        one = np.ones(STATISTICS)
        return QualityModel(0 * one, one, np.zeros(N_FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = np.array(summary[1 : STATISTICS + 1], float)
    scale = np.maximum(np.array(summary[STATISTICS + 1 :], float), 1e-6)
    products, target = _normal_equations(rows, mean, scale)
    ridge = RIDGE * summary[0] * np.diag([0.0] + [1.0 / N_FEATURES] * N_FEATURES)
    weights = np.linalg.solve(products + ridge + 1e-9 * np.eye(len(target)), target)

    @F.arrow_udf("double")
    def raw(column: pa.Array) -> pa.Array:
        table = np.array(column.to_pylist()).reshape(-1, STATISTICS)
        return pa.array(np.clip(fourier((table - mean) / scale) @ weights, -1, 2).round(3))

    bins = rows.groupBy(raw("statistics").alias("raw")).agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="n").fit(
        bins.select("raw", "share", F.col("n").cast("double"))
    )
    return QualityModel(mean, scale, weights, curve.boundaries.toArray(), curve.predictions.toArray())


def quality_scores(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the chance that its text is good.

    Null and empty texts are scored by the same statistics, all but zero. Repeated rows each
    get their own row, ids may be null, other columns are ignored.
    """
    return add_per_text(docs, [doc_id], text, "score double", lambda column: {"score": model.score(utf8(column))})


def quality_score(model: QualityModel, text: Column) -> Column:
    """The same score of a text column, for use in a filter."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(utf8(column)))

    return score(text)
