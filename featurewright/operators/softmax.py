"""Softmax classification trained epoch by epoch, with its history."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = 16


def probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class probabilities of each row; the last row of ``weights`` is the intercept."""
    logits = features @ weights[:-1] + weights[-1]
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(-1, width)


def _pass(train: DataFrame, weights: np.ndarray, step: float, decay: float) -> np.ndarray:
    """One pass over the train rows: every partition descends from the same weights, and the
    results are averaged by the partitions' row counts."""
    shape = weights.shape

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = weights.copy(), 0
        for batch in batches:
            features, labels = _matrix(batch.column(0), shape[0] - 1), batch.column(1).to_numpy()
            for start in range(0, len(labels), BATCH):
                x, y = features[start : start + BATCH], labels[start : start + BATCH]
                error = probabilities(x, own)
                error[np.arange(len(y)), y] -= 1
                own[:-1] -= step * (x.T @ error / len(y) + decay * own[:-1])
                own[-1] -= step * error.mean(axis=0)
                rows += len(y)
        if rows:
            part = pa.array(own.ravel() * rows)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(range(own.size), pa.int32()), "part": part, "rows": [rows] * own.size})

    parts = train.select("features", F.col("label").cast("int")).mapInArrow(descend, "cell int, part double, rows long")
    mean = parts.groupBy("cell").agg((F.sum("part") / F.sum("rows")).alias("weight")).toPandas().sort_values("cell")
    return mean["weight"].to_numpy().reshape(shape) if len(mean) else weights


def score(rows: DataFrame, weights: np.ndarray, key: str) -> DataFrame:
    """``key, probabilities`` of rows with a ``features`` array."""

    @F.arrow_udf("array<double>")
    def score_batch(column: pa.Array) -> pa.Array:
        return pa.array(list(probabilities(_matrix(column, len(weights) - 1), weights)), pa.list_(pa.float64()))

    return rows.select(key, score_batch("features").alias("probabilities"))


def _measure(rows: DataFrame, weights: np.ndarray, top: int) -> dict[str, tuple[float, float, float]]:
    """Mean cross-entropy, accuracy and top-``top`` accuracy of each ``split``."""

    @F.arrow_udf("struct<loss: double, hit: double, near: double>")
    def judge(features: pa.Array, labels: pa.Array) -> pa.Array:
        chances, own = probabilities(_matrix(features, len(weights) - 1), weights), labels.to_numpy()
        loss = -np.log(np.maximum(chances[np.arange(len(own)), own], 1e-300))
        best = np.argsort(-chances, axis=1, kind="stable")[:, :top] == own[:, None]
        return pa.StructArray.from_arrays([pa.array(loss), pa.array(best[:, 0] * 1.0), pa.array(best.any(axis=1) * 1.0)], ["loss", "hit", "near"])

    judged = rows.select("split", judge("features", F.col("label").cast("int")).alias("j"))
    means = judged.groupBy("split").agg(*[F.avg(f"j.{name}").alias(name) for name in ("loss", "hit", "near")])
    return {r.split: (r.loss, r.hit, r.near) for r in means.collect()}


def save_weights(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write a model as a table with one row of class weights per input, the intercept last."""
    rows = [(i, [float(w) for w in row]) for i, row in enumerate(weights)]
    spark.createDataFrame(rows, "input int, weights array<double>").coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    return np.array([r.weights for r in spark.read.parquet(path).orderBy("input").collect()])


@dataclass(frozen=True)
class Training:
    """Weights of the best epoch, and one row per epoch: epoch, train_loss, val_loss, train_acc, val_acc, best."""

    weights: np.ndarray
    history: list[tuple[int, float, float, float, float, bool]]


def train_softmax(
    rows: DataFrame, inputs: int, classes: int, epochs: int = 20, step: float = 0.3, decay: float = 0.01, top: int = 1
) -> Training:
    """Fit on the 'train' rows of ``features, label, split``; the epoch with the best top-``top`` accuracy
    on the 'valid' rows is kept, the earliest on ties. Read ``rows`` from a materialised frame: each
    epoch passes over it twice."""
    rows = rows.filter(F.col("split").isin("train", "valid"))
    train = rows.filter(F.col("split") == "train")
    weights, found = np.zeros((inputs + 1, classes)), []
    for epoch in range(1, epochs + 1):
        weights = _pass(train, weights, step / np.sqrt(epoch), decay)
        measured = _measure(rows, weights, top)
        (train_loss, train_acc, _), (val_loss, val_acc, val_top) = (measured.get(s, (None,) * 3) for s in ("train", "valid"))
        found.append((epoch, train_loss, val_loss, train_acc, val_acc, val_top, weights))
    best = max(found, key=lambda e: (e[5] or 0.0, -e[0]))
    return Training(best[6], [(*e[:5], e[0] == best[0]) for e in found])
