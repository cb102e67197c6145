"""Evaluation metrics as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import as_col, col
from featurewright.operators.ranking import prefix_sum


def exact_auc(df: DataFrame, score: str, label: str, group_by: Sequence[str] = (),
              groups: DataFrame | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half.

    Rows with a NULL score or label are left out. Positives and negatives are
    counted per distinct score (so heavy ties collapse to one row), negatives
    below each score come from a distributed prefix sum, and
    ``AUC = sum(pos * (neg_below + neg / 2)) / (P * N)``. All partial sums are
    integers or halves, so the result is exact up to the final division.
    Output: group columns, ``n``, ``positives``, ``auc`` (NULL with one class).
    Each row of ``groups`` gets a row, with ``n`` 0 if nothing can be scored.
    """
    g = list(group_by)
    base = df.filter(col(score).isNotNull() & col(label).isNotNull())
    per = base.groupBy(*g, col(score).alias("__s")).agg(
        F.sum((col(label) == 1).cast("long")).alias("__pos"),
        F.sum((col(label) != 1).cast("long")).alias("__neg"),
    )
    below = prefix_sum(per, ["__s"], {"__neg_below": F.col("__neg")}, g)
    agg = below.groupBy(*g).agg(
        F.sum(F.col("__pos") + F.col("__neg")).alias("n"),
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("__N"),
        F.sum(F.col("__pos") * (F.col("__neg_below").cast("double") + F.col("__neg") / 2.0)).alias("__U"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("__N") > 0),
                 F.col("__U") / (F.col("positives").cast("double") * F.col("__N").cast("double")))
    found = agg.select(*g, F.col("n").cast("long").alias("n"), F.col("positives").cast("long").alias("positives"),
                       auc.alias("auc"))
    return found if groups is None else groups.join(found, g, "left").fillna(0, ["n", "positives"])


def rmsle(df: DataFrame, prediction: str | Column, target: str | Column, group_by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error of ln(x + 1)."""
    d = F.log1p(as_col(prediction).cast("double")) - F.log1p(as_col(target).cast("double"))
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("trips"), F.sqrt(F.avg(d * d)).alias("rmsle"))


def top_k_indices(scores: Column, k: int = 3) -> Column:
    """Indexes of the k largest array elements, best first, smaller index on ties."""
    pairs = F.transform(scores, lambda s, i: F.struct((-s).alias("neg"), i.alias("idx")))
    return F.transform(F.slice(F.array_sort(pairs), 1, k), lambda p: p["idx"])


def argmax(scores: Column) -> Column:
    return F.element_at(top_k_indices(scores, 1), 1)


def log_softmax(logits: Column) -> Column:
    """Stable log-softmax of an array of logits."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))
    return F.transform(logits, lambda z: z - lse)


def softmax(logits: Column) -> Column:
    return F.transform(log_softmax(logits), lambda lp: F.exp(lp))


def cross_entropy(logits: Column, label: Column, eps: float = 0.0) -> Column:
    """Per-row cross-entropy with optional label smoothing ``eps``."""
    lp = log_softmax(logits)
    nll = -F.element_at(lp, label + 1)
    mean_nll = -F.aggregate(lp, F.lit(0.0), lambda acc, x: acc + x) / F.size(lp)
    return (1.0 - eps) * nll + eps * mean_nll


def mean_squared(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v) / F.size(a)


def binary_cross_entropy(x: Column, y: Column, clip: float = 1e-7) -> Column:
    """Mean of -(x ln q + (1-x) ln(1-q)) with q = y clipped to [clip, 1-clip]."""
    def term(xi, yi):
        q = F.least(F.greatest(yi, F.lit(clip)), F.lit(1.0 - clip))
        return -(xi * F.log(q) + (1.0 - xi) * F.log(1.0 - q))
    return F.aggregate(F.zip_with(x, y, term), F.lit(0.0), lambda acc, v: acc + v) / F.size(x)
