"""Model fitting helpers on top of ``pyspark.ml``.

Learners here read one assembled vector column. Spark's tree learners do not
accept missing values, so NULL, NaN and infinities are turned into 0 in the
same projection that assembles the vector.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col, non_finite_to_zero


def assemble(df: DataFrame, features: Sequence[str], keep: Sequence[str], out: str = "features") -> DataFrame:
    """Keep ``keep`` columns and one dense vector of the sanitised features."""
    arr = F.array(*[non_finite_to_zero(c) for c in features])
    return df.select(*[col(k) for k in keep], array_to_vector(arr).alias(out))


def positive_probability(pred: DataFrame, prob_col: str = "probability") -> Column:
    """Probability of class 1; 0 from a model that was fitted on rows of class 0 only."""
    return F.coalesce(F.get(vector_to_array(F.col(prob_col)), F.lit(1)), F.lit(0.0))


def balanced_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Class weights n / (classes * n_class), as in "balanced" class weighting."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total, k = sum(counts.values()), len(counts)
    m = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(total / (k * n)))])
    return df.select("*", F.element_at(m, col(label)).cast("double").alias(out))


def logistic(train_rows: int, C: float = 1.0, max_iter: int = 100) -> LogisticRegression:
    """L2 logistic regression with penalty strength matching ``C`` per row."""
    return LogisticRegression(regParam=1.0 / (C * max(train_rows, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=max_iter)


def decision_tree(max_depth: int = 30, seed: int = 0) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=1, minInfoGain=0.0, maxBins=64, seed=seed)


def random_forest(num_trees: int = 100, max_depth: int = 10, subset: str = "sqrt", bootstrap: bool = True,
                  seed: int = 0, weight_col: str | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy=subset,
                                bootstrap=bootstrap, seed=seed, subsamplingRate=1.0)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def gbt(max_iter: int = 50, step: float = 0.1, depth: int = 5, subsample: float = 0.8, seed: int = 0,
        validation_col: str | None = None, weight_col: str | None = None) -> GBTClassifier:
    g = GBTClassifier(maxIter=max_iter, stepSize=step, maxDepth=depth, subsamplingRate=subsample, seed=seed,
                      featureSubsetStrategy="all")
    if validation_col:
        g.setValidationIndicatorCol(validation_col).setValidationTol(0.001)
    if weight_col:
        g.setWeightCol(weight_col)
    return g


class RandomFourierFeatures:
    """Random Fourier features approximating an RBF kernel (Rahimi and Recht, 2007).

    ``z(x) = sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)`` and
    ``b ~ U(0, 2 pi)``; a linear model on ``z`` approximates a kernel machine.
    The D x d weights are drawn once from the seed and applied as array
    expressions, so scoring stays inside the JVM.
    """

    def __init__(self, num_inputs: int, gamma: float, components: int = 300, seed: int = 7):
        rng = random.Random(seed)
        sd = math.sqrt(2.0 * gamma)
        self.w = [[rng.gauss(0.0, sd) for _ in range(num_inputs)] for _ in range(components)]
        self.b = [rng.uniform(0.0, 2.0 * math.pi) for _ in range(components)]
        self.scale = math.sqrt(2.0 / components)

    def transform(self, df: DataFrame, features: Sequence[str], keep: Sequence[str], out: str = "features") -> DataFrame:
        x = F.array(*[non_finite_to_zero(c) for c in features])
        w, b = F.lit(self.w), F.lit(self.b)

        def component(wk, k):
            dot = F.aggregate(F.zip_with(wk, x, lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
            return F.lit(self.scale) * F.cos(dot + F.element_at(b, k + 1))

        return df.select(*[col(k) for k in keep], array_to_vector(F.transform(w, component)).alias(out))


def linear_svm(reg: float = 0.01, max_iter: int = 50) -> LinearSVC:
    return LinearSVC(regParam=reg, maxIter=max_iter)
