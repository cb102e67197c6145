"""Passenger classifiers: kNN, kernel SVM, logistic, tree, forest and boosted
trees, their repeated-holdout comparison and the end-to-end survival job."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.operators.knn import knn_vote
from featurewright.operators.models import (
    RandomFourierFeatures,
    assemble,
    decision_tree,
    gbt,
    linear_svm,
    logistic,
    positive_probability,
    random_forest,
)
from featurewright.operators.ranking import global_index
from featurewright.plans.passengers.features import (
    KEY,
    LABEL,
    ORDINAL_FEATURES,
    flag_features,
    load_passengers,
    ordinal_features,
)
from featurewright.session import materialize, new_run_dir
from featurewright.sources.csv import write_csv

KNN_FEATURES = ["Pclass", "female", "SibSp", "Parch", "Fare0", "Age0"]


def _feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL)]


def passenger_knn(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Majority vote of the three nearest train passengers for each test passenger."""
    p = load_passengers(spark, data_dir).select(
        KEY, LABEL, "Pclass", (col("Sex") == "female").cast("int").alias("female"), "SibSp", "Parch",
        F.coalesce(col("Fare"), F.lit(0.0)).alias("Fare0"), F.coalesce(col("Age"), F.lit(0.0)).alias("Age0"))
    train = p.filter(col(LABEL).isNotNull())
    test = p.filter(col(LABEL).isNull())
    return knn_vote(train, test, KEY, LABEL, KNN_FEATURES, k).select(
        KEY, col(LABEL).cast("int").alias(LABEL), col("neighbours").cast("array<bigint>").alias("neighbours"))


class Candidate:
    """A named way to fit on a labelled frame and predict 0/1 for another."""

    def __init__(self, name: str, fit_predict: Callable[[DataFrame, DataFrame, list[str]], DataFrame]):
        self.name = name
        self.fit_predict = fit_predict


def _ml(make):
    def run(train: DataFrame, test: DataFrame, feats: list[str]) -> DataFrame:
        tr = assemble(train, feats, [KEY, LABEL])
        te = assemble(test, feats, [KEY])
        model = make(tr).setLabelCol(LABEL).setFeaturesCol("features").fit(tr)
        return model.transform(te).select(KEY, F.col("prediction").cast("int").alias("prediction"))
    return run


def _svm_rbf(train: DataFrame, test: DataFrame, feats: list[str]) -> DataFrame:
    # gamma = 1 / (d * variance of all feature values), the usual "scale" default.
    var = train.select(F.explode(F.array(*[col(f).cast("double") for f in feats])).alias("v")).agg(
        F.var_pop("v")).first()[0] or 1.0
    rff = RandomFourierFeatures(len(feats), 1.0 / (len(feats) * var))
    tr = rff.transform(train, feats, [KEY, LABEL])
    te = rff.transform(test, feats, [KEY])
    model = linear_svm().setLabelCol(LABEL).fit(tr)
    return model.transform(te).select(KEY, F.col("prediction").cast("int").alias("prediction"))


def _knn3(train: DataFrame, test: DataFrame, feats: list[str]) -> DataFrame:
    return knn_vote(train, test, KEY, LABEL, feats, 3).select(KEY, F.col(LABEL).alias("prediction"))


def candidates(train_rows: int) -> list[Candidate]:
    return [
        Candidate("logistic", _ml(lambda tr: logistic(train_rows))),
        Candidate("svm_rbf", _svm_rbf),
        Candidate("knn3", _knn3),
        Candidate("tree", _ml(lambda tr: decision_tree())),
        Candidate("forest", _ml(lambda tr: random_forest(100, 8))),
        Candidate("gbt", _ml(lambda tr: gbt(30, 0.1, 3, 1.0))),
    ]


def repeated_holdout(df: DataFrame, models: list[Candidate], repeats: int = 10, parallelism: int = 8) -> DataFrame:
    """Mean accuracy over seeded 80/20 holdouts; every model sees the same split."""
    feats = _feature_names(df)
    labelled = materialize(df.filter(col(LABEL).isNotNull()))
    test_size = math.ceil(0.2 * labelled.count())

    def split(i):
        # The holdout is the first fifth in the order of a hash of repeat and passenger.
        order = F.md5(F.concat(F.lit(f"{i}:"), col(KEY).cast("string")))
        return materialize(global_index(labelled.select("*", order.alias("__order")), ["__order", KEY], "__place"))

    splits = [split(i) for i in range(repeats)]

    def score(task):
        i, m = task
        hold = col("__place") < test_size
        train, test = (splits[i].filter(part).drop("__order", "__place") for part in (~hold, hold))
        pred = m.fit_predict(train, test, feats)
        acc = test.join(pred, KEY).agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("prediction") == col(LABEL)).cast("double")).alias("accuracy")).first()
        return (m.name, i, acc["test_rows"], acc["accuracy"])

    # Fits on small holdout splits are latency-bound; running them as
    # concurrent Spark jobs keeps the cluster busy.
    tasks = [(i, m) for i in range(repeats) for m in models]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(score, tasks))
    spark = df.sparkSession
    per = spark.createDataFrame(rows, "model string, repeat int, test_rows bigint, accuracy double")
    mean = per.groupBy("model").agg(F.lit(None).cast("int").alias("repeat"), F.max("test_rows").alias("test_rows"),
                                    F.avg("accuracy").alias("accuracy"))
    return per.unionByName(mean.select("model", "repeat", F.col("test_rows").cast("long"), "accuracy"))


def passenger_model_comparison(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Six classifiers compared by mean accuracy over repeated 80/20 holdouts."""
    df = ordinal_features(load_passengers(spark, data_dir))
    train_rows = df.filter(col(LABEL).isNotNull()).count()
    return repeated_holdout(df, candidates(int(train_rows * 0.8)), repeats)


def _split(df: DataFrame):
    return df.filter(col(LABEL).isNotNull()), df.filter(col(LABEL).isNull())


def passenger_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic model on ordinal features; coefficients ranked by value."""
    train, _ = _split(ordinal_features(load_passengers(spark, data_dir)))
    feats = list(ORDINAL_FEATURES)
    tr = assemble(train, feats, [LABEL])
    model = logistic(tr.count()).setLabelCol(LABEL).fit(tr)
    coefs = [(f, float(c)) for f, c in zip(feats, model.coefficients.toArray())]
    ranked = sorted(coefs, key=lambda fc: (-fc[1], fc[0]))
    return spark.createDataFrame([(f, c, i + 1) for i, (f, c) in enumerate(ranked)],
                                 "feature string, coefficient double, rank int")


def passenger_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unpruned tree on ordinal features; predictions for every passenger."""
    df = ordinal_features(load_passengers(spark, data_dir))
    train, _ = _split(df)
    feats = list(ORDINAL_FEATURES)
    model = decision_tree().setLabelCol(LABEL).fit(assemble(train, feats, [LABEL]))
    pred = model.transform(assemble(df, feats, [KEY, LABEL]))
    return pred.select(KEY, F.col("prediction").cast("int").alias(LABEL), col(LABEL).isNotNull().alias("is_train"))


def passenger_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel classifier (random Fourier features + linear SVM) on ordinal features."""
    train, test = _split(ordinal_features(load_passengers(spark, data_dir)))
    pred = _svm_rbf(train, test, list(ORDINAL_FEATURES))
    return pred.select(KEY, F.col("prediction").alias(LABEL))


def _prob_model(spark, data_dir, make, report_importances: bool = False):
    df = flag_features(load_passengers(spark, data_dir))
    feats = _feature_names(df)
    train, test = _split(df)
    model = make().setLabelCol(LABEL).fit(assemble(train, feats, [LABEL]))
    pred = model.transform(assemble(test, feats, [KEY]))
    prob = positive_probability(pred)
    out = pred.select(KEY, F.when(prob > 0.5, 1).otherwise(0).alias(LABEL), prob.alias("probability"))
    if report_importances:
        imp = sorted(zip(feats, model.featureImportances.toArray()), key=lambda t: (-t[1], t[0]))
        report = spark.createDataFrame([(f, float(v)) for f, v in imp], "feature string, importance double")
        write_csv(report.coalesce(1), new_run_dir(spark, "passenger_gbt_importances"), header=True)
    return out


def passenger_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 trees on the flag features; test survival and probability."""
    return _prob_model(spark, data_dir, lambda: random_forest(100, 8))


def passenger_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the flag features; writes ranked importances."""
    return _prob_model(spark, data_dir, lambda: GBTClassifier(maxIter=50, maxDepth=3, stepSize=0.1, seed=0),
                       report_importances=True)


def write_submission(pred: DataFrame, out_dir: str) -> str:
    """Headered CSV of predictions, one file per partition."""
    return write_csv(pred, f"{out_dir}/submission", header=True)


def passenger_survival_job(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Whole job: flag features, candidate comparison by repeated holdout, refit
    of the best candidate on all train rows, headered CSV of test predictions."""
    df = materialize(flag_features(load_passengers(spark, data_dir)))
    train, test = _split(df)
    n = train.count()
    pool = [c for c in candidates(int(n * 0.8)) if c.name in ("logistic", "forest", "gbt")]
    scores = repeated_holdout(df, pool, repeats)
    out_dir = new_run_dir(spark, "passenger_survival_job")
    write_csv(scores.coalesce(1), f"{out_dir}/holdout_accuracy", header=True)
    best = scores.filter(F.col("repeat").isNull()).orderBy(F.desc("accuracy"), "model").first()["model"]
    chosen = next(c for c in pool if c.name == best)
    pred = chosen.fit_predict(train, test, _feature_names(df)).select(KEY, F.col("prediction").alias(LABEL))
    pred = materialize(pred)
    write_submission(pred, out_dir)
    return pred
