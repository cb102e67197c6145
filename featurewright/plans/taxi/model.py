"""Trip-duration regression: boosted trees on ln(duration + 1)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.operators.metrics import rmsle
from featurewright.operators.models import assemble
from featurewright.plans.taxi.features import KEY, TARGET, load_trips, trip_features, trip_fold
from featurewright.session import materialize, new_run_dir
from featurewright.sources.csv import write_csv
from featurewright.sources.tables import read_table

# Columns that describe the trip but are not model inputs (ids, raw times,
# coordinates and their bins, the label itself).
NON_FEATURES = {
    KEY, TARGET, "pickup_date", "pickup_datetime", "dropoff_datetime", "dropoff_latitude", "dropoff_longitude",
    "dropoff_lat_bin", "dropoff_long_bin", "pickup_latitude", "pickup_longitude", "pickup_lat_bin",
    "pickup_long_bin", "center_latitude", "center_longitude", "store_and_fwd_flag",
}


MAX_ROUNDS = 30
#: Rounds without a new lowest holdout error after which fitting stops.
PATIENCE = 2


def duration_model(rounds: int = MAX_ROUNDS, step: float = 0.5, depth: int = 6, seed: int = 0) -> GBTRegressor:
    """Squared-error boosting with row and column sampling. Equal settings give equal trees,
    so a model of fewer rounds is the beginning of a longer one."""
    return GBTRegressor(maxIter=rounds, stepSize=step, maxDepth=depth, subsamplingRate=0.9,
                        featureSubsetStrategy="0.9", seed=seed, lossType="squared", labelCol="log_duration")


def stopping_round(errors: Sequence[float], patience: int = PATIENCE) -> tuple[int, int]:
    """(best round, last round fitted), both from 1, given the holdout error after each round."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        if i - best == patience:
            return best + 1, i + 1
    return best + 1, len(errors)


def fit_duration(table: DataFrame) -> tuple[GBTRegressionModel, list[tuple[int, float, float, bool]]]:
    """The model of the round with the lowest holdout error, and (round, train_rmse, valid_rmse,
    best) for every round up to the one where fitting stops."""
    train = table.filter(col(TARGET).isNotNull())
    fitted, holdout = train.filter(~F.col("is_holdout")), train.filter("is_holdout")
    longest = duration_model().fit(fitted)
    errors = [[math.sqrt(e) for e in longest.evaluateEachIteration(part, "squared")] for part in (fitted, holdout)]
    best, last = stopping_round(errors[1])
    history = [(i + 1, errors[0][i], errors[1][i], i + 1 == best) for i in range(last)]
    return (longest if best == MAX_ROUNDS else duration_model(best).fit(fitted)), history


def model_table(trips: DataFrame, routes: DataFrame, folds: int | None = None, holdout: int = 0,
                keep: Sequence[str] = ()) -> DataFrame:
    """Id, label, holdout mark and feature vector of every trip, and the columns to ``keep``, materialised.

    With ``folds``, group statistics leave out the trip's own fold, and ``holdout`` is the fold that ends the fit."""
    feats_df = trip_features(trips, routes, folds=folds).select("*", F.col("store_and_fwd").cast("int").alias("store_and_fwd_i"))
    features = [c for c in feats_df.columns if c not in NON_FEATURES and c not in ("store_and_fwd", "fold")]
    return materialize(assemble(
        feats_df.select("*", F.log1p(col(TARGET).cast("double")).alias("log_duration"),
                        (trip_fold(folds or 5) == holdout).alias("is_holdout")),
        features, [KEY, TARGET, "log_duration", "is_holdout", *keep]))


def duration_job(trips: DataFrame, routes: DataFrame, out_dir: str) -> DataFrame:
    """Fit, report the holdout error beside that of predicting the mean, and score the test trips."""
    table = model_table(trips, routes)
    model, _ = fit_duration(table)
    scored = model.transform(table)
    train = table.filter(col(TARGET).isNotNull())
    mean = train.filter(~F.col("is_holdout")).agg(F.avg("log_duration")).first()[0]
    holdout = scored.filter(col(TARGET).isNotNull() & F.col("is_holdout"))
    predictions = {"model": F.expm1("prediction"), "mean": F.expm1(F.lit(mean))}
    report = [rmsle(holdout.select(p.alias("pred"), col(TARGET)), "pred", TARGET).select(F.lit(name).alias("prediction"), "trips", "rmsle")
              for name, p in predictions.items()]
    write_csv(report[0].unionByName(report[1]).coalesce(1), f"{out_dir}/holdout_rmsle", header=True)
    pred = materialize(scored.filter(col(TARGET).isNull()).select(KEY, F.expm1("prediction").alias(TARGET)))
    write_csv(pred, f"{out_dir}/submission", header=True)
    return pred


def taxi_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error on fitted and holdout trips after every boosting round; saves the best round's model."""
    table = model_table(load_trips(spark, data_dir), read_table(spark, data_dir, "taxi_routes"))
    model, history = fit_duration(table)
    model.save(f"{new_run_dir(spark, 'taxi_training_history')}/model")
    return spark.createDataFrame(history, "round int, train_rmse double, valid_rmse double, best boolean")


def taxi_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole taxi job: features, boosted trees on log duration with a 20%
    holdout, test predictions written as a headered CSV id,trip_duration."""
    return duration_job(load_trips(spark, data_dir), read_table(spark, data_dir, "taxi_routes"),
                        new_run_dir(spark, "taxi_duration_job"))
