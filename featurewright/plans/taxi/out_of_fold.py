"""Durations predicted for trips that neither the model nor its features have seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.operators.metrics import rmsle
from featurewright.plans.taxi.features import KEY, TARGET, load_trips, trip_fold
from featurewright.plans.taxi.model import fit_duration, model_table
from featurewright.session import materialize, new_run_dir
from featurewright.sources.csv import write_csv
from featurewright.sources.tables import read_table

FOLDS = 5
SPEEDS = {"hour_speed": "avg_speed_h-gby-hour", "date_speed": "avg_speed_h-gby-pickup_date"}


def fold_predictions(train: DataFrame, routes: DataFrame, fold: int, folds: int = FOLDS) -> DataFrame:
    """``id, fold, hour_speed, date_speed, prediction`` of one fold's trips.

    Their durations are hidden before anything is fitted, so centroids, group speeds, trees and the
    number of boosting rounds come from the other folds."""
    hidden = train.withColumn(TARGET, F.when(trip_fold(folds) != fold, col(TARGET)))
    own = trip_fold(folds) == fold
    table = model_table(hidden, routes, folds, (fold + 1) % folds, list(SPEEDS.values()))
    model, _ = fit_duration(table)
    speeds = [col(source).alias(name) for name, source in SPEEDS.items()]
    scored = model.transform(table.where(own))
    return materialize(scored.select(KEY, F.lit(fold).alias("fold"), *speeds, F.expm1("prediction").alias("prediction")))


def out_of_fold_durations(trips: DataFrame, routes: DataFrame, out_dir: str, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold predictions of all trips with a duration; writes the log error per fold and over all."""
    train = trips.where(col(TARGET).isNotNull())
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(lambda fold: fold_predictions(train, routes, fold, folds), range(folds)))
    found = reduce(DataFrame.unionByName, parts)
    judged = found.join(train.select(KEY, TARGET).dropDuplicates([KEY]), KEY)
    per_fold = rmsle(judged, "prediction", TARGET, ["fold"])
    overall = rmsle(judged, "prediction", TARGET).select(F.lit(None).cast("int").alias("fold"), "trips", "rmsle")
    write_csv(per_fold.unionByName(overall).coalesce(1), f"{out_dir}/log_error", header=True)
    return found


def taxi_out_of_fold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest error of the duration model: every train trip predicted without its own fold."""
    return out_of_fold_durations(load_trips(spark, data_dir), read_table(spark, data_dir, "taxi_routes"),
                                 new_run_dir(spark, "taxi_out_of_fold_job"))
