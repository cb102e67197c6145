import math

from pyspark.sql import functions as F

from featurewright.operators.aggregation import other_fold_means
from featurewright.plans.taxi import features as T
from featurewright.plans.taxi.out_of_fold import fold_predictions, taxi_out_of_fold_job
from featurewright.sources.tables import read_table


def test_means_leave_out_the_own_fold(spark):
    rows = [("a", 0, 1.0), ("a", 0, 3.0), ("a", 1, 10.0), ("a", 2, None), ("b", 1, 7.0), (None, 0, 2.0), (None, 2, 4.0)]
    table = spark.createDataFrame(rows, "g string, fold int, x double")
    got = {(r.g, r.fold): (r.mean, r.n) for r in other_fold_means(table, ["g"], "fold", 3, {"mean": "x"}, "n").collect()}
    want = {}
    for group in ("a", "b", None):
        for fold in range(3):
            others = [x for g, f, x in rows if g == group and f != fold]
            known = [x for x in others if x is not None]
            if others:
                want[group, fold] = (sum(known) / len(known) if known else None, len(others))
    assert got == want


def test_durations_of_a_fold_do_not_reach_its_predictions(spark, sf001):
    trips = T.load_trips(spark, sf001).where("trip_duration is not null")
    routes = read_table(spark, sf001, "taxi_routes")
    changed = trips.withColumn("trip_duration", F.when(T.trip_fold(5) == 2, 9 * F.col("trip_duration") + 1).otherwise(F.col("trip_duration")))
    before, after = ({r.id: r for r in fold_predictions(t, routes, 2).collect()} for t in (trips, changed))
    assert before.keys() == after.keys() == {r.id for r in trips.where(T.trip_fold(5) == 2).collect()}
    for key, row in before.items():
        for x, y in zip(row[2:], after[key][2:]):
            assert x == y or math.isclose(x, y, rel_tol=1e-9)


def test_every_train_trip_is_predicted_better_than_by_the_mean(spark, sf01):
    trips = {r.id: r for r in T.geo_calendar(T.load_trips(spark, sf01)).where("trip_duration is not null").withColumn("fold", T.trip_fold(5)).collect()}
    rows = taxi_out_of_fold_job(spark, sf01).collect()
    assert sorted(r.id for r in rows) == sorted(trips)
    logs = {key: math.log1p(t.trip_duration) for key, t in trips.items()}
    mean = sum(logs.values()) / len(logs)
    error = sum((math.log1p(r.prediction) - logs[r.id]) ** 2 for r in rows)
    assert error <= 0.81 * sum((x - mean) ** 2 for x in logs.values())
    for r in rows[:20]:
        own = trips[r.id]
        same = [1000 * t.haversine_distance / t.trip_duration for t in trips.values() if t.hour == own.hour and t.fold != own.fold and t.trip_duration]
        assert r.fold == own.fold and (math.isclose(r.hour_speed, sum(same) / len(same)) if same else r.hour_speed is None)
