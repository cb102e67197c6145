import os

import pytest
from pyspark.sql import functions as F

from featurewright.plans.taxi import features as T
from featurewright.plans.taxi.model import MAX_ROUNDS, PATIENCE, stopping_round, taxi_training_history
from featurewright.sql import reference_sql
from featurewright.streaming import trips as S
from tests.oracle import assert_same

CHECKED = [
    (T, "featurewright.plans.taxi", "taxi_geo_calendar_features"),
    (T, "featurewright.plans.taxi", "taxi_route_files_union"),
    (T, "featurewright.plans.taxi", "taxi_route_enrich"),
    (T, "featurewright.plans.taxi", "taxi_endpoint_points"),
    (T, "featurewright.plans.taxi", "taxi_grid_cell_speed"),
    (T, "featurewright.plans.taxi", "taxi_holdout_rmsle"),
    (S, "featurewright.streaming", "taxi_hourly_stream_counts"),
    (S, "featurewright.streaming", "taxi_trip_stream_ingest"),
]


@pytest.mark.parametrize("mod,pkg,name", CHECKED, ids=[c[2] for c in CHECKED])
def test_matches_reference_sql(spark, sf01, mod, pkg, name):
    assert_same(getattr(mod, name)(spark, sf01), sf01, reference_sql(pkg, name))


def test_grid_speed_on_larger_table(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(T.taxi_grid_cell_speed(spark, sf, min_trips=5), sf,
                reference_sql("featurewright.plans.taxi", "taxi_grid_cell_speed").replace(">= 100", ">= 5"))


def test_clusters_are_nearest(spark, sf01):
    trips = T.load_trips(spark, sf01)
    cents = T.fit_centroids(trips, 20)
    rows = T.with_clusters(trips, cents).select("pickup_latitude", "pickup_longitude", "pickup_cluster").collect()
    for r in rows:
        d = [(r[0] - c[0]) ** 2 + (r[1] - c[1]) ** 2 for c in cents]
        assert d[r[2]] <= min(d) + 1e-15


def test_stream_restart_resumes(spark, sf01, tmp_path):
    src = S.table_pattern(sf01, "taxi_trips")
    out = str(tmp_path / "ingest")
    first = S.ingest_trips(spark, src, out).count()
    again = S.ingest_trips(spark, src, out).count()
    assert first == again


def test_centroids_are_means_of_their_points(spark, sf01):
    from collections import defaultdict

    trips = T.load_trips(spark, sf01)
    cents = T.fit_centroids(trips, 100)
    pts = [(r["latitude"], r["longitude"]) for r in T.endpoint_points(trips).collect()]
    members = defaultdict(list)
    for p in pts:
        d = [(p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2 for c in cents]
        members[d.index(min(d))].append(p)
    for i, ps in members.items():
        mean = (sum(p[0] for p in ps) / len(ps), sum(p[1] for p in ps) / len(ps))
        assert abs(mean[0] - cents[i][0]) < 1e-3 and abs(mean[1] - cents[i][1]) < 1e-3


def test_stream_resumes_after_new_files(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    trips = spark.read.parquet(os.path.join(sf01, "taxi_trips.parquet"))
    src = str(tmp_path / "feed")
    first, second = trips.filter(F.col("store_and_fwd_flag") == "N"), trips.filter(F.col("store_and_fwd_flag") == "Y")
    first.write.parquet(f"{src}/batch=1")
    out = str(tmp_path / "table")
    S.ingest_trips(spark, f"{src}/*", out)
    # Late store-and-forward trips arrive in a second file, plus a repeat of one early trip.
    second.unionByName(first.limit(1)).write.parquet(f"{src}/batch=2")
    table = S.ingest_trips(spark, f"{src}/*", out)
    assert table.count() == trips.count()
    assert table.select("id").distinct().count() == trips.count()


def test_hourly_counts_revise_late_hours(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    trips = spark.read.parquet(os.path.join(sf01, "taxi_trips.parquet"))
    src = str(tmp_path / "feed")
    trips.filter(F.col("store_and_fwd_flag") == "N").write.parquet(f"{src}/batch=1")
    out = str(tmp_path / "hourly")
    S.hourly_counts(spark, f"{src}/*", out)
    trips.filter(F.col("store_and_fwd_flag") == "Y").write.parquet(f"{src}/batch=2")
    got = {r["hour_start"]: (r["trips"], r["train_trips"]) for r in S.hourly_counts(spark, f"{src}/*", out).collect()}
    want = {r["h"]: (r["n"], r["t"]) for r in trips.groupBy(
        F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("h")).agg(
        F.count("*").alias("n"), F.count("trip_duration").alias("t")).collect()}
    assert got == want


def test_duration_job_predicts_each_test_trip_once(spark, sf01):
    import math

    from featurewright.plans.taxi import model as TM

    pred = TM.taxi_duration_job(spark, sf01).collect()
    test_ids = {r["id"] for r in T.load_trips(spark, sf01).filter("trip_duration IS NULL").select("id").collect()}
    assert sorted(r["id"] for r in pred) == sorted(test_ids)
    assert all(math.isfinite(r["trip_duration"]) and r["trip_duration"] > -1 for r in pred)


def test_fitting_stops_after_two_rounds_without_gain():
    assert stopping_round([5.0, 4.0, 4.5, 3.0, 3.0, 3.1, 1.0]) == (4, 6)
    assert stopping_round([3.0, 2.0, 1.0]) == (3, 3)


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This hour does not exist in New York, where clocks went forward.
        hour = spark.sql("select timestamp_ntz'2016-03-13 02:30:00' as t").select(S.hour_of(F.col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2016-03-13 02:00:00"


def test_training_history_ends_two_rounds_after_the_best(spark, sf01):
    rows = taxi_training_history(spark, sf01).orderBy("round").collect()
    best = [r["round"] for r in rows if r["best"]]
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert len(best) == 1 and len(rows) == min(best[0] + PATIENCE, MAX_ROUNDS)
    assert rows[best[0] - 1]["valid_rmse"] == min(r["valid_rmse"] for r in rows)
