import math
import random

from pyspark.sql import functions as F

from featurewright.operators.knn import _nearest, knn_vote
from featurewright.plans.passengers import models as M


def brute_knn(train, test, k):
    out = {}
    for qid, qv in test:
        ranked = sorted(train, key=lambda r: (sum((a - b) ** 2 for a, b in zip(qv, r[2])), r[0]))[:k]
        votes = sum(r[1] for r in ranked)
        out[qid] = (1 if 2 * votes > len(ranked) else 0, [r[0] for r in ranked])
    return out


def test_knn_matches_brute_force(spark):
    # Small planted point sets, with repeated vectors and exact distance ties.
    train = [(i, i % 2, (float(i % 5), float((i * 7) % 11), float(i % 3))) for i in range(60)]
    train += [(100 + i, 1, (2.0, 3.0, 1.0)) for i in range(5)]
    test = [(1000 + j, (float(j % 6) + 0.5, float((j * 3) % 13), float(j % 2))) for j in range(25)]
    tdf = spark.createDataFrame([(i, y, *v) for i, y, v in train], "id long, y int, a double, b double, c double")
    qdf = spark.createDataFrame([(i, *v) for i, v in test], "id long, a double, b double, c double")
    got = {r["id"]: (r["y"], list(r["neighbours"])) for r in knn_vote(tdf, qdf, "id", "y", ["a", "b", "c"], 3).collect()}
    assert got == brute_knn(train, test, 3)


def test_crowded_rows_are_searched_cell_by_cell(spark):
    # Nearly all rows lie close together, far from a few others, and many are equal.
    rng = random.Random(3)
    point = lambda: (float(rng.randint(1, 3)), round(rng.expovariate(0.2), 1), 500.0 * (rng.random() < 0.02))
    train = [(i, rng.randint(0, 1), point()) for i in range(1500)]
    test = [(5000 + i, point()) for i in range(300)] + [(6000, (900.0, -900.0, 0.0))]
    tdf = spark.createDataFrame([(i, y, *v) for i, y, v in train], "id long, y int, a double, b double, c double")
    qdf = spark.createDataFrame([(i, *v) for i, v in test], "id long, a double, b double, c double")
    found = knn_vote(tdf, qdf, "id", "y", ["a", "b", "c"], 3, cell_rows=40).collect()
    assert len(found) == len(test)
    assert {r["id"]: (r["y"], list(r["neighbours"])) for r in found} == brute_knn(train, test, 3)


def test_a_cell_gives_each_query_its_nearest_rows_only(spark):
    cell = F.lit(0).cast("long").alias("cell")
    rows = spark.range(2000).select(cell, F.array(F.col("id") / 1000).alias("point"), "id", F.lit(1).alias("vote"))
    asked = spark.range(100).select(cell, F.array(F.col("id") / 7).alias("point"))
    assert _nearest(rows, asked, 3).count() == 300


def test_equal_queries_are_searched_once(spark, monkeypatch):
    asked = []

    def counted(reference, points, k):
        asked.append(points.count())
        return _nearest(reference, points, k)

    monkeypatch.setattr("featurewright.operators.knn._nearest", counted)
    features = [(F.col("id") % n).alias(f"f{n}") for n in (2, 3)]
    rows = spark.range(600).select("id", (F.col("id") % 2).cast("int").alias("y"), *features)
    found = knn_vote(rows, rows.drop("y"), "id", "y", ["f2", "f3"], 3).collect()
    assert asked == [6]
    assert {r["id"]: list(r["neighbours"]) for r in found} == {i: [i % 6, i % 6 + 6, i % 6 + 12] for i in range(600)}


def test_passenger_knn_rows(spark, sf01):
    df = M.passenger_knn(spark, sf01)
    rows = df.collect()
    assert all(len(r["neighbours"]) == 3 and r["Survived"] in (0, 1) for r in rows)
    assert df.select("PassengerId").distinct().count() == len(rows)


def test_logistic_signs(spark, sf01):
    coef = {r["feature"]: r["coefficient"] for r in M.passenger_logistic_coefficients(spark, sf01).collect()}
    assert coef["Sex"] > 0 and set(coef) == set(M.ORDINAL_FEATURES)
    assert all(math.isfinite(v) for v in coef.values())


def test_tree_fits_train_rows(spark, sf01):
    pred = M.passenger_decision_tree(spark, sf01)
    assert pred.filter(F.col("is_train")).count() > 0
    assert pred.select("PassengerId").distinct().count() == pred.count()


def test_tree_reaches_best_training_accuracy(spark, sf01):
    from collections import Counter, defaultdict

    from featurewright.plans.passengers.features import ORDINAL_FEATURES, load_passengers, ordinal_features

    feats = ordinal_features(load_passengers(spark, sf01)).filter(F.col("Survived").isNotNull()).collect()
    groups = defaultdict(Counter)
    for r in feats:
        groups[tuple(r[f] for f in ORDINAL_FEATURES)][r["Survived"]] += 1
    best = sum(max(c.values()) for c in groups.values()) / len(feats)
    pred = {r["PassengerId"]: r["Survived"] for r in M.passenger_decision_tree(spark, sf01).collect()}
    acc = sum(pred[r["PassengerId"]] == r["Survived"] for r in feats) / len(feats)
    assert acc >= best - 0.01


def test_passenger_knn_matches_brute_force(spark, sf01):
    import os

    import duckdb

    rows = duckdb.sql(f"SELECT PassengerId, Survived, Pclass, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END, SibSp, Parch, "
                      f"coalesce(Fare, 0), coalesce(Age, 0) FROM '{os.path.join(sf01, 'passengers.parquet')}'").fetchall()
    train = [(r[0], r[1], tuple(float(x) for x in r[2:])) for r in rows if r[1] is not None]
    test = [(r[0], tuple(float(x) for x in r[2:])) for r in rows if r[1] is None]
    want = brute_knn(train, test, 3)
    got = {r["PassengerId"]: (r["Survived"], list(r["neighbours"])) for r in M.passenger_knn(spark, sf01).collect()}
    assert got == want


def test_holdout_is_a_fifth_rounded_up(spark):
    rows = spark.createDataFrame([(i, i % 2, float(i % 3)) for i in range(64)], "PassengerId long, Survived int, size double")
    seen = []

    def always_one(train, test, features):
        seen.append((train.count(), {r["PassengerId"] for r in test.collect()}))
        return test.select("PassengerId", F.lit(1).alias("prediction"))

    scores = M.repeated_holdout(rows, [M.Candidate("one", always_one)], repeats=3, parallelism=1)
    assert [r["test_rows"] for r in scores.collect()] == [13] * 4
    assert [(n, len(held_out)) for n, held_out in seen] == [(51, 13)] * 3
    assert seen[0][1] != seen[1][1]


def test_submission_is_written_by_every_partition(spark, tmp_path):
    pred = spark.range(0, 30, 1, 3).selectExpr("id AS PassengerId", "1 AS Survived")
    M.write_submission(pred, str(tmp_path))
    files = list((tmp_path / "submission").glob("part-*.csv"))
    assert len(files) == 3
    assert all(f.read_text().startswith("PassengerId,Survived\n") for f in files)
