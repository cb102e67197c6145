import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurewright.operators.metrics import exact_auc
from featurewright.operators.ranking import global_index, group_quantiles, prefix_sum, quantiles, rank_min


def test_prefix_sum_matches_running_sum(spark):
    rows = [(i, i % 3, (i * 7919) % 101, float(i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g int, k int, v double")
    got = {r["id"]: r["before"] for r in prefix_sum(df, ["k", "id"], {"before": F.col("v")}, ["g"]).collect()}
    for gid in range(3):
        part = sorted((r for r in rows if r[1] == gid), key=lambda r: (r[2], r[0]))
        acc = 0.0
        for r in part:
            assert got[r[0]] == acc
            acc += r[3]


def test_global_index_is_a_permutation(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("x")).repartition(7)
    idx = sorted((r["x"], r["index"]) for r in global_index(df, ["x"], "index").collect())
    assert [i for _, i in idx] == list(range(500))


def test_rank_min_ties_share_smallest_rank(spark):
    vals = [3, 1, 3, 2, 1, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = {r["id"]: r["rank"] for r in rank_min(df, "v").collect()}
    assert [got[i] for i in range(len(vals))] == [1 + sum(u < v for u in vals) for v in vals]


def test_exact_auc_brute_force_with_ties(spark):
    # Made-up scores with heavy ties for the test.
    rows = [(i % 2 if i % 7 else 1, float(i % 4)) for i in range(200)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = exact_auc(df, "s", "y").first()["auc"]
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12


def test_group_quantiles_match_numpy(spark):
    r = random.Random(4)
    groups = {"many": [r.choice([1.5, 2.0, 7.25, r.random()]) for _ in range(900)], "two": [3.0, 8.0], "one": [5.0], "none": []}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    points = [0.0, 0.2, 0.5, 0.9, 1.0]
    found = {row["g"]: row["quantiles"] for row in group_quantiles(df, ["g"], "v", points).collect()}
    assert set(found) == {"many", "two", "one"}
    for g, got in found.items():
        assert got == pytest.approx(list(np.quantile(groups[g], points)))
    everything = [v for _, v in rows if v is not None]
    assert quantiles(df, "v", points) == pytest.approx(list(np.quantile(everything, points)))
    assert quantiles(df.where("g = 'none'"), "v", points) == [None] * 5
