from pyspark.sql import functions as F

from featurewright.operators.images import epoch_batches, flip, resize_crop
from featurewright.plans.images.jobs import reconstruction_error


def _images(spark):
    # Made-up 8 x 8 pixel grids for the test.
    rows = [(i, [(i * 31 + k * 7) % 256 for k in range(64)]) for i in range(12)]
    return spark.createDataFrame(rows, "vec_id long, pixels array<int>"), dict(rows)


def test_identity_resize_and_flips(spark):
    df, raw = _images(spark)
    out = df.select("vec_id", resize_crop(F.col("pixels"), 8, 8, 8, 8).alias("same"),
                    flip(F.col("pixels"), 8, 8, F.lit("h")).alias("h"),
                    flip(flip(F.col("pixels"), 8, 8, F.lit("hv")), 8, 8, F.lit("hv")).alias("twice")).collect()
    for r in out:
        p = raw[r["vec_id"]]
        assert r["same"] == p and r["twice"] == p
        assert r["h"] == [p[row * 8 + 7 - col] for row in range(8) for col in range(8)]


def test_resize_crop_values_come_from_original(spark):
    df, raw = _images(spark)
    for r in df.select("vec_id", resize_crop(F.col("pixels"), 8, 8, 16, 12).alias("p")).collect():
        assert len(r["p"]) == 144 and set(r["p"]) <= set(raw[r["vec_id"]])


def test_reconstruction_error_has_overall_row(spark):
    df, _ = _images(spark)
    out = reconstruction_error(df, 8, 8).collect()
    assert len(out) == 13 and sum(r["vec_id"] is None for r in out) == 1


def test_epoch_batches_partition_each_epoch(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "vec_id")
    b = epoch_batches(df, 2, 8, seed=3).collect()
    for e in (0, 1):
        rows = [r for r in b if r["epoch"] == e]
        assert sorted(r["vec_id"] for r in rows) == list(range(50))
        assert max(r["batch"] for r in rows) == 6
