from pyspark.sql import functions as F

from featurewright.operators import encoding
from featurewright.operators.encoding import apply_codes, factorize, fit_first_appearance, label_encode, one_hot_long


def test_any_number_of_levels_is_encoded(spark):
    rows = spark.range(10_500).select("id", F.concat(F.lit("v"), F.lpad((10_499 - F.col("id")).cast("string"), 5, "0")).alias("word"))
    appearance = factorize(rows, ["word"], "id").agg(F.countDistinct("word"), F.max(F.abs(F.col("word") - F.col("id")))).first()
    assert tuple(appearance) == (10_500, 0)
    ordered = label_encode(rows, ["word"]).agg(F.countDistinct("word"), F.max(F.abs(F.col("word") + F.col("id") - 10_499))).first()
    assert tuple(ordered) == (10_500, 0)


def test_joined_codes_equal_inline_codes(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(1, "b", None), (2, "a", "y"), (3, None, "x"), (4, "b", "y"), (5, "c", "é")], "id long, p string, q string")
    inline = [sorted(f.collect()) for f in (factorize(rows, ["p", "q"], "id"), label_encode(rows.na.fill("-"), ["p", "q"]))]
    monkeypatch.setattr(encoding, "INLINE_LEVELS", 2)
    assert [sorted(f.collect()) for f in (factorize(rows, ["p", "q"], "id"), label_encode(rows.na.fill("-"), ["p", "q"]))] == inline
    unseen = spark.createDataFrame([(9, "z", "x")], rows.schema)
    assert apply_codes(unseen, fit_first_appearance(rows, ["p", "q"], "id"), ["p", "q"]).first() == (9, -1, 1)


def test_long_indicators_cover_each_level_of_each_row(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, p string")
    found = {(r["id"], r["feature"]): r["value"] for r in one_hot_long(rows, ["id"], ["p"]).collect()}
    own = {1: "p_a", 2: "p_nan", 3: "p_b"}
    assert found == {(i, f): int(own[i] == f) for i in own for f in own.values()}
