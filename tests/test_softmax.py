import random

from pyspark.sql import functions as F

from featurewright.operators.softmax import load_weights, save_weights, score, train_softmax


def test_training_separates_classes_and_keeps_its_best_epoch(spark, tmp_path):
    # Made-up points around three centres.
    r = random.Random(3)
    centres = [(2.0, 0.0), (-2.0, 2.0), (0.0, -3.0)]
    rows = [(i, [c + r.gauss(0, 0.5) for c in centres[i % 3]], i % 3, "valid" if i % 5 == 0 else "train") for i in range(300)]
    points = spark.createDataFrame(rows, "id long, features array<double>, label int, split string")
    training = train_softmax(points, 2, 3, epochs=5)
    assert [e[0] for e in training.history] == [1, 2, 3, 4, 5]
    assert training.history[-1][1] < training.history[0][1]
    best = [e for e in training.history if e[5]]
    assert len(best) == 1 and best[0][4] == max(e[4] for e in training.history) > 0.95
    save_weights(spark, training.weights, f"{tmp_path}/model")
    scored = score(points.filter("split = 'valid'"), load_weights(spark, f"{tmp_path}/model"), "id").join(points, "id")
    hit = F.element_at("probabilities", F.col("label") + 1) == F.array_max("probabilities")
    assert scored.agg(F.avg(hit.cast("double"))).first()[0] == best[0][4]


def test_epoch_is_chosen_by_top_accuracy(spark):
    # Made-up points; with three classes, every label is among the best three from the first epoch on.
    r = random.Random(5)
    rows = [(i, [r.gauss(i % 3, 1.0), r.gauss(0, 1.0)], i % 3, "valid" if i % 4 == 0 else "train") for i in range(200)]
    points = spark.createDataFrame(rows, "id long, features array<double>, label int, split string")
    assert [e[0] for e in train_softmax(points, 2, 3, epochs=4, top=3).history if e[5]] == [1]
