"""Image and class-score jobs. Functions take prepared DataFrames: images
(vec_id, pixels, ...), class scores (vec_id, scores array) or feature
vectors, and do all the work on Spark."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.operators.images import mirror_lr, normalize, resize_crop as resize_crop_pixels, resize_nearest, scaled
from featurewright.operators.metrics import binary_cross_entropy, cross_entropy, mean_squared, softmax, top_k_indices
from featurewright.operators.ranking import dense_index_of_keys
from featurewright.operators.softmax import Training, save_weights, score, train_softmax
from featurewright.session import materialize
from featurewright.sources.csv import write_csv
from featurewright.sources.images import scan_manifest_images
from featurewright.sources.tables import read_table

# Channel statistics of the first (red) channel used by common pretrained image models.
CHANNEL_MEAN, CHANNEL_STD = 0.485, 0.229


def top_k_names(scores, k: int = 3):
    """Names (decimal text of the index) of the k best classes, best first, joined by spaces."""
    return F.array_join(F.transform(top_k_indices(scores, k), lambda i: i.cast("string")), " ")


def top3_labels(scores: DataFrame) -> DataFrame:
    return scores.select("vec_id", top_k_names(col("scores"), 3).alias("label"))


def top3_accuracy(scores: DataFrame) -> DataFrame:
    """Top-1 and top-3 accuracy against ``label`` over all scored rows."""
    s = scores.filter(col("label").isNotNull())
    top = top_k_indices(col("scores"), 3)
    return s.agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.element_at(top, 1) == col("label")).cast("double")).alias("top1"),
                 F.avg(F.array_contains(top, col("label")).cast("double")).alias("top3"))


def cross_entropy_loss(scores: DataFrame, eps_values=(0.0, 0.1), temperature: float = 10.0) -> DataFrame:
    """Mean cross-entropy of logits ``temperature * scores`` per smoothing value."""
    s = scores.filter(col("label").isNotNull() & (col("label") >= 0) & (col("label") < F.size("scores")))
    logits = F.transform(col("scores"), lambda v: v * temperature)
    aggs = []
    for i, eps in enumerate(eps_values):
        aggs.append(F.avg(cross_entropy(logits, col("label"), eps)).alias(f"l{i}"))
    one = s.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(float(e)).alias("eps"), F.col("rows").alias("rows"), F.col(f"l{i}").alias("loss"))
        for i, e in enumerate(eps_values)])))


def batch_score(scores: DataFrame, temperature: float = 10.0) -> DataFrame:
    """Fixed model: softmax(temperature * scores); predicted = argmax."""
    probs = softmax(F.transform(col("scores"), lambda v: v * temperature))
    return scores.select("vec_id", probs.alias("probabilities"),
                         F.element_at(top_k_indices(probs, 1), 1).cast("int").alias("predicted"))


def class_index_roundtrip(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Class names indexed in binary string order and argmax indexes mapped back.

    The classes are the distinct values of ``labels.label``. They are numbered and joined as
    a table, so their number does not matter."""
    names = dense_index_of_keys(labels.filter("label is not null").select(col("label").cast("string").alias("name")), ["name"])
    names = materialize(names.select("name", F.col("index").cast("int").alias("index")))
    own = names.select(F.col("name").alias("class_name"), F.col("index").alias("class_index"))
    guessed = names.select(F.col("name").alias("predicted_name"), F.col("index").alias("predicted_index"))
    best = F.element_at(top_k_indices(col("scores"), 1), 1).cast("int")
    rows = scores.select("vec_id", col("label").cast("string").alias("class_name"), best.alias("predicted_index"))
    return rows.join(own, "class_name").join(guessed, "predicted_index", "left").select(
        "vec_id", "class_name", "class_index", "predicted_index", "predicted_name")


def resize_crop(images: DataFrame, h: int, w: int, size: int = 16, crop: int = 12) -> DataFrame:
    px = resize_crop_pixels(col("pixels"), h, w, size, crop)
    return images.select("vec_id", F.lit(crop).alias("height"), F.lit(crop).alias("width"), px.alias("pixels"))


def normalized_features(images: DataFrame) -> DataFrame:
    return images.select("vec_id", normalize(col("pixels"), CHANNEL_MEAN, CHANNEL_STD).alias("features"))


def reconstruction_error(images: DataFrame, h: int, w: int) -> DataFrame:
    """Per image and overall: MSE and clipped binary cross-entropy against the
    left-right mirror of the image taken as the reconstruction."""
    x, y = scaled(col("pixels")), scaled(mirror_lr(col("pixels"), h, w))
    per = images.select("vec_id", mean_squared(x, y).alias("mse"), binary_cross_entropy(x, y).alias("bce"))
    per = materialize(per)
    overall = per.agg(F.avg("mse").alias("mse"), F.avg("bce").alias("bce")).select(
        F.lit(None).cast("long").alias("vec_id"), "mse", "bce")
    return per.unionByName(overall)


def compress_reconstruct(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Principal-component code of each vector and its reconstruction.

    The covariance and its k leading directions are fitted with
    ``pyspark.ml`` PCA (a d x d matrix on the driver); centring, projection
    and reconstruction are array expressions over literal matrices.
    """
    vec = vectors.select("vec_id", "x", array_to_vector("x").alias("v"))
    vec = materialize(vec)
    d = len(vec.first()["x"])
    mean = vec.select(Summarizer.mean(F.col("v")).alias("m")).first()["m"].toArray().tolist()
    pc = PCA(k=k, inputCol="v").fit(vec).pc.toArray()
    comps = [[float(pc[r, c]) for r in range(d)] for c in range(k)]
    m = F.lit(mean)
    centred = F.zip_with(col("x"), m, lambda a, b: a - b)

    def dot(u, v):
        return F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)

    code = F.transform(F.lit(comps), lambda comp: dot(comp, centred))
    coded = vec.select("vec_id", "x", code.alias("code"))
    recon = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda j: F.element_at(m, j + 1) + F.aggregate(
        F.sequence(F.lit(0), F.lit(k - 1)), F.lit(0.0),
        lambda acc, c: acc + F.element_at(F.element_at(F.lit(comps), c + 1), j + 1) * F.element_at(F.col("code"), c + 1)))
    out = coded.select("vec_id", "code", "x", recon.alias("reconstruction"))
    return out.select("vec_id", "code", "reconstruction", mean_squared(col("reconstruction"), col("x")).alias("mse"))


def embedding_vectors(spark: SparkSession, data_dir: str, length: int = 64) -> DataFrame:
    """Embedding rows with exactly ``length`` non-null elements, as double arrays."""
    e = read_table(spark, data_dir, "embeddings")
    ok = (F.size("embedding") == length) & (F.size(F.array_compact("embedding")) == length)
    return e.filter(col("embedding").isNotNull() & ok).select(
        "vec_id", F.transform("embedding", lambda v: v.cast("double")).alias("x"), "label")


def compress_reconstruct_query(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Eight-component principal-component codes and reconstructions of the embeddings."""
    return compress_reconstruct(embedding_vectors(spark, data_dir), k)


def softmax_classifier(train: DataFrame, reg: float = 0.0, max_iter: int = 100, l1_ratio: float = 0.0):
    """Multinomial logistic model on ``features`` (array) and ``label``;
    ``l1_ratio`` mixes in an L1 penalty that keeps uninformative inputs at 0."""
    lr = LogisticRegression(family="multinomial", regParam=reg, maxIter=max_iter, featuresCol="v", labelCol="label",
                            elasticNetParam=l1_ratio)
    return lr.fit(train.select(array_to_vector("features").alias("v"), col("label").cast("double").alias("label")))


def score_softmax(model, rows: DataFrame, num_classes: int = 10) -> DataFrame:
    pred = model.transform(rows.select("vec_id", array_to_vector("features").alias("v")))
    probs = vector_to_array(F.col("probability"))
    full = F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda k: F.coalesce(F.element_at(probs, k + 1), F.lit(0.0))) if num_classes else probs
    return pred.select("vec_id", full.alias("probabilities"),
                       F.element_at(top_k_indices(full, 1), 1).cast("int").alias("predicted"))


def fit_and_score(train: DataFrame, valid: DataFrame, history_dir: str | None = None, reg: float = 0.01) -> DataFrame:
    """Fit the softmax classifier on train rows, write its loss per iteration,
    and score the valid rows."""
    model = softmax_classifier(train, reg, l1_ratio=1.0)
    if history_dir:
        spark = train.sparkSession
        hist = spark.createDataFrame([(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)],
                                     "iteration int, loss double")
        write_csv(hist.coalesce(1), history_dir, header=True)
    return score_softmax(model, valid)


def save_and_reload(train: DataFrame, valid: DataFrame, path: str) -> DataFrame:
    """Fit, save the model, load it in a new session and compare predictions."""
    model = softmax_classifier(train, 0.01, l1_ratio=1.0)
    model.save(f"{path}/model")
    valid.write.parquet(f"{path}/valid")
    fresh = train.sparkSession.newSession()
    reloaded = LogisticRegressionModel.read().session(fresh).load(f"{path}/model")
    again = score_softmax(reloaded, fresh.read.parquet(f"{path}/valid")).select(
        "vec_id", F.col("predicted").alias("reloaded"), F.col("probabilities").alias("p2"))
    original = score_softmax(model, valid).select("vec_id", F.col("predicted").alias("original"),
                                                    F.col("probabilities").alias("p1"))
    again.write.parquet(f"{path}/reloaded_scores")
    j = original.join(train.sparkSession.read.parquet(f"{path}/reloaded_scores"), "vec_id")
    return j.select("vec_id", "original", "reloaded",
                    ((F.col("original") == F.col("reloaded")) & (F.col("p1") == F.col("p2"))).alias("equal"))


def prepared_images(images: DataFrame, side: int) -> DataFrame:
    """``img_name, split, label, features`` of square images, resized, normalised and materialised."""
    features = normalize(resize_nearest(col("pixels"), side, side, side, side), CHANNEL_MEAN, CHANNEL_STD)
    return materialize(images.select("img_name", "split", col("label").cast("int").alias("label"), features.alias("features")))


def train_images(prepared: DataFrame, side: int, out_dir: str, classes: int = 10, epochs: int = 20, top: int = 1) -> Training:
    """Train epoch by epoch; write the history as CSV and the model of the epoch with the best top-``top`` accuracy."""
    spark = prepared.sparkSession
    training = train_softmax(prepared, side * side, classes, epochs, top=top)
    write_csv(history_table(spark, training).coalesce(1), f"{out_dir}/history", header=True)
    save_weights(spark, training.weights, f"{out_dir}/model")
    return training


def history_table(spark: SparkSession, training: Training) -> DataFrame:
    return spark.createDataFrame(
        training.history,
        "epoch int, train_loss double, val_loss double, train_acc double, val_acc double, best boolean")


def image_training_history(images: DataFrame, side: int, out_dir: str) -> DataFrame:
    """Loss and accuracy on train and valid images after each epoch."""
    return history_table(images.sparkSession, train_images(prepared_images(images, side), side, out_dir))


def image_top3_job(spark: SparkSession, manifest: DataFrame, folder: str, out_dir: str, side: int) -> DataFrame:
    """Whole image job: scan the images a manifest (img_name, label, split)
    names, resize and normalise them, train a softmax classifier on the train
    images, keep the epoch with the best top-3 accuracy on the valid ones, and write its
    training history and a headered CSV img_name,label of each test image's
    three best classes."""
    scanned = scan_manifest_images(spark, manifest.select("img_name", "label"), folder)
    prepared = prepared_images(scanned.join(manifest.select("img_name", "split"), "img_name"), side)
    training = train_images(prepared, side, out_dir, top=3)
    scored = score(prepared.filter(col("split") == "test"), training.weights, "img_name")
    out = materialize(scored.select("img_name", top_k_names(col("probabilities"), 3).alias("label")))
    write_csv(out, f"{out_dir}/submission", header=True)
    return out
