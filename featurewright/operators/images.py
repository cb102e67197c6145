"""Image-table operators on row-major pixel arrays.

An image is a row with ``height``, ``width`` and a flat ``pixels`` array
(one channel, or channels interleaved per pixel). Geometric operators are
index maps evaluated with Spark higher-order functions, so they run inside
the JVM without a Python round trip; random draws come from seeded hashes of
(seed, image, copy) so a retried task repeats them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import as_col, col
from featurewright.operators.ranking import global_index


def unit_draw(*parts) -> Column:
    """Deterministic uniform draw in [0, 1) from md5 of the ':'-joined parts."""
    text = F.concat_ws(":", *[p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def resize_nearest(pixels: Column, h: int, w: int, out_h: int, out_w: int) -> Column:
    """Nearest-neighbour resize: out (r, c) takes in (floor(r*h/out_h), floor(c*w/out_w))."""
    idx = F.sequence(F.lit(0), F.lit(out_h * out_w - 1))
    return F.transform(idx, lambda i: F.element_at(
        pixels, (F.floor(F.floor(i / out_w) * h / out_h) * w + F.floor((i % out_w) * w / out_w) + 1).cast("int")))


def resize_crop(pixels: Column, h: int, w: int, size: int, crop: int) -> Column:
    """Nearest-neighbour resize to size x size and centre crop to crop x crop,
    as one index map (output (r, c) reads the resized pixel (r + o, c + o))."""
    o = (size - crop) // 2
    idx = F.sequence(F.lit(0), F.lit(crop * crop - 1))
    return F.transform(idx, lambda i: F.element_at(
        pixels, (F.floor((F.floor(i / crop) + o) * h / size) * w + F.floor((i % crop + o) * w / size) + 1).cast("int")))


def normalize(pixels: Column, mean: float, std: float) -> Column:
    """Scale to 0..1, then standardise by the channel mean and deviation."""
    return F.transform(pixels, lambda p: (p / 255.0 - mean) / std)


def flip(pixels: Column, h: int, w: int, kind: Column) -> Column:
    """Mirror left-right ('h'), top-bottom ('v'), both ('hv') or not ('none')."""
    idx = F.sequence(F.lit(0), F.lit(h * w - 1))

    def src(i):
        r, c = F.floor(i / w), i % w
        rr = F.when(kind.isin("v", "hv"), h - 1 - r).otherwise(r)
        cc = F.when(kind.isin("h", "hv"), w - 1 - c).otherwise(c)
        return F.element_at(pixels, (rr * w + cc + 1).cast("int"))

    return F.transform(idx, src)


FLIPS = ["none", "h", "v", "hv"]


def flip_copies(images: DataFrame, h: int, w: int, copies: int = 2, seed: int = 0) -> DataFrame:
    """``copies`` flipped copies per image, the flip drawn from (seed, vec_id, copy)."""
    rep = images.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))
    kind = F.element_at(F.array(*[F.lit(f) for f in FLIPS]),
                        (F.floor(unit_draw(seed, col("vec_id"), col("copy")) * 4) + 1).cast("int"))
    rep = rep.select("*", kind.alias("flip"))
    return rep.select("vec_id", F.col("copy").cast("int").alias("copy"), "flip",
                      flip(col("pixels"), h, w, F.col("flip")).alias("out")).withColumnRenamed("out", "pixels")


def random_augment(images: DataFrame, h: int, w: int, copies: int = 2, seed: int = 0,
                   max_rotate: float = 10.0, max_shear: float = 0.1, zoom: float = 0.1, shift: float = 0.1,
                   lighting: float = 0.2, min_crop: float = 0.8) -> DataFrame:
    """Randomly augmented copies: a resized crop, horizontal and vertical flips,
    rotation, shear, zoom and shift combined into one affine map sampled by
    nearest neighbour, then a brightness change. Every parameter is a seeded
    draw of (seed, vec_id, copy, name)."""
    rep = images.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy"))

    def u(name):
        return unit_draw(seed, col("vec_id"), col("copy"), name)

    ang = F.radians((u("rot") * 2 - 1) * max_rotate)
    sh = (u("shear") * 2 - 1) * max_shear
    sc = (1 + (u("zoom") * 2 - 1) * zoom) * (min_crop + (1 - min_crop) * u("crop"))
    tx = (u("tx") * 2 - 1) * shift * w
    ty = (u("ty") * 2 - 1) * shift * h
    fx = F.when(u("fh") < 0.5, -1.0).otherwise(1.0)
    fy = F.when(u("fv") < 0.5, -1.0).otherwise(1.0)
    bright = 1 + (u("light") * 2 - 1) * lighting
    params = rep.select("vec_id", "copy", "pixels", ang.alias("a"), sh.alias("s"), sc.alias("z"), tx.alias("tx"),
                        ty.alias("ty"), fx.alias("fx"), fy.alias("fy"), bright.alias("b"))
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    idx = F.sequence(F.lit(0), F.lit(h * w - 1))

    def sample(i):
        y = (F.floor(i / w) - cy - F.col("ty")) * F.col("fy")
        x = (i % w - cx - F.col("tx")) * F.col("fx")
        xs = (F.cos("a") * x + F.sin("a") * y + F.col("s") * y) * F.col("z") + cx
        ys = (-F.sin("a") * x + F.cos("a") * y) * F.col("z") + cy
        r, c = F.round(ys).cast("int"), F.round(xs).cast("int")
        inside = (r >= 0) & (r < h) & (c >= 0) & (c < w)
        v = F.when(inside, F.element_at(F.col("pixels"), r * w + c + 1)).otherwise(F.lit(0))
        return F.least(F.greatest(F.round(v * F.col("b")), F.lit(0.0)), F.lit(255.0)).cast("int")

    return params.select("vec_id", F.col("copy").cast("int").alias("copy"), F.transform(idx, sample).alias("pixels"))


def mixup_pairs(examples: DataFrame, num_classes: int, seed: int = 0) -> DataFrame:
    """Pair each example with the next one in a seeded shuffle order (the last
    wraps to the first) and mix features and one-hot targets by a weight drawn
    in [0.5, 1]. Pairing uses a distributed rank and an equi-join on position,
    so no group of rows is gathered in one task."""
    keyed = examples.select("*", unit_draw(seed, col("vec_id"), "order").alias("__h"))
    ranked = global_index(keyed, ["__h", "vec_id"], "__pos")
    n = ranked.count()
    partner = ranked.select(F.pmod(F.col("__pos") - 1, F.lit(n)).alias("__pos"), F.col("vec_id").alias("vec_id_b"),
                            F.col("x").alias("x_b"), F.col("label").alias("label_b"))
    j = ranked.join(partner, "__pos")
    lam = 0.5 + 0.5 * unit_draw(seed, col("vec_id"), "lam")
    j = j.select("*", lam.alias("lam"))
    def onehot(lbl):
        return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda k: F.when(k == lbl, 1.0).otherwise(0.0))

    feats = F.zip_with("x", "x_b", lambda a, b: F.col("lam") * a + (1 - F.col("lam")) * b)
    target = F.zip_with(onehot(col("label")), onehot(col("label_b")),
                        lambda a, b: F.col("lam") * a + (1 - F.col("lam")) * b)
    return j.select(F.col("vec_id").alias("vec_id_a"), "vec_id_b", "lam", feats.alias("features"), target.alias("target"))


def epoch_batches(examples: DataFrame, epochs: int, batch_size: int, seed: int = 0) -> DataFrame:
    """Each epoch, a fresh seeded shuffle cut into consecutive batches."""
    rep = examples.select("vec_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    rep = rep.select("*", unit_draw(seed, col("epoch"), col("vec_id")).alias("__h"))
    ranked = global_index(rep, ["__h", "vec_id"], "__pos", partition_by=["epoch"])
    return ranked.select(F.col("epoch").cast("int"), "vec_id", F.floor(F.col("__pos") / batch_size).cast("long").alias("batch"),
                         F.pmod(F.col("__pos"), F.lit(batch_size)).cast("int").alias("position"))


def scaled(pixels: Column) -> Column:
    return F.transform(pixels, lambda p: p / 255.0)


def mirror_lr(pixels: Column, h: int, w: int) -> Column:
    return flip(pixels, h, w, F.lit("h"))
