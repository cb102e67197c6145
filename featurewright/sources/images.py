"""Image files and archives as tables.

Decoding uses Spark's ``image`` data source (one row per file, bytes in
row-major, channel-interleaved order); archives are read as whole files with
``binaryFile`` and expanded member by member inside the task that read them,
so an archive never travels through the driver (each archive must stay below
the 2 GB binary-file limit).
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def bytes_to_ints(data: pd.Series) -> pd.Series:
    """Unsigned bytes of a binary column as an int array (vectorised per batch)."""
    return data.map(lambda b: np.frombuffer(b, dtype=np.uint8).astype(np.int32) if b is not None else None)


def scan_images(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every .png under ``path``: origin path, base name, size, channels and pixels."""
    img = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", recursive)
           .option("pathGlobFilter", "*.png").load(path))
    return img.select(
        F.col("image.origin").alias("origin"),
        F.substring_index(F.col("image.origin"), "/", -1).alias("img_name"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"), bytes_to_ints(F.col("image.data")).alias("pixels"),
    )


def scan_manifest_images(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Images a manifest (img_name, label) names, with their labels; manifest
    rows without a file are dropped. Names match exactly."""
    files = scan_images(spark, folder, recursive=False)
    return manifest.join(files, "img_name", "inner").select(
        "img_name", "label", "height", "width", "channels", "pixels")


def scan_labelled_folders(spark: SparkSession, root: str) -> DataFrame:
    """root/split/label/file images (label = parent folder name) plus
    root/split/file images without a label."""
    files = scan_images(spark, root, recursive=True)
    prefix = re.sub(r"^\w+:/+", "/", root).rstrip("/") + "/"
    rel = F.expr(f"substr(origin, instr(origin, '{prefix}') + {len(prefix)})")
    parts = F.split(rel, "/")
    return files.select(
        F.element_at(parts, 1).alias("split"),
        F.when(F.size(parts) >= 3, F.element_at(parts, -2)).alias("label"),
        "img_name", "pixels")


ARCHIVE_SCHEMA = "archive string, name string, size long, md5 string"


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    data = zf.read(info)
                    rows.append((path.rsplit("/", 1)[-1], info.filename, len(data), hashlib.md5(data).hexdigest()))
        yield pd.DataFrame(rows, columns=["archive", "name", "size", "md5"])


def scan_zip_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per member file of every .zip under ``path``."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")
    return raw.mapInPandas(_expand, ARCHIVE_SCHEMA)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> str:
    """Lay records out in one folder per value combination of ``by``."""
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return path
