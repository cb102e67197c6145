"""Outputs that replace earlier ones: every run writes a new version, and a manifest names the current one."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make the finished folder ``version`` what readers of ``root`` find.

    The manifest only grows by one small row, so a run that fails before this step changes
    nothing, and readers of the earlier version can go on reading it.
    """
    row = spark.range(1).select(F.lit(time.time_ns()).alias("published"), F.lit(version).alias("version"))
    row.write.mode("append").parquet(f"{root}/manifest")


def current(spark: SparkSession, root: str) -> str:
    """The folder published last below ``root``."""
    return spark.read.parquet(f"{root}/manifest").agg(F.max_by("version", "published")).first()[0]


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the version published last."""
    return spark.read.parquet(f"{current(spark, root)}/{table}")
