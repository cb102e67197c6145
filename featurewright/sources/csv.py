"""CSV sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a headered (or headerless) CSV folder; no index column is added.

    ``path`` must be new: runs write into fresh folders instead of
    overwriting earlier output.
    """
    df.write.mode("errorifexists").option("header", header).option("escape", '"').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """Headered CSV with quotes escaped by doubling; an explicit schema avoids a
    type-inference pass over the data."""
    reader = spark.read.option("header", header).option("escape", '"')
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
