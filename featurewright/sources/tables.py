"""Typed table access.

Tables are parquet folders named ``<base>/<name>.parquet``. Floating NaN is
treated as missing everywhere in this library, so readers turn it into NULL
at the scan (a projection that stays inside the scan's codegen stage).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float/double column."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    base: str,
    name: str,
    columns: Iterable[str] | None = None,
    nan_to_null: bool = True,
) -> DataFrame:
    """Read one parquet table; optionally prune to ``columns`` first."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return nan_as_null(df) if nan_to_null else df
