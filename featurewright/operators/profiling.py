"""Table profiles: column types and fill counts, categorical summaries,
correlation screens, cross tabulations and histograms. Each is one
distributed aggregate; only one row per column reaches the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_profile(df: DataFrame) -> DataFrame:
    """position, column, type, non_null, rows for every column (NaN counts as missing)."""
    fields = df.schema.fields

    def present(f):
        c = col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            return F.count(F.when(~F.isnan(c), c))
        return F.count(c)

    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[present(f).alias(f"__c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col(f"__c{i}").cast("long").alias("non_null"),
                 F.col("__rows").cast("long").alias("rows"))
        for i, f in enumerate(fields)
    ]
    return one.select(F.inline(F.array(*structs)))


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top (most frequent, smallest in binary order on ties) and freq per string column."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), col(c).alias("value")) for c in cols])))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    summary = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count(F.when(present, F.lit(1))).cast("long").alias("unique"),
        F.min_by(F.col("value"), F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("top"),
        F.max(F.when(present, F.col("n"))).cast("long").alias("freq"),
    )
    return summary


def correlation_ranking(df: DataFrame, target: str, columns: Sequence[str], n: int = 15) -> DataFrame:
    """Pearson correlation of each column with ``target`` over pairwise-complete
    rows (NULL below two rows or for a constant side); top and bottom ``n``."""
    t = col(target).cast("double")
    exprs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        sxy, sxx, syy = F.regr_sxy(t, x), F.regr_sxx(t, x), F.regr_syy(t, x)
        corr = F.when((F.regr_count(t, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        exprs.append(corr.alias(f"__r{i}"))
    one = df.agg(*exprs)
    long = one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__r{i}").alias("corr"))
                                         for i, c in enumerate(columns)]))).filter(F.col("corr").isNotNull())
    top = long.select(F.lit("top").alias("side"),
                      F.row_number().over(Window.orderBy(F.desc("corr"), "column")).alias("rank"), "column", "corr")
    bottom = long.select(F.lit("bottom").alias("side"),
                         F.row_number().over(Window.orderBy(F.asc("corr"), "column")).alias("rank"), "column", "corr")
    return top.filter(F.col("rank") <= n).unionByName(bottom.filter(F.col("rank") <= n)).select(
        "side", F.col("rank").cast("int").alias("rank"), "column", "corr")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def facet_histogram(df: DataFrame, facet: str, value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per facet: left-closed bins, the last also closed
    at the maximum; every bin present; a constant facet gives one bin."""
    v = col(value).cast("double")
    base = df.filter(col(facet).isNotNull() & v.isNotNull())
    rng = base.groupBy(facet).agg(F.min(v).alias("__lo"), F.max(v).alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    b = F.when(F.col("__hi") == F.col("__lo"), F.lit(0)).otherwise(
        F.least(F.floor((v - F.col("__lo")) / width), F.lit(bins - 1)).cast("int"))
    counts = base.join(rng, facet).groupBy(facet, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(facet, "__lo", "__hi", F.explode(
        F.when(F.col("__hi") == F.col("__lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).alias("bin"))
    lower = F.when(F.col("__hi") == F.col("__lo"), F.col("__lo")).otherwise(F.col("__lo") + F.col("bin") * width)
    upper = F.when(F.col("__hi") == F.col("__lo"), F.col("__lo")).otherwise(
        F.when(F.col("bin") == bins - 1, F.col("__hi")).otherwise(F.col("__lo") + (F.col("bin") + 1) * width))
    return grid.join(counts, [facet, "bin"], "left").select(
        facet, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
