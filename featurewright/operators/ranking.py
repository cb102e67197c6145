"""Distributed ranks and prefix sums.

A window ordered over a whole table moves every row into one task. These
helpers instead range-partition the rows on the ordering, run the cumulative
sum inside each range, and add the totals of all earlier ranges, which form a
table with one row per (range, group) - tiny whatever the input size.

The range-partitioned frame is materialised once, so the range boundaries
(which Spark samples) are the same for the per-range totals and the
within-range sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewright.functions.columns import as_col
from featurewright.session import materialize


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [as_col(c) for c in order]


def prefix_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    values: dict[str, Column],
    partition_by: Sequence[str] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Add, for each ``name -> value`` in ``values``, a column ``name`` holding
    the sum of ``value`` over all rows that come strictly earlier in ``order``
    within the same ``partition_by`` group (0 for the first row).

    ``order`` should be a total order (include a unique key) when rows tie.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = list(partition_by)
    order_exprs = [F.col(p) for p in parts] + _order_exprs(order)
    staged = df.select("*", *[v.alias(f"__v_{k}") for k, v in values.items()])
    ranged = staged.repartitionByRange(n, *order_exprs).withColumn("__rng", F.spark_partition_id())
    ranged = materialize(ranged)

    w_in = Window.partitionBy("__rng", *parts).orderBy(*order_exprs).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.select(
        "*", *[F.coalesce(F.sum(f"__v_{k}").over(w_in), F.lit(0)).alias(f"__in_{k}") for k in values]
    )
    totals = ranged.groupBy("__rng", *parts).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
    w_off = Window.partitionBy(*parts).orderBy("__rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__rng", *parts, *[F.coalesce(F.sum(f"__t_{k}").over(w_off), F.lit(0)).alias(f"__o_{k}") for k in values]
    )
    joined = within.join(offsets, on=["__rng", *parts], how="inner")
    out_cols = [c for c in df.columns]
    return joined.select(
        *[F.col(f"`{c}`") for c in out_cols],
        *[(F.col(f"__in_{k}") + F.col(f"__o_{k}")).alias(k) for k in values],
    )


def global_index(
    df: DataFrame, order: Sequence[str | Column], name: str = "index", partition_by: Sequence[str] = ()
) -> DataFrame:
    """0-based position of each row in ``order`` (within ``partition_by`` groups)."""
    return prefix_sum(df, order, {name: F.lit(1).cast("long")}, partition_by)


def rank_min(
    df: DataFrame, value: str, name: str = "rank", partition_by: Sequence[str] = ()
) -> DataFrame:
    """1-based ascending rank, tied values all taking the smallest rank of their tie.

    Counts are taken per distinct value first, so a value shared by a third of
    the rows is one row in the ranking stage; the ranks are joined back on value.
    """
    parts = list(partition_by)
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = prefix_sum(counts, [value], {"__before": F.col("__cnt")}, parts)
    ranked = ranked.select(*parts, value, (F.col("__before") + 1).alias(name))
    return df.join(ranked, on=[*parts, value], how="left")


def dense_index_of_keys(df: DataFrame, keys: Sequence[str], name: str = "index") -> DataFrame:
    """Distinct key tuples numbered densely from 0 in ascending key order."""
    distinct = df.select(*keys).distinct()
    return global_index(distinct, list(keys), name)


def group_quantiles(
    df: DataFrame, groups: Sequence[str], value: str | Column, probabilities: Sequence[float], name: str = "quantiles"
) -> DataFrame:
    """The group columns and an array of exact quantiles, interpolated between neighbouring values.

    Values are counted first, and their ranks come from a distributed prefix sum, so no task
    holds a whole group. NULL values don't count; groups without others, or with a NULL key,
    are left out.
    """
    keys = list(groups) or ["__all"]
    own = [F.lit(0).alias("__all")] if not groups else [as_col(g) for g in groups]
    values = df.select(*own, as_col(value).cast("double").alias("__x")).where("__x is not null")
    counts = values.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__n"))
    ranked = prefix_sum(counts, ["__x"], {"__before": F.col("__n")}, keys)
    ranked = ranked.join(ranked.groupBy(*keys).agg(F.sum("__n").alias("__total")), keys)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("__before") <= rank) & (rank < F.col("__before") + F.col("__n")), F.col("__x")))

    places = [(F.col("__total") - 1) * F.lit(float(p)) for p in probabilities]
    picked = ranked.groupBy(*keys, "__total").agg(
        *[at(F.floor(place)).alias(f"__low{i}") for i, place in enumerate(places)],
        *[at(F.ceil(place)).alias(f"__high{i}") for i, place in enumerate(places)],
    )

    def between(i: int, place: Column) -> Column:
        low, high = F.col(f"__low{i}"), F.col(f"__high{i}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return picked.select(*groups, F.array(*[between(i, place) for i, place in enumerate(places)]).alias(name))


def quantiles(df: DataFrame, value: str | Column, probabilities: Sequence[float]) -> list[float | None]:
    """Exact quantiles of a column over the whole table; None for each if it has no value."""
    row = group_quantiles(df, [], value, probabilities).first()
    return row[0] if row else [None] * len(probabilities)
