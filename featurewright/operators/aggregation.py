"""Spec-driven keyed aggregation.

A spec maps a column to a list of function names; the output columns are
named ``{prefix}{column}_{FUNC}``. Segment variants (for example active and
closed credits) are computed in the same ``groupBy`` pass with conditional
aggregates, so a child table is scanned and shuffled once however many
segments are requested. Missing-value rules follow the usual feature-table
conventions: ``sum`` over a group whose values are all missing is 0, a
segment without rows gives NULL statistics, ``var`` is the sample variance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col

Spec = Mapping[str, Sequence[str]]


def _one(c: str, func: str, seg: Column | None, seg_rows: Column | None, count_empty_as_zero: bool) -> Column:
    x = col(c) if seg is None else F.when(seg, col(c))
    if func == "min":
        return F.min(x)
    if func == "max":
        return F.max(x)
    if func == "mean":
        return F.avg(x)
    if func == "var":
        return F.var_samp(x)
    if func == "nunique":
        return F.count_distinct(x)
    if func == "count":
        return F.count(x)
    if func == "sum":
        total = F.coalesce(F.sum(x), F.lit(0))
        return total if seg is None else F.when(seg_rows > 0, total)
    if func == "size":
        if seg is None:
            return F.count(F.lit(1))
        return seg_rows if count_empty_as_zero else F.when(seg_rows > 0, seg_rows)
    raise ValueError(f"unknown aggregate {func!r}")


def agg_exprs(
    spec: Spec, prefix: str = "", segment: Column | None = None, count_empty_as_zero: bool = False
) -> list[Column]:
    """Aggregate expressions for one spec, optionally restricted to a segment."""
    seg_rows = None if segment is None else F.count_if(F.coalesce(segment, F.lit(False)))
    seg = None if segment is None else F.coalesce(segment, F.lit(False))
    out = []
    for c, funcs in spec.items():
        for func in funcs:
            out.append(_one(c, func, seg, seg_rows, count_empty_as_zero).alias(f"{prefix}{c}_{func.upper()}"))
    return out


def spec_aggregate(
    df: DataFrame,
    key: str | Sequence[str],
    spec: Spec,
    prefix: str = "",
    segments: Mapping[str, tuple[Column, Spec]] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One ``groupBy(key).agg`` holding the main spec, every segment spec and
    any extra aggregate columns."""
    keys = [key] if isinstance(key, str) else list(key)
    exprs = agg_exprs(spec, prefix) + list(extra)
    for seg_prefix, (cond, seg_spec) in (segments or {}).items():
        exprs += agg_exprs(seg_spec, seg_prefix, cond)
    return df.groupBy(*[col(k) for k in keys]).agg(*exprs)


def left_join_blocks(base: DataFrame, key: str, blocks: Sequence[DataFrame]) -> DataFrame:
    """Attach per-entity blocks to a base table; an entity without children
    gets NULL features (not 0)."""
    out = base
    for b in blocks:
        out = out.join(b, on=key, how="left")
    return out


def other_fold_means(
    rows: DataFrame, keys: Sequence[str], fold: str, folds: int, means: Mapping[str, str], size: str
) -> DataFrame:
    """``keys, fold, *means, size``: statistics of each group's rows outside a fold, for every fold.

    ``means`` maps output names to the columns averaged, missing values skipped; ``size`` counts the
    rows. Joined on keys and fold, they give every row figures that its own fold had no part in:
    the other folds' sums are added up, rather than the own ones subtracted, so not even rounding
    depends on them. Groups without rows in other folds are left out. Rows are combined per group
    and fold first, so a large group reaches the next step as ``folds`` rows.
    """
    values = list(means.values())
    sums = [F.struct(F.coalesce(F.sum(col(v).cast("double")), F.lit(0.0)).alias("total"), F.count(col(v)).alias("n")) for v in values]
    per_fold = rows.groupBy(*keys, fold).agg(F.count(F.lit(1)).alias("rows"), F.array(*sums).alias("sums"))
    entry = F.struct(col(fold).alias("fold"), "rows", "sums")
    groups = per_fold.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("parts"))
    each = groups.select(*keys, "parts", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias(fold))
    each = each.withColumn("parts", F.filter("parts", lambda part: part["fold"] != col(fold))).where(F.size("parts") > 0)

    def total(pick) -> Column:
        return F.aggregate(F.transform("parts", lambda part: pick(part).cast("double")), F.lit(0.0), lambda a, b: a + b)

    found = [
        F.try_divide(total(lambda part, i=i: part["sums"][i]["total"]), total(lambda part, i=i: part["sums"][i]["n"])).alias(name)
        for i, name in enumerate(means)
    ]
    return each.select(*keys, fold, *found, total(lambda part: part["rows"]).cast("long").alias(size))
