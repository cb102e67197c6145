"""Row filters and value cleaning driven by small specs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col


def exclude_values(df: DataFrame, spec: Mapping[str, object]) -> DataFrame:
    """Drop rows whose column equals a junk value; rows with NULL there stay."""
    cond = F.lit(True)
    for c, v in spec.items():
        cond = cond & ~F.coalesce(col(c) == F.lit(v), F.lit(False))
    return df.filter(cond)


def drop_where_less(df: DataFrame, a: str, b: str) -> DataFrame:
    """Drop rows where ``a < b``; rows where either is NULL stay."""
    return df.filter(~F.coalesce(col(a) < col(b), F.lit(False)))


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One projection replacing the named columns, keeping column order."""
    return df.select(*[exprs[f].alias(f) if f in exprs else col(f) for f in df.columns])


def outliers_to_null(
    df: DataFrame,
    above: Mapping[str, float] | None = None,
    below: Mapping[str, float] | None = None,
) -> DataFrame:
    """NULL values strictly beyond per-column bounds; the row stays."""
    exprs: dict[str, Column] = {}
    for c in set(above or {}) | set(below or {}):
        bad = F.lit(False)
        if above and c in above:
            bad = bad | F.coalesce(col(c) > F.lit(above[c]), F.lit(False))
        if below and c in below:
            bad = bad | F.coalesce(col(c) < F.lit(below[c]), F.lit(False))
        exprs[c] = F.when(~bad, col(c))
    return _replace(df, exprs)


def sentinel_to_null(df: DataFrame, columns: Iterable[str], sentinel=365243) -> DataFrame:
    """Turn a placeholder value (by default 365243 days) into NULL."""
    exprs = {c: F.when(~F.coalesce(col(c) == F.lit(sentinel), F.lit(False)), col(c)) for c in columns}
    return _replace(df, exprs)
