"""Null-aware arithmetic, flags and row-wise statistics as ``Column`` builders.

Missing values are NULL. Division never raises and never yields infinity:
a NULL operand or a zero divisor gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column by name, safe for names holding spaces, commas or dots."""
    return F.col(f"`{name}`")


def as_col(c: str | Column) -> Column:
    return col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    return F.try_divide(as_col(a).cast("double"), as_col(b).cast("double"))


def flag(pred: Column) -> Column:
    """1 where ``pred`` holds, 0 where it fails or is NULL."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def positive_part(x: str | Column) -> Column:
    """``x`` when positive, else 0; a NULL gives 0."""
    x = as_col(x)
    return F.when(x > 0, x).otherwise(F.lit(0))


def count_nulls(columns: Iterable[str]) -> Column:
    """Number of NULL cells among ``columns`` in each row."""
    terms = [col(c).isNull().cast("int") for c in columns]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def present_values(columns: Sequence[str]) -> Column:
    """Array of the non-NULL values of ``columns`` as doubles."""
    return F.array_compact(F.array(*[col(c).cast("double") for c in columns]))


def arr_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def arr_prod(arr: Column) -> Column:
    """Product of an array; NULL for an empty array."""
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(1.0), lambda acc, x: acc * x))


def arr_mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr_sum(arr) / F.size(arr))


def md5_bucket(seed: str | int | Column, key: str | Column, modulus: int | None = None) -> Column:
    """Unsigned integer from the first 8 hex digits of ``md5(seed || ':' || key)``.

    Reproducible on any engine that has md5, independent of partitioning and
    row order. With ``modulus`` the value is reduced modulo it.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_c.cast("string"), F.lit(":"), as_col(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(modulus)).cast("int") if modulus else h


def non_finite_to_zero(c: str | Column) -> Column:
    """NULL, NaN and +/- infinity become 0 (inputs to learners that lack NULL support)."""
    x = as_col(c).cast("double")
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)
