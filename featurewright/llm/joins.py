"""Joins that avoid moving a large side when the other one turns out small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.session import materialize

#: Rows of a few numbers each that are sent to every executor; more are shuffled instead.
SMALL = 200_000


def counted(df: DataFrame, small: int = SMALL) -> DataFrame:
    """``df``, computed once, and marked for broadcast if it has ``small`` rows or fewer."""
    done = materialize(df)
    return F.broadcast(done) if done.count() <= small else done
