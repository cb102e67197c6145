"""Categorical encoders and binning.

Encoders that depend on the data are split into a fit step that returns
state (levels, codes, edges) and a transform step. Few levels become part of
the query, in a single projection; many are kept as a table and joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col
from featurewright.operators.ranking import global_index

#: Codes of up to this many levels are written into the query; more are joined.
INLINE_LEVELS = 10_000

Codes = Mapping[str, Mapping[str, int]] | DataFrame
Levels = Mapping[str, Sequence[str | None]]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def level_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, level`` for each distinct value of each column, NULL included."""
    pairs = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level")) for c in columns]
    return df.select(F.inline(F.array(*pairs))).distinct()


def fit_levels(df: DataFrame, columns: Sequence[str], with_null: bool = False) -> dict[str, list[str | None]]:
    """Sorted distinct non-null levels of each column (binary string order).

    With ``with_null`` a ``None`` level is appended for columns holding a NULL.
    This is for wide encodings, where each level becomes a column and so has to
    be part of the plan; ``one_hot_long`` needs no list.
    """
    found: dict[str, set[str | None]] = {c: set() for c in columns}
    for row in level_rows(df, columns).collect() if columns else []:
        found[row["column"]].add(row["level"])
    return {
        c: sorted(levels - {None}, key=lambda s: s.encode("utf-8")) + [None] * (with_null and None in levels)
        for c, levels in found.items()
    }


def known_levels(df: DataFrame, levels: Mapping[str, Iterable[str | None]]) -> DataFrame:
    """``df`` with NULL for values of the given columns that are not among their fitted levels."""
    known = {c: [level for level in lv if level is not None] for c, lv in levels.items()}
    return df.select(*[F.when(col(c).isin(known[c]), col(c)).alias(c) if c in known else col(c) for c in df.columns])


def lookup(c: str, values: Mapping[str, object], kind: str) -> Column:
    """The fitted value of the column's string; NULL for NULL and unseen strings."""
    if not values:
        return F.lit(None).cast(kind)
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.try_element_at(pairs, col(c).cast("string")).cast(kind)


def indicator(c: str, level: str | None) -> Column:
    """1 where the column equals ``level`` (or is NULL for the NULL level), else 0."""
    if level is None:
        return col(c).isNull().cast("int")
    return F.coalesce((col(c) == F.lit(level)).cast("int"), F.lit(0))


def one_hot_names(levels: Mapping[str, Sequence[str | None]], null_name: str = "nan") -> list[tuple[str, str, str | None]]:
    """(feature name, column, level) triples named ``{column}_{level}``."""
    out = []
    for c, lv in levels.items():
        for level in lv:
            out.append((f"{c}_{null_name if level is None else level}", c, level))
    return out


def one_hot(
    df: DataFrame, levels: Mapping[str, Sequence[str | None]], drop_source: bool = True, null_name: str = "nan"
) -> tuple[DataFrame, list[str]]:
    """Wide one-hot encoding in one projection; returns the frame and new names."""
    triples = one_hot_names(levels, null_name)
    keep = [col(f) for f in df.columns if not (drop_source and f in levels)]
    new = [indicator(c, level).alias(name) for name, c, level in triples]
    return df.select(*keep, *new), [t[0] for t in triples]


def one_hot_long(df: DataFrame, key: Sequence[str], columns: Sequence[str], null_name: str = "nan") -> DataFrame:
    """Long-form one-hot: one row per (key, column, level) with a 0/1 value.

    The levels are joined as a table, so any number of them will do.
    """
    levels = level_rows(df, columns)
    pairs = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("own")) for c in columns]
    name = F.coalesce("level", F.lit(null_name))
    return df.select(*[col(k) for k in key], F.inline(F.array(*pairs))).join(levels, "column").select(
        *[col(k) for k in key], "column", name.alias("level"), F.concat("column", F.lit("_"), name).alias("feature"),
        F.col("own").eqNullSafe(F.col("level")).cast("int").alias("value"))


def _number(levels: DataFrame, first: str) -> Codes:
    """Codes 0, 1, 2, ... of each ``column``'s levels in the order of ``first``, ties by level."""
    head = levels.limit(INLINE_LEVELS + 1).collect()
    if len(head) > INLINE_LEVELS:
        return global_index(levels, [first, "level"], "code", ["column"])
    codes: dict[str, dict[str, int]] = {}
    text = lambda v: v.encode("utf-8") if isinstance(v, str) else v
    for row in sorted(head, key=lambda r: (text(r[first]), text(r["level"]))):
        own = codes.setdefault(row["column"], {})
        own[row["level"]] = len(own)
    return codes


def fit_first_appearance(df: DataFrame, columns: Sequence[str], order: str) -> Codes:
    """Codes of each column's levels in order of first appearance along ascending ``order``."""
    pairs = [F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level")) for c in columns]
    long = df.select(col(order).alias("__o"), F.inline(F.array(*pairs))).filter(F.col("level").isNotNull())
    return _number(long.groupBy("column", "level").agg(F.min("__o").alias("first")), "first")


def apply_codes(df: DataFrame, codes: Codes, columns: Sequence[str], missing: int | None = -1) -> DataFrame:
    """Replace columns by fitted integer codes; NULL or unseen values get ``missing``."""
    if isinstance(codes, DataFrame):
        coded = df
        for i, c in enumerate(columns):
            own = codes.filter(F.col("column") == c).select(F.col("level").alias(f"__l{i}"), F.col("code").alias(f"__c{i}"))
            coded = coded.join(own, col(c).cast("string") == F.col(f"__l{i}"), "left")
        code = {c: F.col(f"__c{i}").cast("int") for i, c in enumerate(columns)}
    else:
        coded, code = df, {c: lookup(c, codes.get(c, {}), "int") for c in columns}
    return coded.select(
        *[F.coalesce(code[f], F.lit(missing).cast("int")).alias(f) if f in code else col(f) for f in df.columns]
    )


def factorize(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Replace each column by integer codes in order of first appearance
    along ascending ``order``; NULL gets -1."""
    return apply_codes(df, fit_first_appearance(df, columns, order), columns)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes by binary sort order of the distinct non-null values; NULL stays NULL."""
    return apply_codes(df, _number(level_rows(df, columns).filter(F.col("level").isNotNull()), "level"), columns, None)


def recode(c: str | Column, mapping: Mapping[str, str], pass_through: bool = True) -> Column:
    """Map values by a dict; unmapped values pass through (or become NULL)."""
    src = col(c) if isinstance(c, str) else c
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    looked = F.try_element_at(m, src)
    return F.coalesce(looked, src) if pass_through else looked


def bin_right_closed(c: str | Column, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """Index of the right-closed bin ``(e[i], e[i+1]]`` holding the value.

    Out of range or NULL gives NULL; ``include_lowest`` puts ``e[0]`` in bin 0.
    """
    x = col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
        expr = F.when(lower_ok & (x <= F.lit(hi)), F.lit(i)).otherwise(expr)
    return expr
