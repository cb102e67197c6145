"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.ranking import prefix_sum
from featurewright.session import materialize


def context_limits(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """What a corpus holds under every context limit, one row per encoded length that occurs.

    For ``context_limit`` L: ``n_docs`` documents have exactly L tokens, ``n_docs_over`` more;
    ``total_tokens`` is the corpus's total, ``truncated_tokens`` what is left of it if each
    document is cut to L, and ``quantile`` the share of documents with L tokens or fewer.
    Between two rows nothing but ``truncated_tokens`` changes, by ``n_docs_over`` per token, so
    the table answers any limit.

    Rows are counted by length before anything is ordered, and the sums over longer documents
    are totals less sums over shorter ones. Null lengths are ignored; without rows the result
    is empty.
    """
    counts = lengths.where(F.col(n_tokens).isNotNull()).groupBy(F.col(n_tokens).cast("long").alias("context_limit"))
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("n_docs")))
    tokens = F.col("context_limit") * F.col("n_docs")
    ranked = prefix_sum(counts, ["context_limit"], {"docs_under": F.col("n_docs"), "tokens_under": tokens})
    total = counts.agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens")).first()
    docs, all_tokens = F.lit(total.docs or 0), F.lit(total.tokens or 0)
    return ranked.select(
        "context_limit",
        "n_docs",
        (docs - F.col("docs_under") - F.col("n_docs")).alias("n_docs_over"),
        all_tokens.cast("long").alias("total_tokens"),
        (F.col("tokens_under") + F.col("context_limit") * (docs - F.col("docs_under"))).alias("truncated_tokens"),
        ((F.col("docs_under") + F.col("n_docs")) / docs).alias("quantile"),
    )


def at_limits(limits: DataFrame, wanted: list[int]) -> dict[int, int]:
    """Tokens left of the corpus at each wanted context limit, from a table of ``context_limits``.

    The nearest row below a limit gives its tokens and the documents that go on past it.
    """
    sums = [
        F.max_by(F.col("truncated_tokens") + F.col("n_docs_over") * (F.lit(w) - F.col("context_limit")),
                 F.when(F.col("context_limit") <= w, F.col("context_limit")))
        for w in wanted
    ]
    everyone = F.max(F.col("n_docs") + F.col("n_docs_over"))
    *found, docs = limits.agg(*sums, everyone).first()
    return {w: (docs or 0) * w if value is None else value for w, value in zip(wanted, found)}
