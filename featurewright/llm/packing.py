"""Batches of similar length with as little padding as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.operators.ranking import global_index
from featurewright.session import materialize

CONTEXT = 2048
BUCKETS = 8
BATCH_TOKENS = 65_536


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets that waste the fewest tokens.

    ``lengths`` ascend. Dynamic programming: the cheapest way to cover the first j lengths with
    k buckets extends the cheapest way to cover the first i with k - 1 by a bucket that pads
    lengths i to j to the longest of them.
    """
    n = len(lengths)
    docs = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        extended, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            padding = lengths[j - 1] * (docs[j] - docs[:j]) - (tokens[j] - tokens[:j])
            ways = cost[:j] + padding
            cut[j] = int(np.argmin(ways))
            extended[j] = ways[cut[j]]
        cost = extended
        cuts.append(cut)
    found, j = [], n
    for cut in reversed(cuts):
        found.append(int(lengths[j - 1]))
        j = cut[j]
    return found[::-1]


def pack(
    lengths: DataFrame, doc_id: str = "doc_id", n_tokens: str = "n_tokens", context: int = CONTEXT,
    buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every document's tokens to a padded sequence of a batch.

    Documents longer than ``context`` are cut into consecutive pieces. Each row is a piece:
    ``doc_id, piece, start, n_tokens``, the ``padded_length`` of its bucket, its ``batch`` and
    its ``slot`` there. A batch holds as many sequences of its bucket as ``batch_tokens``
    allows, one at least; only the last batch of a bucket may be short. The order within a
    bucket is random but repeatable.

    Piece lengths have at most ``context`` different values, so their histogram fits the
    driver. Documents without tokens (or with a null length) keep one row with no batch.
    Repeated rows are packed once each; ids may be null.
    """
    size = F.coalesce(F.col(f"`{n_tokens}`"), F.lit(0)).cast("long")
    rows = lengths.select(F.col(f"`{doc_id}`").alias("doc_id"), size.alias("total"))
    last = F.greatest(F.ceil(F.col("total") / context) - 1, F.lit(0))
    pieces = rows.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("piece"))
    start = F.col("piece").cast("long") * context
    pieces = materialize(
        pieces.select("doc_id", "piece", start.alias("start"), F.least(F.col("total") - start, F.lit(context)).alias("n_tokens"))
    )
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    bounds = best_boundaries(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets)
    fits = [F.when(F.col("n_tokens") <= b, F.lit(b)) for b in bounds]
    bucket = F.when(F.col("n_tokens") > 0, F.coalesce(*fits)).otherwise(F.lit(0)) if fits else F.lit(0)
    placed = pieces.withColumn("padded_length", bucket.cast("long"))
    ranked = global_index(placed, [F.xxhash64("doc_id", "piece"), "doc_id", "piece"], "rank", ["padded_length"])
    length = F.nullif(F.col("padded_length"), F.lit(0))
    room = F.greatest(F.floor(F.lit(batch_tokens) / length), F.lit(1))
    return ranked.select(
        F.col("doc_id").alias(doc_id), "piece", "start", "n_tokens", length.alias("padded_length"),
        F.concat(length, F.lit("-"), F.floor(F.col("rank") / room)).alias("batch"),
        F.when(length.isNotNull(), F.col("rank") % room).alias("slot"),
    )
