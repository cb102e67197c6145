"""A corpus in random order, written as shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from featurewright.llm.joins import counted
from featurewright.operators.ranking import prefix_sum

SHARDS = 16
SEED = 42
#: Bytes of text in a bucket, which is put in order in memory.
BUCKET_BYTES = 16_000_000
#: Buckets that one task may have to shuffle, one after the other.
TASK_BUCKETS = 8


def write_shuffled_shards(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", shards: int = SHARDS, seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to Parquet files below ``folder``, one subfolder per shard, and read them.

    The shuffle takes two passes. The first scatters the rows over buckets by a seeded hash of
    their id and text; the second shuffles each bucket in memory (``shuffle`` in Spark is a
    Fisher-Yates shuffle). The buckets one after the other give each row its place in the
    whole corpus. Equal stretches of that are the shards, whose row counts so differ by one at
    most, and ``slot`` numbers a shard's rows from 0.

    The same rows, seed and number of shuffle partitions give the same order. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced. Ids and texts may be null; repeated rows
    each keep their row. An empty table gives an empty one.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    size = F.coalesce(F.octet_length(F.col(f"`{text}`").cast("string")), F.lit(0)) + 1
    rows, total = docs.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`")), F.lit(buckets))
    sorted_first = sorted(own, key=lambda c: c not in (doc_id, text))
    scattered = docs.select(bucket.alias("bucket"), F.struct(*[f"`{c}`" for c in sorted_first]).alias("row"))
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    starts = counted(prefix_sum(sizes, ["bucket"], {"start": F.col("n")}).select("bucket", "start"))

    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets // TASK_BUCKETS)
    gathered = scattered.repartition(partitions, "bucket").groupBy("bucket")
    gathered = gathered.agg(F.sort_array(F.collect_list("row")).alias("rows")).join(starts, "bucket")
    mixed = gathered.select("start", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))
    place = F.col("start") + F.col("at")
    shard = F.floor(place * shards / max(rows, 1))
    first = F.ceil(F.col("shard") * rows / shards)
    dealt = mixed.select("row", place.alias("place"), shard.cast("int").alias("shard"))
    dealt = dealt.select(*[f"row.`{c}`" for c in own], "shard", (F.col("place") - first).alias("slot"))
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    written = StructType([docs.schema[c] for c in own]).add("slot", LongType()).add("shard", IntegerType())
    return docs.sparkSession.read.schema(written).parquet(folder)
