"""Near-duplicate groups by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from featurewright.llm import golay
from featurewright.llm.columns import add_per_text, utf8
from featurewright.llm.components import connected_components
from featurewright.session import materialize

SEED = 42
#: Most fingerprints compared within one task's row; larger buckets are split into blocks.
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    ASCII letters are lower-cased; words are separated by ASCII white space. Each shingle of
    consecutive words (the whole text if it has fewer) is hashed by XXH64, repeats included;
    a bit is set if over half of the hashes have it. A text without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        hashes = xxh64_digest(b" ".join(words), SEED)
    else:
        shingles = zip(*[words[i:] for i in range(shingle_words)])
        hashes = b"".join([xxh64_digest(b" ".join(s), SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that fingerprints within three bits share a key.

    The fingerprint is cut into four segments of 16 bits in a ring. With three wrong bits in
    all, some segment is intact while the next one has one wrong bit at most: if every intact
    segment were followed by two or more, the wrong bits would not suffice. A key joins an
    intact segment's bits with one of the Golay keys of the segment after it.
    """
    segments = [(fingerprints >> np.uint64(16 * s) & np.uint64(0xFFFF)).astype(np.int64) for s in range(4)]
    rows, keys = [], []
    for s in range(4):
        near = golay.key_table()[segments[(s + 1) % 4]].astype(np.int64)
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append(s << 28 | segments[s][row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def local_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the connected members of a bucket, one fewer than each component has.

    Breadth-first search: each member reached is compared with those not reached yet, so a
    bucket full of near copies is done after a few comparisons, and no pairs are listed.
    """
    links, rest = [], members
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_bits
            reached = rest[near]
            if len(reached):
                links.extend((int(x), int(start)) for x in reached.view(np.int64))
                queue.extend(reached)
                rest = rest[~near]
    return [(a, int(np.uint64(b).view(np.int64))) for a, b in links]


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = search_keys(own.view(np.uint64))
        yield pa.RecordBatch.from_pydict({"key": keys, "fingerprint": own[rows]})


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` (three at most).

    ``distinct`` has one row per ``fingerprint``. Links that other links imply may be left out.
    A key shared by more than ``block`` fingerprints is dealt out as pairs of blocks, so no
    task holds more than two blocks of it.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in up to three bits")
    keyed = distinct.select("fingerprint").mapInArrow(_key_rows, "key long, fingerprint long")
    large = keyed.groupBy("key").count().where(F.col("count") > block)
    large = large.select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (j != F.col("own")) | (F.col("blocks") == 1))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(others))
    buckets = (
        dealt.groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, starts = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
            links = [x for i, j in zip(starts[:-1], starts[1:]) for x in local_links(values[i:j], max_bits)]
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())}
            )

    return buckets.select("members").mapInArrow(link, "a long, b long").distinct()


def _grouped(docs: DataFrame, keep: list[str], text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``keep`` columns, the first of them ids, with ``fingerprint, root, component_id`` for every row.

    ``root`` names the group of linked fingerprints, ``component_id`` is the smallest id in it."""
    prints = materialize(
        add_per_text(
            docs, keep, text, "fingerprint long",
            lambda column: {
                "fingerprint": np.array([fingerprint(t, shingle_words) for t in utf8(column)], np.uint64).view(np.int64)
            },
        )
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(f"`{keep[0]}`").alias("first_id")))
    linked = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    linked = linked.withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(grouped.join(lowest, "root").select("fingerprint", "root", "component_id"))
    return prints.join(groups, "fingerprint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link if their fingerprints differ in ``max_bits`` or fewer; ``component_id`` is
    the smallest id reachable over such links. Equal fingerprints are one row in the search,
    so thousands of copies cost no more than one.

    Texts that are null, empty or white space have fingerprint 0 and link like any other.
    Repeated rows each keep their row. Rows without an id take part, but never give a
    component its id (which is null if no member has one). Other columns are ignored.
    """
    own = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return _grouped(own, ["doc_id"], "text", shingle_words, max_bits).select(
        F.col("doc_id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_per_group(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with only the document of lowest id left of each near-duplicate group.

    If several texts of a group share that id, one of them stays. Rows without an id are not
    judged; they and the kept documents lose exact repeats only. All columns stay.
    """
    key, own = docs[f"`{doc_id}`"], F.xxhash64(docs[f"`{text}`"])
    rows = docs.select(key.alias("doc_id"), own.alias("text_id"), docs[f"`{text}`"].alias("text"))
    found = _grouped(rows, ["doc_id", "text_id"], "text", shingle_words, max_bits).where("doc_id = component_id")
    lowest = found.groupBy("root").agg(F.min("component_id").alias("kept_id"), F.min("text_id").alias("kept_text"))
    lowest = lowest.drop("root")
    marked = docs.join(lowest, (key == lowest["kept_id"]) & (own == lowest["kept_text"]), "left")
    kept = marked.where(lowest["kept_id"].isNotNull() | key.isNull())
    return kept.select(*[docs[f"`{c}`"] for c in docs.columns]).dropDuplicates([doc_id, text])
