"""Order-independent document fingerprints that can be updated piece by piece."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANES = 128
#: Words in a piece of a paragraph; shorter paragraphs are one piece.
PIECE_WORDS = 8


def cut(text: str) -> list[bytes]:
    """The text's paragraphs (lines), long ones cut after every eighth word.

    A piece that its paragraph goes on after ends in the space that follows it, so the
    multiset of pieces differs whenever texts differ in more than the order of their pieces.
    """
    found = []
    for paragraph in text.encode().split(b"\n"):
        words = paragraph.split(b" ")
        if len(words) <= PIECE_WORDS:
            found.append(paragraph)
            continue
        parts = [b" ".join(words[i : i + PIECE_WORDS]) for i in range(0, len(words), PIECE_WORDS)]
        found.extend(part + b" " for part in parts[:-1])
        found.append(parts[-1])
    return found


def pieces(text: str, before: str | None = None) -> list[bytes]:
    """The text's pieces with repeats numbered, so that each counts once and none outweighs the others.

    All blank lines make one piece, their number. ``before`` is text in front, down to a line
    break; its pieces are left out, but numbers go on from them.
    """
    seen = Counter(cut(before)) if before is not None else Counter()
    found = []
    for part in cut(text):
        seen[part] += 1
        if part:
            found.append(part if seen[part] == 1 else b"%d\n%b" % (seen[part], part))
    return [*found, b"%d\n" % seen[b""]] if seen[b""] else found


def multiset_hash(parts: list[bytes]) -> np.ndarray:
    """Sum of the parts' hash vectors, lane by lane, modulo 2^16.

    Each part gives 128 odd numbers from -15 to 15. Sums of them can be added and subtracted,
    so inserting or deleting a part needs only that part.
    """
    digests = b"".join([blake2b(part).digest() for part in parts])
    digits = np.frombuffer(digests, np.uint8).reshape(-1, LANES // 2)
    total = np.concatenate([(digits & 15).sum(0, dtype=np.int64), (digits >> 4).sum(0, dtype=np.int64)])
    return (2 * total - 15 * len(parts)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of pieces that two fingerprints have in common, from 0 to 1.

    What both texts hold cancels in the difference, and the squared length of such a sum
    grows with the number of pieces in it. The estimate is off by about a tenth.
    """
    own, other, apart = (float(np.sum(v.view(np.int16).astype(np.float64) ** 2)) for v in (a, b, a - b))
    return 1.0 if apart == 0 else max(0.0, 1 - apart / (own + other))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def edited_hash(own: np.ndarray, text: str, new: str, unchanged: int) -> np.ndarray:
    """Fingerprint of ``new``, which shares its first ``unchanged`` characters with ``text``.

    Only the pieces from the last line break before the edit on are taken out and put in.
    """
    start = text.rfind("\n", 0, unchanged) + 1
    before = text[: start - 1] if start else None
    return own - multiset_hash(pieces(text[start:], before)) + multiset_hash(pieces(new[start:], before))


def _neighbours(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows dealt into ranges of ascending id, each range ending with the next one's first row.

    Columns ``doc_id, text, range, guest``; a guest is a row that only serves its predecessor.
    The driver sees the first id of each range. Ranges outnumber partitions eight to one, so
    partitions stay even.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].cast("string").alias("text"))
    ids = rows.select("doc_id").where("doc_id is not null")
    firsts = ids.repartitionByRange(8 * partitions, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id"))
    starts = sorted(row[1] for row in firsts.collect())

    @F.arrow_udf("int")
    def range_of(column: pa.Array) -> pa.Array:
        found = np.searchsorted(np.array(starts), column.drop_null().to_numpy(zero_copy_only=False), "right") - 1
        ranges = np.zeros(len(column), np.int32)
        ranges[column.is_valid().to_numpy(zero_copy_only=False)] = found
        return pa.array(ranges)

    own = F.struct(F.col("own").alias("range"), F.lit(False).alias("guest"))
    previous = F.pmod(F.col("own") - 1, F.lit(max(1, len(starts))))
    guest = F.struct(previous.alias("range"), F.lit(True).alias("guest"))
    first = F.col("doc_id").isNull() | F.col("doc_id").isin(starts)
    dealt = rows.withColumn("own", range_of("doc_id"))
    dealt = dealt.withColumn("at", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    dealt = dealt.select("doc_id", "text", "at.range", "at.guest")
    return dealt.repartition(partitions, "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def edit_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's fingerprint beside that of an edited copy and its likeness to other texts.

    The edit replaces the last quarter of the characters by the start of the next document in
    ascending id order (the last takes the first). ``near_edited`` and ``near_next`` are the
    likeness of the text's fingerprint to the edited copy's and to the next document's.

    A null text counts as empty. Rows without an id come first; repeated rows follow each
    other, ordered by text, and each keeps its row. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out: dict[str, list] = {name: [] for name in names}
            for key, content, part, guest in zip(*[column.to_pylist() for column in batch.columns]):
                content = content or ""
                own = multiset_hash(pieces(content))
                if before and before[2] == part and not before[3]:
                    last, old, _, _, mark = before
                    new = edited(old, content)
                    mark_new = edited_hash(mark, old, new, len(old) - len(old) // 4)
                    values = (
                        last, len(old), sha256(new.encode()).hexdigest(), mark.tobytes().hex(),
                        mark_new.tobytes().hex(), likeness(mark, mark_new), likeness(mark, own),
                    )
                    for name, value in zip(names, values):
                        out[name].append(value)
                before = (key, content, part, guest, own)
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types(batch))], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.types[0], pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    kind = docs.schema[doc_id].dataType.simpleString()
    return (
        _neighbours(docs, doc_id, text)
        .mapInArrow(
            run,
            f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double",
        )
        .withColumnRenamed("doc_id", doc_id)
    )
