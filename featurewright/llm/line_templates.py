"""Removal of lines that recur across documents, up to variable fields."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurewright.llm.columns import slices, utf8
from featurewright.llm.joins import counted
from featurewright.session import materialize

SEED = 42
DIGITS = b"0123456789"
FIELD = b"<*>"
#: Leading words that choose a line's branch of the tree, after its word count.
DEPTH = 3
#: Shorter lines have no templates, as ordinary prose repeats them by chance. They have to recur exactly,
#: in this share of the different texts and in ``SHORT_TEXTS`` times as many texts as a template.
MIN_WORDS = 4
SHORT_SHARE, SHORT_TEXTS = 0.002, 2
#: Stands for every text among the leaves, so that the texts are counted with them.
EVERY_TEXT = 0
#: A character of a script without spaces between words: Thai, Lao, Burmese, Khmer, Japanese or Chinese.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xe3[\x81-\x83\x90-\xbf][\x80-\xbf]"
    rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
#: Different texts a template has to occur in.
MIN_TEXTS = 5
#: Share of the words after the leading ones that a line must have in common with its template.
MIN_ALIKE = 0.5
#: A text with a larger share of its words in recurring lines may be a copy as a whole.
MAX_SHARE = 0.33
#: It is one if no larger share of its words stands in lines unlike those of other such texts.
OWN_SHARE = 0.1
#: Lines of two texts match if they choose a common run of so many words, out of so many runs each.
RUN_WORDS, RUNS = 5, 4


def masked_words(line: bytes) -> list[bytes]:
    """The line's words, with every word that has a digit turned into a variable field.

    In scripts without spaces between words, every character is a word.
    """
    if not line.isascii():
        line = UNSPACED.sub(rb" \g<0> ", line)
    words = line.split()
    if len(line.translate(None, DIGITS)) < len(line):
        words = [FIELD if len(w.translate(None, DIGITS)) < len(w) else w for w in words]
    return words


def is_long(words: list[bytes]) -> bool:
    """Whether a line has ``MIN_WORDS`` words, where two characters without spaces count as one."""
    if not MIN_WORDS <= len(words) < 2 * MIN_WORDS:
        return len(words) >= MIN_WORDS
    return len(words) - sum(UNSPACED.match(w) is not None for w in words) / 2 >= MIN_WORDS


def short_leaf(line: bytes) -> int | None:
    """Leaf of a short line, which only equal lines share.

    None for lines without letters and for indented ones: brackets, rules, numbers and the
    statements of program code recur everywhere, but are part of their text.
    """
    if line[:1].isspace() or not any(map(str.isalpha, line.decode(errors="ignore"))):
        return None
    return _signed(xxh64_intdigest(b"0 " + line.rstrip(), SEED))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def leaf_of(masked: list[bytes]) -> int:
    """Leaf of the tree that a line falls into, by its word count and leading words."""
    return _signed(xxh64_intdigest(b" ".join([b"%d" % len(masked), *masked[:DEPTH]]), SEED))


def read_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with the leaves that its lines fall into, and whether they are those of short lines."""
    for batch in slices(batches):
        leaves, short, texts = [], [], []
        for text in utf8(batch.column(1)):
            long_ones, short_ones = set(), set()
            for line in text.split(b"\n"):
                masked = masked_words(line)
                if is_long(masked):
                    long_ones.add(leaf_of(masked))
                elif masked and (leaf := short_leaf(line)) is not None:
                    short_ones.add(leaf)
            own = [EVERY_TEXT, *long_ones, *short_ones]
            leaves.extend(own)
            short.extend([False] * (1 + len(long_ones)) + [True] * len(short_ones))
            texts.extend([_signed(xxh64_intdigest(text, SEED))] * len(own))
        yield pa.RecordBatch.from_pydict(
            {"leaf": pa.array(leaves, pa.int64()), "short": pa.array(short, pa.bool_()), "text_id": pa.array(texts, pa.int64())}
        )


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line of a text, with its leaf, the hash of the masked line and those of its words.

    Short lines have no words to compare, only their number.
    """
    for batch in slices(batches):
        rows, texts, numbers, leaves, lines, sizes, totals = [], [], [], [], [], [], []
        words, lengths = array("I"), []
        for row, text in enumerate(utf8(batch.column(1))):
            key, first, total = _signed(xxh64_intdigest(text, SEED)), len(rows), 0
            for number, line in enumerate(text.split(b"\n")):
                masked = masked_words(line)
                total += len(masked)
                if is_long(masked):
                    leaf, line_id = leaf_of(masked), _signed(xxh64_intdigest(b" ".join(masked), SEED))
                    words.extend(map(crc32, masked))
                    lengths.append(len(masked))
                elif masked and (leaf := short_leaf(line)) is not None:
                    line_id = leaf
                    lengths.append(0)
                else:
                    continue
                rows.append(row)
                texts.append(key)
                numbers.append(number)
                leaves.append(leaf)
                lines.append(line_id)
                sizes.append(len(masked))
            totals.extend([total] * (len(rows) - first))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                "text_id": pa.array(texts, pa.int64()),
                "number": pa.array(numbers, pa.int32()),
                "leaf": pa.array(leaves, pa.int64()),
                "line": pa.array(lines, pa.int64()),
                "words": pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(words, np.int32))),
                "size": pa.array(sizes, pa.int32()),
                "text_words": pa.array(totals, pa.int64()),
            }
        )


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of words by which each line of a text is compared, with the line's number and length."""
    for batch in slices(batches):
        texts, numbers, sizes, runs = [], [], [], []
        for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            for number, line in enumerate(text.split(b"\n")):
                masked = masked_words(line)
                starts = range(max(len(masked) - RUN_WORDS, 0) + 1) if masked else ()
                chosen = sorted({_signed(xxh64_intdigest(b" ".join(masked[i : i + RUN_WORDS]), SEED)) for i in starts})[:RUNS]
                runs.extend(chosen)
                texts.extend([key] * len(chosen))
                numbers.extend([number] * len(chosen))
                sizes.extend([len(masked)] * len(chosen))
        yield pa.RecordBatch.from_pydict(
            {
                "text_id": pa.array(texts, pa.int64()), "number": pa.array(numbers, pa.int32()),
                "size": pa.array(sizes, pa.int32()), "run": pa.array(runs, pa.int64()),
            }
        )


def _near_copies(source: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_id`` of those ``texts`` that have hardly any words of their own beside the recurring lines.

    ``texts`` has ``text_id, numbers, size, text_words``. Other lines are a text's own unless they match
    a line of another of the texts, as edited lines of near copies do.
    """
    texts = counted(texts.dropDuplicates(["text_id"]))
    read = source.select(F.xxhash64("text").alias("text_id"), "text").join(texts.select("text_id"), "text_id", "left_semi")
    runs = materialize(read.mapInArrow(read_runs, "text_id long, number int, size int, run long"))
    shared = runs.groupBy("run").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b").select("run")
    matched = runs.join(shared, "run").select("text_id", "number", F.col("size").alias("words")).distinct()
    matched = matched.join(texts, "text_id").where(~F.array_contains("numbers", F.col("number")))
    matched = matched.groupBy("text_id").agg(F.sum("words").alias("matched"))
    own = F.col("text_words") - F.col("size") - F.coalesce("matched", F.lit(0))
    return texts.join(matched, "text_id", "left").where(own <= OWN_SHARE * F.col("text_words")).select("text_id")


def _alike() -> Column:
    """Share of the words after the leading ones that equal the template's."""
    same = F.zip_with("words", "template", lambda a, b: a == b)
    rest = F.slice(same, DEPTH + 1, F.size("words"))
    return F.size(F.filter(rest, lambda x: x)) / F.size(rest)


def _followers(lines: DataFrame) -> DataFrame:
    """``line, template``: lines with the central lines of their leaf that they are alike to.

    ``lines`` has one row per different line with its number of ``texts``. Lines meet at every
    word that they share in the same place. The template of a meeting point is the line whose
    words most texts have in their places. So one leaf can hold any number of templates, and a
    line is compared with no more lines than it has words.
    """
    rest = F.posexplode(F.slice("words", DEPTH + 1, F.size("words"))).alias("position", "word")
    words = lines.select("line", "leaf", "texts", rest)
    words = words.select("line", "texts", F.xxhash64("leaf", "position", "word").alias("place"))
    shared = words.groupBy("place").agg(F.sum("texts").alias("seen"), F.count(F.lit(1)).alias("lines"))
    shared = shared.where(F.col("lines") > 1).select("place", "seen")
    meeting = words.join(shared, "place").groupBy("line").agg(F.sum("seen").alias("score"), F.collect_list("place").alias("places"))
    meeting = materialize(meeting.select("line", "score", F.explode("places").alias("place")))
    central = meeting.groupBy("place").agg(F.max(F.struct("score", "line"))["line"].alias("central"))
    pairs = meeting.join(central, "place").select("line", "central").distinct()
    templates = lines.select(F.col("line").alias("central"), F.col("words").alias("template"))
    pairs = pairs.join(lines.select("line", "words"), "line").join(templates, "central")
    return pairs.where(_alike() >= MIN_ALIKE).select("line", F.col("central").alias("template"))


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_texts: int = MIN_TEXTS) -> DataFrame:
    """``doc_id, text_id, numbers``: the numbers of each text's lines that follow a recurring template.

    Lines are parsed by a tree of fixed depth: word count, then the leading words, where words
    with digits count as equal. A leaf can have many templates: every line that itself stands
    in ``min_texts`` different texts, and every line that so many texts have lines alike to,
    with other words in the variable fields. Lines of under four words have to be equal, and
    to stand in more texts. Exact copies of a text count once.

    Near copies of other texts consist of recurring lines, and of lines that match another copy's. They are
    left whole, for document-level deduplication to choose between the copies.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    source = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].cast("string").alias("text"))
    leaves = source.mapInArrow(read_leaves, "leaf long, short boolean, text_id long").distinct()
    leaves = materialize(leaves.groupBy("leaf", "short").count().where(F.col("count") >= min_texts))
    every = leaves.where(F.col("leaf") == EVERY_TEXT).first()
    often = max(SHORT_TEXTS * min_texts, SHORT_SHARE * every["count"] if every else 0)
    leaves = leaves.where((F.col("leaf") != EVERY_TEXT) & (~F.col("short") | (F.col("count") >= often))).select("leaf")
    lines = source.mapInArrow(
        read_lines,
        f"doc_id {kind}, text_id long, number int, leaf long, line long, words array<int>, size int, text_words long",
    )
    candidates = materialize(lines.join(counted(leaves), "leaf"))
    places = materialize(candidates.select("line", "text_id").distinct())
    texts = places.groupBy("line").agg(F.count(F.lit(1)).alias("texts"))
    distinct = candidates.groupBy("line").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words"))
    distinct = materialize(distinct.join(texts, "line"))
    followers = materialize(_followers(distinct))
    support = followers.join(places, "line").select("template", "text_id").distinct().groupBy("template").count()
    support = support.where(F.col("count") >= min_texts).select("template")
    matching = distinct.where(F.col("texts") >= min_texts).select("line")
    matching = matching.union(followers.join(support, "template").select("line")).distinct()
    found = candidates.join(counted(matching), "line")
    found = materialize(
        found.dropDuplicates(["doc_id", "text_id", "number"])
        .groupBy("doc_id", "text_id")
        .agg(F.collect_set("number").alias("numbers"), F.sum("size").alias("size"), F.first("text_words").alias("text_words"))
    )
    large = found.where(F.col("size") > MAX_SHARE * F.col("text_words")).drop("doc_id")
    copies = counted(_near_copies(source, large))
    return found.join(copies, "text_id", "left_anti").select("doc_id", "text_id", "numbers")


def drop_recurring_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_texts: int = MIN_TEXTS
) -> DataFrame:
    """``docs`` with recurring lines (see ``recurring_lines``) taken out of the text column.

    All rows and columns stay, in the same order of columns; only texts change. Null and empty
    texts stay as they are, repeated rows are treated alike, and ids may be null.
    """
    found = counted(recurring_lines(docs, doc_id, text, min_texts))
    own, numbers = docs[f"`{text}`"], found["numbers"]
    joined = docs.join(found, docs[f"`{doc_id}`"].eqNullSafe(found["doc_id"]) & (F.xxhash64(own) == found["text_id"]), "left")
    kept = F.filter(F.split(own, "\n", -1), lambda _, number: ~F.array_contains(numbers, number))
    shorter = F.when(numbers.isNull(), own).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[shorter.alias(c) if c == text else docs[f"`{c}`"] for c in docs.columns])
