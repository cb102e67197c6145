"""Which tokens of two tokenizers cover the same stretches of a text."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.llm.columns import slices, strings
from featurewright.llm.joins import counted
from featurewright.llm.token_lengths import PATTERN, SPACE
from featurewright.session import new_run_dir

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
#: Texts are cut where a space or line break follows a word, which no token crosses.
OTHER_SPACE = SPACE.replace(" ", "").replace("\t-\r", "\t\v-\r")
RUNS = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
CROSSING = re.compile(f"[^{SPACE}][ \n]")
#: Characters of runs whose alignment a worker remembers.
REMEMBERED = 4_000_000
#: Different pairs of token ids, each with two numbers, that are sent to every executor; more are shuffled instead.
SMALL = 2_000_000


def coalesce(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of overlapping tokens, from the sizes of two token sequences over the same bytes.

    All tokens are sorted by their start; a group ends where the next start reaches the
    furthest end so far. Returns the group of each A and each B token, and the pairs
    ``(a, b)`` of tokens in a group that overlap.
    """
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_starts, b_starts = a_ends - a_sizes, b_ends - b_sizes
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reach[:-1])]) if len(order) else 0
    first = np.searchsorted(b_ends, a_starts, "right")
    many = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(a_sizes)), many)
    b = np.arange(len(a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    return group[: len(a_sizes)], group[len(a_sizes):], np.array([a, b])


class Aligner:
    """Both tokenizers, and the alignment of the runs met so far."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.space = self.b.piece_to_id("▁")
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = list(map(len, tokens))
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        self.runs = re.compile("(?s:.+)") if any(map(CROSSING.search, pieces)) else RUNS
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}
        self.remembered = 0

    def pieces(self, runs: list[str]) -> list[list[int]]:
        """B's tokens of each run; the encoder puts a space before its input, which counts if the run has one.

        It puts none before an empty input, which stands for the single space at the end of a text.
        """
        found = self.b.encode([run[1:] if run[0] == " " else run for run in runs], num_threads=1)
        return [(ids or [self.space]) if run[0] == " " else ids[1:] for run, ids in zip(runs, found)]

    def learn(self, runs: list[str]) -> None:
        """Align runs laid end to end; None stands for one that B doesn't spell as it is."""
        spell = self.b_bytes.__getitem__
        both = [(run, b) for run, b in zip(runs, self.pieces(runs)) if b"".join(map(spell, b)) == run.encode()]
        self.known.update(dict.fromkeys(runs))
        if not both:
            return
        runs, b_ids = zip(*both)
        a_ids = [self.a.encode_ordinary(run) for run in runs]
        n_a, n_b = (np.array(list(map(len, each))) for each in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(each), np.int64) for each in (a_ids, b_ids))
        a_group, b_group, overlaps = coalesce(self.a_sizes[a], self.b_sizes[b])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        together = overlaps[:, a_ends[overlaps[0]] == b_ends[overlaps[1]]]
        links = (a[together[0]] << 32 | b[together[1]]).tobytes()
        groups = int(a_group[-1]) + 1
        each = zip(self.spelled(a, a_group, groups), self.spelled(b, b_group, groups))
        spelled = [f"{x}|{y}" for x, y in each]
        ends = a_group[np.cumsum(n_a) - 1] + 1
        link_ends = 8 * np.searchsorted(a_group[together[0]], ends)
        start = link_start = 0
        for run, *size, end, link_end in zip(runs, n_a.tolist(), n_b.tolist(), ends.tolist(), link_ends.tolist()):
            self.known[run] = (*size, end - start, ";".join(spelled[start:end]), links[link_start:link_end])
            start, link_start = end, link_end

    @staticmethod
    def spelled(ids: np.ndarray, group: np.ndarray, groups: int) -> list[str]:
        """Each group's ids, joined by commas."""
        bounds = np.searchsorted(group, np.arange(groups + 1)).tolist()
        texts = list(map(str, ids.tolist()))
        return [",".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])]

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """The columns of ``align_tokens`` for a batch of texts."""
        split = [self.runs.findall(" " + text) if text else [] for text in texts]
        new = {run for runs in split for run in runs} - self.known.keys()
        self.learn(list(new))
        found = []
        for runs in split:
            each = [self.known[run] for run in runs]
            if not each or None in each:
                found.append((0, 0, 0, "", np.zeros(0, np.int64)))
                continue
            n_a, n_b, n_groups, groups, links = zip(*each)
            found.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), np.frombuffer(b"".join(links), np.int64)))
        self.remembered += sum(map(len, new))
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        return found


@lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """One pair of tokenizers per worker process, whatever the number of its tasks."""
    return Aligner(ranks, model)


def align_tokens(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_vocabulary: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Every text's tokens under both tokenizers, in groups that cover the same bytes.

    A is a byte-level BPE vocabulary of tokens and ranks, which encodes the text with a space
    before it; B is a SentencePiece model, which puts that space there itself. Returns
    ``doc_id, n_a, n_b, n_groups, groups, links``: ``groups`` lists the ids of each group, as in
    ``12,7|30;4|5,6``, and ``links`` counts, as ``a, b, n``, the id pairs whose tokens end together.

    Null and empty texts have no tokens, nor have those that B doesn't spell byte by byte (it
    reads the character U+2581 as a space). Repeated rows each get their own row, ids may be
    null, other columns are ignored. Both files lie by default in the folder that
    ``TOKENIZER_DIR`` names; only the driver reads them (under 2 MB).
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), "rb") as file:
        ranks = file.read()
    with open(piece_model or os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_a, n_b, n_groups, groups, links = zip(*aligner(ranks, model).align(strings(batch.column(1))))
            counts = [np.unique(each, return_counts=True) for each in links]
            pairs, times = (np.concatenate(each) for each in zip(*counts))
            ends = np.cumsum([0, *(len(each) for each, _ in counts)]).astype(np.int32)
            structs = pa.StructArray.from_arrays(
                [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), times], ["a", "b", "n"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(ends, structs)],
                ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    rows = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].cast("string"))
    ddl = (
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, "
        "links array<struct<a: int, b: int, n: long>>"
    )
    return rows.mapInArrow(run, ddl).withColumnRenamed("doc_id", doc_id)


def link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with sums over each row's links in place of ``links``.

    An id pair's count is how many links of the whole table hold it. ``n_links`` counts the
    row's links, ``count_sum`` adds up their pairs' counts, and ``n_best`` counts those whose
    pair is the most frequent one of its B id, or as frequent as that.

    The rows are written once, as a Parquet table in the shared output folder, and read for
    the pair counts and for the sums.
    """
    spark = aligned.sparkSession
    folder = new_run_dir(spark, "token_alignment")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    pairs = rows.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    pairs = counted(pairs, SMALL)
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counted(pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), SMALL)
    sums = rows.select("__row", F.inline("links")).join(judged, ["a", "b"]).groupBy("__row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("n")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "__row", "left").drop("__row").fillna(0, ["n_links", "n_best", "count_sum"])
