"""The n best segmentations of texts into the pieces of a SentencePiece vocabulary."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import count
from math import inf, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from featurewright.llm.columns import strings

MODEL = "piece_bpe_32k.model"
BEST = 3
#: Spaces with the characters after them; pieces have spaces at their start only, so none crosses two runs.
RUNS = re.compile(" *[^ ]+| +")
REMEMBERED = 300_000
LONGEST_REMEMBERED = 32
#: Texts per Arrow batch of results, so that a batch of ids stays small.
OUTPUT_ROWS = 500

#: A piece found in a text: its length, score, and id as a packed 32-bit integer.
Match = tuple[int, float, bytes]


class Known(dict):
    """What a function gives for each run, remembered for short ones."""

    def __init__(self, compute: Callable[[str], tuple[float, bytes, float]]):
        super().__init__()
        self.compute = compute

    def __missing__(self, run: str) -> tuple[float, bytes, float]:
        found = self.compute(run)
        if len(self) < REMEMBERED and len(run) <= LONGEST_REMEMBERED:
            self[run] = found
        return found


class Pieces:
    """Vocabulary with log-probabilities, and the lattice search over it.

    A merge-rank vocabulary stores how early a piece was merged, not its probability; pieces
    are then taken to follow Zipf's law, the first merged being the most frequent. Characters
    outside the vocabulary are spelled in byte pieces. Spaces are kept as spaces.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        plain = [i for i in range(size) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        ranked = all(source.get_score(i).is_integer() for i in plain)
        self.ids = {source.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.scores = {
            source.id_to_piece(i).replace("▁", " "): -log(2 + min(-source.get_score(i), size)) if ranked else source.get_score(i)
            for i in plain
        }
        self.bytes = {int(source.id_to_piece(i)[3:-1], 16): i for i in range(size) if source.is_byte(i)}
        self.byte_score = min(self.scores.values()) - 1
        self.finder = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self.finder.add_word(piece, (len(piece), score, self.ids[piece].to_bytes(4, "little")))
        self.finder.make_automaton()
        self.written = [b""] * size
        for piece, i in self.ids.items():
            self.written[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.known = Known(self.best)

    def matches(self, run: str) -> Iterable[tuple[int, Match]]:
        """Every piece in the run by its last position, longer ones first.

        A character that is no piece is spelled in bytes, and so matches itself at their cost.
        """
        found = self.finder.iter(run)
        if self.scores.keys() >= set(run):
            return found
        spelled = [(i, self.in_bytes(c)) for i, c in enumerate(run) if c not in self.scores]
        return sorted([*found, *spelled], key=itemgetter(0))

    def in_bytes(self, character: str) -> Match:
        spelled = character.encode()
        return 1, self.byte_score * len(spelled), b"".join([self.bytes[b].to_bytes(4, "little") for b in spelled])

    def forward(self, run: str) -> tuple[list[float], list[Match | None], list[float]]:
        """Viterbi pass: the best score up to each position, its last piece, the second best score."""
        size = len(run) + 1
        best, back, second = [-inf] * size, [None] * size, [-inf] * size
        best[0] = 0.0
        for last, match in self.matches(run):
            end = last + 1
            total = best[end - match[0]] + match[1]
            if total > best[end]:
                second[end], best[end], back[end] = best[end], total, match
            elif total > second[end]:
                second[end] = total
        return best, back, second

    def best(self, run: str) -> tuple[float, bytes, float]:
        """Score and ids of the best segmentation, and how far the next one falls behind it.

        The next best path leaves the best one at some position for another last piece there.
        """
        scores, back, second = self.forward(run)
        at, ids, gap = len(run), [], inf
        while at:
            behind = scores[at] - second[at]
            if behind < gap:
                gap = behind
            length, _, packed = back[at]
            ids.append(packed)
            at -= length
        return scores[-1], b"".join(ids[::-1]), gap

    def n_best(self, run: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations, best first, by A* from the end of the run.

        The Viterbi score up to a position is exactly what the rest of a path can still gain,
        so paths come off the heap in order of their full score. The n best need no position
        more than n times, which keeps long runs with many equal segmentations cheap.
        """
        scores = self.forward(run)[0]
        ending: list[list[Match]] = [[] for _ in scores]
        for last, match in self.matches(run):
            ending[last + 1].append(match)
        order = count()  # Decides between equal scores, so that whole paths are never compared.
        heap = [(-scores[-1], len(run), next(order), 0.0, None)]
        found, taken = [], [0] * len(scores)
        while heap and len(found) < n:
            _, at, _, gained, path = heappop(heap)
            taken[at] += 1
            if taken[at] > n:
                continue
            if at == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((gained, b"".join(ids)))
                continue
            for length, score, packed in ending[at]:
                start = at - length
                heappush(heap, (-(gained + score + scores[start]), start, next(order), gained + score, (packed, path)))
        return found

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The n best segmentations of a whole text, with a space put before it.

        Runs are independent, so the alternatives of the text change the runs whose second
        choice costs least; n - 1 of those are enough.
        """
        if not text:
            return [(0.0, b"")]
        runs = RUNS.findall(" " + text)
        scores, spelled, gaps = zip(*map(self.known.__getitem__, runs))
        total, ids, gaps = sum(scores), list(spelled), np.array(gaps)
        cheapest = np.argsort(gaps, kind="stable")[: n - 1]
        ways: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for at in sorted(int(i) for i in cheapest if np.isfinite(gaps[i])):
            options = self.n_best(runs[at], n)
            ways = [(loss + options[0][0] - s, {**changes, at: o}) for loss, changes in ways for s, o in options]
            ways = sorted(ways, key=lambda way: way[0])[:n]
        found = []
        for loss, changes in ways:
            for at, other in changes.items():
                ids[at] = other
            found.append((total - loss, b"".join(ids)))
            for at in changes:
                ids[at] = spelled[at]
        return found

    def decode(self, ids: bytes) -> str:
        """The text that packed ids spell, without the space put before it."""
        return b"".join([self.written[i] for i in np.frombuffer(ids, np.int32).tolist()]).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """One vocabulary per worker process, whatever the number of its tasks."""
    return Pieces(model)


def segmentations(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = BEST, model_file: str | None = None
) -> DataFrame:
    """``doc_id, scores, ids, round_trip`` for every row.

    ``ids`` lists the piece ids of the ``n`` best segmentations (fewer if the text has fewer),
    best first, ``scores`` their log-probabilities; ``round_trip`` tells whether the best one
    decodes to the text. Null and empty texts have one segmentation without pieces. Repeated
    rows each get their own row, ids may be null, other columns are ignored.

    ``model_file`` is a SentencePiece model, by default the one in the folder that
    ``TOKENIZER_DIR`` names. Only the driver reads it; tasks get its content (under 1 MB).
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    with open(path, "rb") as file:
        model = file.read()
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(start, OUTPUT_ROWS)
                texts = strings(part.column(1))
                found = [vocabulary.segment(t, n) for t in texts]
                packed = [ids for ways in found for _, ids in ways]
                ends = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
                each = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))
                ways = np.concatenate([[0], np.cumsum([len(w) for w in found])]).astype(np.int32)
                scores = pa.array([score for w in found for score, _ in w], pa.float64())
                same = [vocabulary.decode(w[0][1]) == t for w, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ways, scores), pa.ListArray.from_arrays(ways, each), pa.array(same)],
                    ["doc_id", "scores", "ids", "round_trip"],
                )

    rows = docs.select(docs[f"`{doc_id}`"].alias("doc_id"), docs[f"`{text}`"].cast("string"))
    ddl = f"doc_id {kind}, scores array<double>, ids array<array<int>>, round_trip boolean"
    return rows.mapInArrow(run, ddl).withColumnRenamed("doc_id", doc_id)
