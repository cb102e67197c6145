"""Groups of words that are one edit apart, found in a trie of letter counts."""

from __future__ import annotations

from itertools import product
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyarrow.compute import sort_indices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurewright.session import materialize

#: Letters with a trie level of their own, the most frequent first; all others share the last levels.
OWN_LEVEL = "eanirtosludcmghpbfvzkwyjqx"
LEVELS = 32
#: Counts from here on are taken as equal in the search; they are compared when words are verified.
MOST = 60
#: Words that a node may hold without being divided further.
LEAF = 64
#: Words compared with a leaf at a time.
MATRIX_ROWS = 20_000
#: Aimed-at number of words in one part of the trie.
SUBTREE_WORDS = 40_000
#: A part holds words of one length; about so many lengths are frequent.
LENGTHS = 4
#: Candidates verified at a time.
PAIRS = 1_000_000


class Words:
    """A list of words as flat code points, with their letter counts."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def counts(self) -> np.ndarray:
        """One row per word: how many of its letters belong to each level."""
        table = np.array([OWN_LEVEL.find(chr(c)) for c in range(128)])
        shared = len(OWN_LEVEL) + self.codes % (LEVELS - len(OWN_LEVEL))
        own = table[np.minimum(self.codes, 127)]
        level = np.where((self.codes < 128) & (own >= 0), own, shared)
        cells = np.repeat(np.arange(len(self.lengths)), self.lengths) * LEVELS + level
        counts = np.bincount(cells, minlength=len(self.lengths) * LEVELS)
        return np.minimum(counts, MOST).astype(np.int8).reshape(-1, LEVELS)

    def equal_ends(self, a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
        """How many letters each pair of words has in common from the start, or from the end."""
        shorter = np.minimum(self.lengths[a], self.lengths[b])
        first, second, step = self.starts[a], self.starts[b], 1
        if backwards:
            first, second, step = first + self.lengths[a] - 1, second + self.lengths[b] - 1, -1
        equal, going = np.zeros(len(a), np.int64), np.flatnonzero(shorter > 0)
        while len(going):
            at = step * equal[going]
            going = going[self.codes[first[going] + at] == self.codes[second[going] + at]]
            equal[going] += 1
            going = going[equal[going] < shorter[going]]
        return equal

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of different words differ by one inserted, deleted or replaced letter."""
        common = self.equal_ends(a, b, False) + self.equal_ends(a, b, True)
        return common >= np.maximum(self.lengths[a], self.lengths[b]) - 1


def signatures(counts: np.ndarray) -> np.ndarray:
    """Two bits per level, for one and for two letters of it; a letter more or less changes one bit at most."""
    bits = np.packbits(np.concatenate([counts > 0, counts > 1], axis=1), axis=1)
    return np.ascontiguousarray(bits).view(np.uint64)[:, 0]


def candidates(counts: np.ndarray, residents: int, surplus: np.ndarray, deficit: np.ndarray, level: int):
    """Pairs (word, resident) whose letter counts differ by one surplus and one deficit at most.

    The first ``residents`` words, all of one length, make up the trie below ``level``;
    ``surplus`` and ``deficit`` tell what each word has spent of its budget so far. The search
    goes depth first and takes all words that may pass a node along at once. A node of few
    words is a leaf; its words are compared by their signatures, then by the counts that are
    left. Of two residents the later one finds the earlier.
    """
    order = np.lexsort(counts[:residents, level:][:, ::-1].T)
    trie = counts[order]
    signs = signatures(counts)
    stack = [(level, 0, residents, np.arange(len(counts)), surplus, deficit)]
    while stack:
        level, start, end, words, more, less = stack.pop()
        if level == LEVELS or end - start <= LEAF:
            for low in range(0, len(words), MATRIX_ROWS):
                own = words[low : low + MATRIX_ROWS]
                row, at = np.nonzero(np.bitwise_count(signs[own, None] ^ signs[order[start:end]]) <= 2)
                apart = np.abs(counts[own[row], level:] - trie[start + at, level:]).sum(1, dtype=np.int16)
                fits = apart + (more + less)[low + row] <= 2
                word, at = own[row[fits]], order[start + at[fits]]
                yield word[word > at], at[word > at]
            continue
        values, firsts = np.unique(trie[start:end, level], return_index=True)
        bounds = [*(start + firsts), end]
        own = counts[words, level]
        for value, low, high in zip(values, bounds, bounds[1:]):
            apart = own - value
            more_here, less_here = more + np.maximum(apart, 0), less + np.maximum(-apart, 0)
            fits = np.flatnonzero((more_here <= 1) & (less_here <= 1))
            if len(fits):
                stack.append((level + 1, low, high, words[fits], more_here[fits], less_here[fits]))


def near_words(words: list[str], rank: np.ndarray, residents: int, surplus: np.ndarray, deficit: np.ndarray, level: int):
    """For each word with a near one in the part: its index, how many, and the index of the one of lowest rank."""
    own = Words(words)
    a, b, held, links = [], [], 0, []

    def verified() -> np.ndarray:
        pairs = np.array([np.concatenate(a), np.concatenate(b)])
        return pairs[:, own.one_edit(*pairs)]

    for found, resident in candidates(own.counts(), residents, surplus, deficit, level):
        a.append(found)
        b.append(resident)
        held += len(found)
        if held > PAIRS:
            links.append(verified())
            a, b, held = [], [], 0
    if a:
        links.append(verified())
    pairs = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    word, near = np.concatenate([pairs, pairs[::-1]], axis=1)
    order = np.lexsort((rank[near], word))
    found, first, count = np.unique(word[order], return_index=True, return_counts=True)
    return found, count, near[order][first]


def near_word_summary(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """``word, n_near, form_n, near`` for every word with near ones, from distinct ``word, n`` rows.

    ``near`` is the most frequent near word. The top of the trie deals the words out, by length
    and by their first letter counts, the more of these the larger the vocabulary. Each word
    lives in the part that its own counts lead to. It also visits the parts that one surplus
    and one deficit reach, as far as they come later in order; so every pair meets once.
    """
    top = max(0, ceil(log(max(words.count(), 1) / (LENGTHS * subtree_words), 3)))
    top = min(top, len(OWN_LEVEL))
    own = [F.length("word"), *[F.length("word") - F.length(F.replace("word", F.lit(c))) for c in OWN_LEVEL[:top]]]
    visits = []
    for longer, *steps in product((-1, 0, 1), repeat=top + 1):
        # A part of longer words allows no surplus, one of shorter words no deficit.
        surplus, deficit = steps.count(-1) + (longer == 1), steps.count(1) + (longer == -1)
        if surplus <= 1 and deficit <= 1 and (longer, *steps) >= (0,) * (top + 1):
            part = F.concat_ws(",", *[(count + step).cast("string") for count, step in zip(own, (longer, *steps))])
            visits.append(F.struct(
                part.alias("part"), F.lit(surplus).alias("surplus"), F.lit(deficit).alias("deficit"),
                F.lit(not longer and not any(steps)).alias("resident"),
            ))

    def search(part: pa.Table) -> pa.Table:
        part = part.sort_by([("resident", "descending")])
        residents = part["resident"].to_pylist().count(True)
        names, n = part["word"].to_pylist(), part["n"].to_numpy()
        surplus, deficit = part["surplus"].to_numpy(), part["deficit"].to_numpy()
        rank = np.empty(len(names), np.int64)
        rank[sort_indices(part, [("n", "descending"), ("word", "ascending")])] = np.arange(len(names))
        word, count, near = near_words(names, rank, residents, surplus, deficit, top)
        return pa.table({
            "word": pa.array([names[i] for i in word], pa.string()), "n_near": pa.array(count, pa.int64()),
            "form_n": pa.array(n[near], pa.int64()), "near": pa.array([names[i] for i in near], pa.string()),
        })

    dealt = words.select("word", "n", F.explode(F.array(*visits)).alias("visit")).select("word", "n", "visit.*")
    dealt = dealt.where(~F.col("part").contains("-"))
    parts = dealt.groupBy("part").applyInArrow(search, "word string, n_near long, form_n long, near string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "near"))
    found = parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.near").alias("near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form`` rows: where the forms lead in the end, the word itself if it has none.

    Each step doubles the distance looked ahead.
    """
    ahead = materialize(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further")).where("root != further")
        moved = materialize(ahead.join(onward, "root", "left"))
        ahead = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return ahead


def spelling_variants(
    words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, subtree_words: int = SUBTREE_WORDS
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word long and frequent enough.

    ``words`` has one row ``word, n`` per word. Words are near if they differ by one inserted,
    deleted or replaced letter. A word's ``form`` is its most frequent near word (of equally
    frequent ones the first in code-point order), if that occurs at least ``ratio`` times as
    often; ``root`` is where its forms lead in the end. Null words are left out, other columns
    ignored; an empty table gives an empty result.
    """
    kept = words.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= min_length)
    kept = materialize(kept.where(F.col("n") >= min_count))
    found = kept.join(near_word_summary(kept, subtree_words), "word", "left")
    taken = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("near")).alias("form"), F.when(taken, F.col("form_n")).alias("form_n"),
    ))
    return found.join(last_forms(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
