import base64
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from featurewright.llm.length_histogram import at_limits, context_limits
from featurewright.llm.packing import best_boundaries, pack
from featurewright.llm.segmentation import MODEL, Pieces, segmentations
from featurewright.llm.token_lengths import PATTERN, VOCABULARY, RunLengths, token_lengths
from tests.llm.conftest import prose


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def vocabulary():
    return Pieces(tokenizer_file(MODEL))


def test_lengths_equal_a_plain_encoding():
    content = tokenizer_file(VOCABULARY)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths, r = RunLengths(content), random.Random(8)
    for _ in range(3000):
        text = "".join(r.choice(["a", "the", " ", "  ", "\n", "\t", "'s", "12", "é", "　", "\x1c", "\xa0", "!?"]) for _ in range(12))
        assert lengths.tokens(text) == len(plain.encode_ordinary(text)), repr(text)


def test_every_context_limit_is_answered(spark, odd, nothing):
    r = random.Random(3)
    lengths = [r.choice([0, 5, 5, 17, 900, r.randint(1, 2000)]) for _ in range(400)]
    table = context_limits(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    rows = table.collect()
    assert sorted(row.context_limit for row in rows) == sorted(set(lengths))
    for row in rows:
        assert row.truncated_tokens == sum(min(n, row.context_limit) for n in lengths)
        assert row.n_docs_over == sum(n > row.context_limit for n in lengths)
        assert row.total_tokens == sum(lengths)
        assert row.quantile == pytest.approx(sum(n <= row.context_limit for n in lengths) / len(lengths))
    wanted = [0, 3, 512, 5000]
    assert at_limits(table, wanted) == {w: sum(min(n, w) for n in lengths) for w in wanted}
    assert sum(row.n_docs for row in context_limits(token_lengths(odd)).collect()) == 9
    assert context_limits(token_lengths(nothing)).count() == 0


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_boundaries_waste_as_little_as_any():
    r = np.random.default_rng(1)
    for buckets in (1, 2, 3, 4):
        lengths = np.sort(r.choice(np.arange(1, 60), 9, replace=False))
        counts = r.integers(1, 50, 9)
        every = [c for c in itertools.combinations(lengths.tolist(), buckets) if c[-1] == lengths[-1]]
        found = best_boundaries(lengths, counts, buckets)
        assert len(found) == buckets
        assert padding(lengths, counts, found) == min(padding(lengths, counts, c) for c in every)


def test_batches_hold_every_token_once_within_the_budget(spark):
    r = random.Random(5)
    lengths = {i: r.choice([0, 1, 30, 31, 250, 1000]) for i in range(300)}
    rows = pack(spark.createDataFrame(list(lengths.items()), "doc_id long, n_tokens long"), context=100, buckets=3, batch_tokens=700).collect()
    for doc, n in lengths.items():
        own = sorted((x.start, x.n_tokens) for x in rows if x.doc_id == doc)
        assert own == ([(s, min(100, n - s)) for s in range(0, n, 100)] or [(0, 0)])
    batches = {}
    for row in rows:
        if row.batch is None:
            assert row.n_tokens == 0 and row.padded_length is None and row.slot is None
            continue
        assert row.n_tokens <= row.padded_length
        batches.setdefault((row.padded_length, row.batch), []).append(row.slot)
    for (length, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 700
    full = {length: 700 // length for length, _ in batches}
    for length, most in full.items():
        assert sum(len(s) < most for (own, _), s in batches.items() if own == length) <= 1


def test_packing_odd_rows(odd, nothing):
    rows = pack(token_lengths(odd)).collect()
    assert sum(r.piece == 0 for r in rows) == 9
    assert pack(token_lengths(nothing)).count() == 0


def every_segmentation(pieces, run):
    """Scores of all ways to cut a run into pieces or characters spelled in bytes."""
    if not run:
        return [0.0]
    ways = [(piece, score) for piece, score in pieces.scores.items() if run.startswith(piece)]
    if run[0] not in pieces.scores:
        ways.append((run[0], pieces.byte_score * len(run[0].encode())))
    return [score + rest for piece, score in ways for rest in every_segmentation(pieces, run[len(piece):])]


def test_n_best_are_the_best_of_all_segmentations(vocabulary):
    r = random.Random(1)
    for _ in range(40):
        text = "".join(r.choice("thean  é▁\n") for _ in range(r.randint(1, 7)))
        expected = sorted(every_segmentation(vocabulary, " " + text), reverse=True)[:4]
        found = vocabulary.segment(text, 4)
        assert [s for s, _ in found] == pytest.approx(expected)
        assert len({ids for _, ids in found}) == len(found)
        assert all(vocabulary.decode(ids) == text for _, ids in found)


def test_segmentations_of_odd_rows(odd, nothing, documents):
    rows = segmentations(odd).collect()
    assert len(rows) == 9 and all(r.round_trip for r in rows)
    assert all(len(r.ids) == len(r.scores) for r in rows)
    assert segmentations(nothing).count() == 0
    assert len(segmentations(documents([prose(1, 50)]), n=5).first().ids) == 5
