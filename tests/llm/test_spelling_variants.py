import random

import pytest

from featurewright.llm.spelling_variants import spelling_variants
from featurewright.llm.word_counts import word_counts


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("subtree_words", [1_000_000, 20, 1])
def test_variants_equal_brute_force(spark, subtree_words):
    r = random.Random(5)
    counts = {}
    for _ in range(500):
        word = "".join(r.choice("aenirté") for _ in range(r.randint(3, 7)))
        counts[word] = r.choice([1, 2, 3, 3, 4, 6, 6, 12, 12, 24, 48])
    # Made-up odd cases: very long words, one of them with a letter missing, and letters without a level of their own.
    counts |= {"x" * 5000: 9, "x" * 4999: 3, "ÿþýüû": 6, "ÿþýüú": 3, "aaaaa": 10**12}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = [tuple(row) for row in spelling_variants(words, subtree_words=subtree_words).collect()]
    assert set(found) == expected(counts) and len(found) == len(set(found))


def test_forms_lead_to_the_last_one(spark):
    chain = {"abcdefgh"[:i] + "zzzzz": 3 * 2**i for i in range(9)}
    words = spark.createDataFrame(list(chain.items()), "word string, n long")
    assert {row.root for row in spelling_variants(words).collect()} == {"abcdefghzzzzz"}


def test_words_are_runs_of_latin_letters(spark, documents, odd, nothing):
    counts = word_counts(documents(["Été déjà-vu DON'T", "don 42x", None, "", "Été"]))
    assert dict(counts.collect()) == {"Été": 2, "déjà": 1, "vu": 1, "don": 2, "t": 1, "x": 1}
    assert dict(word_counts(odd).collect())["x" * 50_000] == 1
    assert spelling_variants(word_counts(nothing)).count() == 0
    assert spelling_variants(word_counts(odd)).count() > 0
