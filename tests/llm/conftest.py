"""Small made-up document tables."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented sentences, different for every seed."""
    r = random.Random(seed)
    syllable = lambda: r.choice("bdfgklmnprstvz") + r.choice("aeiou") + r.choice(["", "", "n", "r", "s", "l"])
    made = ["".join(syllable() for _ in range(r.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, with ids from 0."""

    def build(texts):
        rows = [(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like results."""
    long_text = prose(1, 30_000)
    rows = [
        (1, prose(2, 60), None, "web", 1),
        (1, prose(2, 60), None, "web", 1),
        (2, None, "en", None, None),
        (3, "", "en", "web", 0),
        (4, " \n\t ", "en", "web", 4),
        (5, long_text, "en", "web", len(long_text)),
        (None, prose(3, 40), "en", "web", 5),
        (None, None, None, None, None),
        (6, "x" * 50_000, "en", "web", 50_000),
    ]
    clashing = ["score", "fingerprint", "component_id", "kept", "n_tokens", "text_id", "numbers", "label", "__text"]
    schema = SCHEMA + "".join(f", {name} string" for name in clashing)
    return spark.createDataFrame([(*row, *[None] * len(clashing)) for row in rows], schema)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
