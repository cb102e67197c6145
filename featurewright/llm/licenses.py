"""Licence notices and identifier tags in texts."""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from featurewright.llm.columns import add_per_text, utf8

#: Phrases that name a licence by themselves.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notice phrases, as lower-case words.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache software license": "apache",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG_PHRASE = "spdx license identifier"
#: A tag with the rest of its line, up to the next tag.
TAG = re.compile(r"spdx-license-identifier\s*:\s*(.*?)(?=spdx-license-identifier\s*:|\n|\Z)", re.IGNORECASE)
TOKEN = re.compile(r"\s*([()]|\w[\w.+:-]*)")

#: How far each licence family restricts reuse: 0 not at all, 1 forbids it.
RESTRICTION = {
    "public-domain": 0.0, "isc": 0.1, "mit": 0.1, "bsd": 0.1, "boost": 0.1, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "gpl": 0.8, "agpl": 0.9, "proprietary": 1.0,
}
UNKNOWN = 0.6
#: Identifiers that do not start with their family's name.
ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain", "bsl": "boost"}

#: Operators from loosest to tightest.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Lower-cases ASCII letters and blanks every other ASCII character that is not a digit.
WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def family(identifier: str) -> str:
    """Licence family of an identifier such as ``GPL-2.0-only``; unknown ones stand for themselves."""
    name = identifier.lower().rstrip("+")
    known = {**{f: f for f in RESTRICTION}, **ALIASES}
    return next((known[k] for k in sorted(known, key=len, reverse=True) if name == k or name.startswith(f"{k}-")), name)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Families named by a licence expression and its restriction; None if it is malformed.

    Of licences joined by ``or`` the user may pick the mildest; joined by ``and`` the strictest
    binds; ``with`` adds an exception, which halves the restriction. The operators are put in
    order by two stacks (the shunting-yard method).
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, a / 2))
        else:
            values.append((left | right, min(a, b) if operator == "or" else max(a, b)))

    operand_next = True
    for token in re.findall(r"[()]|[\w.+:-]+", expression.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif token in PRECEDENCE and not operand_next:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and token not in PRECEDENCE and token not in "()":
            values.append(({family(token)}, RESTRICTION.get(family(token), UNKNOWN)))
            operand_next = False
        else:
            return None
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def leading_expression(text: str) -> str:
    """The longest licence expression at the start of ``text``, or all of it if there is none.

    In running text, a small-letter word after ``or``, ``and`` or ``with`` only counts if it is
    a known licence or is not a plain word: ``MIT and the code`` names one licence.
    """
    whole = text.strip(" \t\r*/#->").rstrip(".")
    if evaluate(whole):
        return whole
    at = end = depth = 0
    operand_next, prose = True, False
    while token := TOKEN.match(text, at):
        word = token[1].rstrip(".:-")
        operator = word.lower() in PRECEDENCE
        if word == "(" and operand_next:
            depth += 1
        elif word == ")" and not operand_next and depth:
            depth -= 1
        elif operator and not operand_next:
            operand_next, prose = True, word.islower()
        elif operand_next and not operator and word != ")":
            if prose and word.isalpha() and word.islower() and family(word) not in RESTRICTION:
                break
            operand_next = False
        else:
            break
        at = token.end()
        if not operand_next and not depth:
            end = token.start(1) + len(word)
        if word != token[1]:
            break
    return text[:end].strip() or whole


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float, list[str]]:
    """The columns of ``license_scan`` for one UTF-8 text."""
    words = text.translate(WORDS).split(b" ")
    words = [w for w in words if w]
    spaced = f" {b' '.join(words).decode()} "
    hits = [(end, phrase) for end, phrase in _automaton().iter(spaced)]
    if not hits:
        return len(words), 0, None, None, "", "", 0.0, []
    # Each word starts after the lengths and spaces of those before it.
    offsets = list(accumulate((len(w.decode()) + 1 for w in words), initial=1))
    starts = [bisect_left(offsets, end - len(phrase)) for end, phrase in hits if phrase in BASE_PHRASES]
    base = {BASE_PHRASES[phrase] for _, phrase in hits if phrase in BASE_PHRASES}
    named = base | {NOTICE_PHRASES[phrase] for _, phrase in hits if phrase in NOTICE_PHRASES}
    # A phrase that ends a longer one, as in "lesser general public license", doesn't add to the score.
    binding = {end: phrase for end, phrase in sorted(hits, key=lambda hit: len(hit[1]))}.values()
    labels = BASE_PHRASES | NOTICE_PHRASES
    restriction = max((RESTRICTION[labels[phrase]] for phrase in binding if phrase in labels), default=0.0)
    expressions = []
    if any(phrase == TAG_PHRASE for _, phrase in hits):
        expressions = [leading_expression(rest) for rest in TAG.findall(text.decode())]
    for expression in expressions:
        families, bound = evaluate(expression) or (set(), UNKNOWN)
        named |= families
        restriction = max(restriction, bound)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(named)), restriction, expressions,
    )


COLUMNS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "expressions": pa.list_(pa.string()),
}


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices and tags of every row.

    ``n_base`` counts the places of the three base phrases; ``first_word`` and ``last_word`` are
    the first and last word they start at (null if there are none). ``labels`` also has the
    families named by other notice phrases and by licence expressions after identifier tags,
    which are listed in ``expressions``; a malformed one gives no label. ``score`` is how far
    the licences found restrict reuse, 0 if none is found.

    Null and empty texts have no words. Repeated rows each get their own row, ids may be null,
    other columns are ignored.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        found = [scan(t) for t in utf8(column)]
        return {name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(COLUMNS.items())}

    return add_per_text(
        docs, [doc_id], text,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, expressions array<string>",
        compute,
    )
