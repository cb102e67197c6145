import re
from time import perf_counter

import pytest

from featurewright.llm.licenses import BASE_PHRASES, evaluate, license_scan, scan


@pytest.mark.parametrize(
    "expression, families, restriction",
    [
        ("MIT", {"mit"}, 0.1),
        ("mit or gpl-3.0-only", {"mit", "gpl"}, 0.1),
        ("MIT AND GPL-3.0-only OR Apache-2.0", {"mit", "gpl", "apache"}, 0.2),
        ("MIT AND (GPL-3.0-only OR Apache-2.0)", {"mit", "gpl", "apache"}, 0.2),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND AGPL-3.0-or-later", {"gpl", "agpl"}, 0.9),
        ("GPL-2.0+ with GCC-exception", {"gpl"}, 0.4),
        ("Other-1.0", {"other-1.0"}, 0.6),
    ],
)
def test_expressions(expression, families, restriction):
    assert evaluate(expression) == (families, restriction)


@pytest.mark.parametrize("expression", ["", "or MIT", "MIT and", "(MIT", "MIT)", "MIT GPL", "()"])
def test_malformed_expressions(expression):
    assert evaluate(expression) is None


@pytest.mark.parametrize(
    "text, expressions, labels",
    [
        ("SPDX-License-Identifier: MIT Copyright 2020 X", ["MIT"], "mit"),
        ("It says SPDX-License-Identifier: MIT.", ["MIT"], "mit"),
        ("SPDX-License-Identifier: MIT. See the file. SPDX-License-Identifier: (ISC OR MPL-2.0) int x;", ["MIT", "(ISC OR MPL-2.0)"], "isc,mit,mpl"),
        ("/* SPDX-License-Identifier: GPL-2.0-only WITH Other-note */ int x;", ["GPL-2.0-only WITH Other-note"], "gpl"),
        ("SPDX-License-Identifier: MIT and the code below", ["MIT"], "mit"),
        ("SPDX-License-Identifier: (MIT", ["(MIT"], ""),
    ],
)
def test_tags_in_running_text(text, expressions, labels):
    found = scan(text.encode())
    assert found[7] == expressions
    assert found[5] == labels


def counted(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_base_phrases_match_a_plain_search():
    texts = [
        "Under the MIT License, or the MIT-license; apache\nLICENSE. GNU General  Public License v3",
        "permit license mit licenses É mit license",
        "mit license mit license", "", "nothing here",
    ]
    for text in texts:
        assert scan(text.encode())[:5] == counted(text)


def test_tags_and_notices_add_labels(documents, odd, nothing):
    docs = documents(["// SPDX-License-Identifier: MPL-2.0 OR MIT\ncode", "All rights reserved. MIT License", "SPDX license identifier", None])
    rows = sorted(license_scan(docs).collect(), key=lambda r: r.doc_id)
    assert [r.labels for r in rows] == ["mit,mpl", "mit,proprietary", "", ""]
    assert [r.base_labels for r in rows] == ["", "mit", "", ""]
    assert [r.score for r in rows] == [0.1, 1.0, 0.0, 0.0]
    assert rows[0].expressions == ["MPL-2.0 OR MIT"]
    assert license_scan(odd).count() == 9
    assert license_scan(nothing).count() == 0


def test_longer_phrase_sets_the_score():
    found = scan(b"Under the Lesser General Public License.")
    assert found[4:7] == ("gpl", "gpl,lgpl", 0.5)
    assert scan(b"Lesser General Public License or General Public License")[6] == 0.8


def test_long_texts_full_of_notices_scan_fast():
    started = perf_counter()
    found = scan("é mit license ".encode() * 80_000)
    assert found[:4] == (240_000, 80_000, 1, 239_998)
    assert perf_counter() - started < 5
