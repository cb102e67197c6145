import hashlib
import random

from featurewright.llm.multiset_hash import edit_fingerprints, edited, edited_hash, likeness, multiset_hash, pieces
from tests.llm.conftest import prose


def test_order_does_not_matter_but_content_does():
    paragraphs = [prose(i, 5 + 7 * i) for i in range(12)]
    shuffled = random.Random(1).sample(paragraphs, 12)
    own = multiset_hash(pieces("\n".join(paragraphs)))
    assert (own == multiset_hash(pieces("\n".join(shuffled)))).all()
    assert (own != multiset_hash(pieces("\n".join(paragraphs[1:])))).any()
    assert (own != multiset_hash(pieces("\n".join([*paragraphs, paragraphs[0]])))).any()
    words = " ".join("abcdefghijklmnop")
    assert (multiset_hash(pieces(words)) != multiset_hash(pieces(words.replace("h i", "h\ni")))).any()


def test_parts_can_be_added_and_removed():
    both = multiset_hash([b"one", b"two", b"two"])
    assert (both - multiset_hash([b"two"]) == multiset_hash([b"two", b"one"])).all()


def test_an_edit_updates_the_fingerprint():
    for n in (0, 1, 3, 50, 400):
        text, following = prose(n, n).replace(". ", ".\n\nagain\n"), prose(n + 1, 30) + "\n\nagain\nagain"
        new = edited(text, following)
        mark = multiset_hash(pieces(text))
        assert (edited_hash(mark, text, new, len(text) - len(text) // 4) == multiset_hash(pieces(new))).all()


def test_likeness_estimates_the_shared_part():
    text = prose(1, 4000)
    mark = multiset_hash(pieces(text))
    near = likeness(mark, multiset_hash(pieces(edited(text, prose(2, 4000)))))
    assert 0.6 < near < 0.9
    assert likeness(mark, multiset_hash(pieces(prose(3, 4000)))) < 0.3
    assert likeness(mark, mark) == 1.0


def test_blank_and_repeated_lines_dont_make_texts_alike():
    for n in (20, 60):
        one, other = ("\n\n".join(prose(start + i, 12) for i in range(n)) for start in (0, 1000))
        assert likeness(multiset_hash(pieces(one)), multiset_hash(pieces(other))) < 0.2
    many = "same line\n" * 5000
    assert likeness(multiset_hash(pieces(many)), multiset_hash(pieces(prose(1, 4000)))) < 0.2
    assert likeness(multiset_hash(pieces(many)), multiset_hash(pieces(many + prose(1, 800)))) > 0.85


def test_likeness_is_near_the_true_share():
    lines = [prose(i, 7) for i in range(900)]
    for shared in (0, 150, 300, 450, 600):
        one, other = lines[:600], lines[600 - shared : 1200 - shared]
        a, b = (set(pieces("\n".join(each))) for each in (one, other))
        exact = 2 * len(a & b) / (len(a) + len(b))
        assert abs(likeness(multiset_hash(list(a)), multiset_hash(list(b))) - exact) < 0.25


def test_each_document_meets_the_next(documents):
    texts = [prose(i, r) for i, r in enumerate(random.Random(2).sample(range(1, 90), 60))] + ["", None, "é" * 9]
    rows = sorted(edit_fingerprints(documents(texts).repartition(7)).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text, following in zip(rows, texts, [*texts[1:], texts[0]]):
        new = edited(text or "", following or "")
        assert row.edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert row.edited_fingerprint == multiset_hash(pieces(new)).tobytes().hex()
        assert row.n_chars == len(text or "")


def test_odd_rows(odd, nothing):
    rows = edit_fingerprints(odd).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1, 1, 2, 3, 4, 5, 6]
    assert edit_fingerprints(nothing).count() == 0
