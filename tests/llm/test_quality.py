import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from featurewright.llm.quality_classifier import fit_quality, quality_score, quality_scores
from featurewright.llm.quality_rules import measure, passes_rules, quality_measures
from tests.llm.conftest import prose


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) for k in range(8) if runs[tuple(words[i : i + 8])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_count():
    r = random.Random(4)
    texts = [" ".join(r.choice("ab") for _ in range(n)) for n in (0, 1, 7, 8, 9, 30, 200)]
    texts += ["é# x\x1cy |\n\n a\n a\n a ", prose(1, 100) + "\n" + prose(1, 100), prose(5, 400)]
    for text in texts:
        assert measure(text.encode())[:5] == counted(text)


def test_verdict_rejects_repetition_and_noise_but_keeps_prose():
    noise = base64.b64encode(random.Random(1).randbytes(6000)).decode()
    noisy = " ".join(noise[i : i + 9] for i in range(0, 8000, 9))
    kept = lambda text: measure(text.encode())[6]
    assert all(kept(prose(i, n)) for i, n in enumerate((25, 60, 200, 1000, 5000)))
    assert not kept(noisy)
    assert not kept("the same old words again " * 40)
    assert not kept(prose(1, 19))
    assert not kept(" ".join(f"{i % 4}{i % 3}" for i in range(4000)))


def test_every_part_of_a_text_is_tested():
    # Made-up junk: random bytes in base64, in pieces of word length.
    junk = base64.b64encode(random.Random(2).randbytes(3000)).decode()
    junk = " ".join(junk[i : i + 9] for i in range(0, 2250, 9))
    good = prose(3, 3000)
    for before in (1400, 1900, 4000):
        assert measure(f"{good[:before]} {good[before:before + len(junk)]}".encode())[6]
        assert not measure(f"{good[:before]} {junk}".encode())[6]


def test_rules_on_odd_rows(odd, nothing):
    rows = quality_measures(odd).collect()
    assert len(rows) == 9
    assert [r.kept for r in rows if r.n_words == 0] == [False] * 4
    assert odd.where(passes_rules(F.col("text"))).count() == sum(r.kept for r in rows)
    assert quality_measures(nothing).count() == 0


def test_classifier_tells_held_out_junk_from_prose(spark, documents):
    texts = [prose(i, 40 + i % 90) for i in range(160)]
    texts += [re.sub(" ", "!! ", prose(i, 40 + i % 90)).upper() for i in range(160)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i < 160)) for i in range(320) if i % 4], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_scores(docs, model).collect()}
    held_out = [i for i in range(320) if i % 4 == 0]
    assert all((scores[i] > 0.5) == (i < 160) for i in held_out)
    assert docs.where(quality_score(model, F.col("text")) > 0.5).count() == sum(s > 0.5 for s in scores.values())


def test_classifier_on_odd_rows(spark, odd, nothing):
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (5, None), (None, 1)], "doc_id long, quality int")
    scores = [r.score for r in quality_scores(odd, fit_quality(odd, labels)).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    unfitted = fit_quality(nothing, labels)
    assert quality_scores(nothing, unfitted).count() == 0
    assert all(abs(r.score - 0.5) < 0.01 for r in quality_scores(odd, unfitted).collect())
