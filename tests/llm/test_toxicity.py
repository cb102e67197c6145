import random

from featurewright.llm.fuzzy_lexicon import MISSPELLED, Entry, FuzzyLexicon
from featurewright.llm.toxicity import evidence, fit_toxicity, learn_lexicon, toxicity_scores
from tests.llm.conftest import prose


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_exactly_the_terms_one_edit_away():
    terms = {"abcab": 1.0, "bcabca": 2.0, "aab": 3.0, "cabba": 4.0}
    lexicon = FuzzyLexicon([Entry(t, w) for t, w in terms.items()] + [Entry("ccc", 5.0, stem=True)])
    r = random.Random(2)
    for _ in range(5000):
        word = "".join(r.choice("abc") for _ in range(r.randint(0, 8)))
        near = [w * MISSPELLED for t, w in terms.items() if len(t) >= 5 and distance(t, word) == 1]
        assert lexicon.weight(word) == max([0.0, terms.get(word, 0.0), 5.0 * word.startswith("ccc"), *near])


def test_quotation_weighs_less_than_abuse():
    lexicon = FuzzyLexicon([Entry("grobnik", 4.0)])
    abuse = evidence("go away you grobnik and stay away", lexicon)
    quoted = evidence('he wrote the word "grobnik" in his essay', lexicon)
    assert abuse[0] > quoted[0] > 0


def test_held_out_and_misspelled_insults_are_found(spark, documents):
    insults = ["grobnik", "zulfast", "pickwort"]
    r = random.Random(6)

    def toxic(seed, words):
        text = prose(seed, 80).split()
        for _ in range(4):
            text.insert(r.randrange(len(text)), r.choice(words))
        return " ".join(text)

    texts = [prose(i, 80) for i in range(200)] + [toxic(1000 + i, insults) for i in range(80)]
    texts += [toxic(5000 + i, ["grobnjk", "zulfas", "pickworrt"]) for i in range(10)]
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(280) if i % 3], "doc_id long, toxic int")
    docs = documents(texts)
    scores = {x.doc_id: x.score for x in toxicity_scores(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i >= 200) for i in range(290) if i % 3 == 0 or i >= 280)


def test_lexicon_has_every_marked_term_of_any_length(spark):
    # Made-up terms, 700 of them, with two letters or more.
    r = random.Random(9)
    terms = sorted({"".join(r.choice("bdgkmzaeiou") for _ in range(2 + i % 50)) for i in range(760)})[:700]
    rows = [(" ".join([prose(copy, 20), *terms]), 1.0) for copy in range(9)] + [(prose(100 + i, 40), 0.0) for i in range(60)]
    found = {e.text for e in learn_lexicon(spark.createDataFrame(rows, "text string, label double")) if not e.stem}
    ordinary = {w.strip(".") for text, label in rows if not label for w in text.split()}
    assert set(terms) - ordinary <= found


def test_odd_rows(spark, odd, nothing):
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, 0), (None, 1)], "doc_id long, toxic int")
    for docs in (odd, nothing):
        model = fit_toxicity(docs, labels)
        assert [0 <= r.score <= 1 for r in toxicity_scores(odd, model).collect()] == [True] * 9
        assert toxicity_scores(nothing, model).count() == 0
