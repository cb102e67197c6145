from collections import Counter

from featurewright.llm.line_templates import _followers, drop_recurring_lines
from tests.llm.conftest import prose


def test_recurring_templates_go_and_the_rest_stays(documents):
    people = ["anna", "bert", "cleo", "dora", "emil", "fritz"]
    own = [f"{prose(i, 60)}\n{prose(100 + i, 60)}" for i in range(6)]
    lines = [f"This story was posted by {people[i]} on day {i} of the month" for i in range(6)]
    copy = f"{prose(50, 60)}\n{prose(51, 60)}"
    copies = [copy.replace(copy.split()[i + 3], f"edit{i}x", 1) for i in range(7)]
    rare = prose(70, 12)
    docs = documents([f"{o}\n{line}" for o, line in zip(own, lines)] + copies + [copy] * 3 + [f"{o}\n{rare}" for o in own[:2]])
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert [found[i] for i in range(6)] == own
    assert all(found[i] == before[i] for i in range(6, 18))


def test_one_leaf_holds_many_templates(documents):
    ends = ["read the terms before you copy", "write to our desk for help", "sign up today and save money"]
    whole = [f"Visit our site {end}" for end in ends]
    fields = [f"Posted on the {end} says" for end in ends]
    own = [prose(i, 60) for i in range(60)]
    ordinary = [f"{start} {prose(200 + i, n)}" for i in range(30) for start, n in [("Visit our site", 6), ("Posted on the", 7)]]
    names = [prose(900 + i, 1).strip(".") + "x" * i for i in range(18)]
    texts = [f"{own[i]}\n{whole[i % 3]}\n{fields[i % 3]} {names[i]}" for i in range(18)]
    texts += [f"{o}\n{line}" for o, line in zip(own[18:], ordinary)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(documents(texts)).collect()}
    assert [found[i] for i in range(18)] == own[:18]
    assert [found[i] for i in range(18, len(texts))] == texts[18:]


def test_a_line_finds_its_template_by_any_shared_word(spark):
    rows = []
    for leaf in range(6):
        word = lambda kind, i: 1000 * leaf + 100 * kind + i
        template = [word(1, i) for i in range(40)]
        # Half of the line's words are the template's; other, more common lines have all of these but one.
        rows.append((10 * leaf + 1, leaf, 5, [0, 0, 0, *template]))
        rows.append((10 * leaf, leaf, 1, [0, 0, 0, *template[:20], *[word(2, i) for i in range(20)]]))
        for i in range(19):
            common = [word(3, j) for j in range(40)]
            common[i] = template[i]
            rows.append((1000 + 100 * leaf + i, leaf, 6, [0, 0, 0, *common]))
    lines = spark.createDataFrame(rows, "line long, leaf long, texts long, words array<int>")
    found = {(row.line, row.template) for row in _followers(lines).collect()}
    assert {(10 * leaf, 10 * leaf + 1) for leaf in range(6)} <= found


def test_shared_passages_leave_short_texts_but_near_copies_stay_whole(documents):
    passage = prose(1, 50)
    own = [prose(10 + i, 20 + i) for i in range(8)]
    copy = [prose(40 + i, 30) for i in range(6)]
    copies = ["\n".join(f"edit{'abcdefgh'[i]} {line}" if n == i % 6 else line for n, line in enumerate(copy)) for i in range(8)]
    texts = [f"{o}\n{passage}" for o in own] + copies
    found = {r.doc_id: r.text for r in drop_recurring_lines(documents(texts)).collect()}
    assert [found[i] for i in range(16)] == own + copies


def test_short_lines_and_scripts_without_spaces(documents):
    own = [prose(i, 60) for i in range(12)]
    chinese = "未经许可不得转载本站的任何内容"
    often = [f"All rights reserved.\n{o}\n}}\n    return" for o in own]
    texts = often + [f"{prose(50 + i, 60)}\nYes.\n{chinese}" for i in range(6)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(documents(texts)).collect()}
    assert [found[i] for i in range(12)] == [f"{o}\n}}\n    return" for o in own]
    assert [found[i] for i in range(12, 18)] == [f"{prose(50 + i, 60)}\nYes." for i in range(6)]


def test_odd_rows(odd, nothing):
    found = drop_recurring_lines(odd)
    assert found.columns == odd.columns
    assert Counter(found.collect()) == Counter(odd.collect())
    assert drop_recurring_lines(nothing).count() == 0
