import base64
import os
from collections import Counter

import sentencepiece
import tiktoken

from featurewright.llm.token_alignment import align_tokens, link_strength
from featurewright.llm.token_lengths import PATTERN
from tests.llm.conftest import prose


def tokens(text):
    """Ids and bytes of a text's tokens under both public vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    spell = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return (
        [(i, a.decode_single_token_bytes(i)) for i in a.encode_ordinary(" " + text)],
        [(i, spell(i)) for i in b.encode(text)],
    )


def groups(text):
    """Groups of both token lists, by adding up bytes until the ends meet."""
    a, b = tokens(text)
    if not text or any(b"".join(s for _, s in each) != (" " + text).encode() for each in (a, b)):
        return []
    found, own, other, ahead = [], [], [], 0
    while a or b or ahead:
        if ahead <= 0:
            token, spelled = a.pop(0)
            own.append(token)
            ahead += len(spelled)
        else:
            token, spelled = b.pop(0)
            other.append(token)
            ahead -= len(spelled)
        if ahead == 0:
            found.append((own, other))
            own, other = [], []
    return found


TEXTS = [
    "The quick brown fox", prose(1, 80), prose(2, 80), "tab\t\tx  ", "  \n\n x ;\r\n y\r", "a▁b", "", None, " ", "é 😀😀 \xa0 ;\r",
    "<s> <|endoftext|> </s>", "antidisestablishmentarianism" * 20, "\x1cx \x1c y", "x = {\r\n\ty: 'z'\r\n};", "The quick",
]


def test_groups_equal_brute_force(documents):
    found = {row.doc_id: row for row in align_tokens(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        wanted = groups(text or "")
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in wanted)
        links = Counter((a[-1], b[-1]) for a, b in wanted)
        row = found[i]
        assert row.groups == written and row.n_groups == len(wanted)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in wanted), sum(len(b) for _, b in wanted))
        assert {(link.a, link.b): link.n for link in row.links} == links


def test_link_strength_equals_brute_force(documents):
    links = [[(a[-1], b[-1]) for a, b in groups(text or "")] for text in TEXTS]
    counts = Counter(link for each in links for link in each)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = {row.doc_id: row for row in link_strength(align_tokens(documents(TEXTS))).collect()}
    for i, own in enumerate(links):
        best = sum(counts[link] == highest[link[1]] for link in own)
        assert (found[i].n_links, found[i].n_best, found[i].count_sum) == (len(own), best, sum(counts[link] for link in own))


def test_a_single_space_ends_a_text(documents):
    texts = ["The quick ", "x\n ", "é. "]
    found = {row.doc_id: row for row in align_tokens(documents(texts)).collect()}
    for i, text in enumerate(texts):
        wanted = groups(text)
        assert wanted[-1] == ([220], [28705])
        assert found[i].groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in wanted)


def test_odd_rows_and_empty_tables(odd, nothing):
    found = link_strength(align_tokens(odd)).collect()
    assert sorted((row.doc_id or 0) for row in found) == [0, 0, 1, 1, 2, 3, 4, 5, 6]
    assert link_strength(align_tokens(nothing)).collect() == []
