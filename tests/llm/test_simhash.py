from collections import Counter

import numpy as np
import xxhash

from featurewright.llm import golay
from featurewright.llm.components import connected_components
from featurewright.llm.simhash import fingerprint, fingerprint_links, near_duplicates, one_per_group, search_keys
from tests.llm.conftest import prose


def components(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_each_bit():
    words = "One two THREE four five two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(b"One two\tTHREE four\nfive two three four") == expected
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(b" \n") == 0


def test_golay_words_one_bit_apart_share_a_key():
    table = golay.key_table()
    keys = [set(row[row >= 0]) for row in table]
    for word in range(0, 1 << 16, 37):
        assert all(keys[word] & keys[word ^ 1 << bit] for bit in range(16))
    every = np.arange(1 << 23, dtype=np.uint32)[::101]
    assert len(np.unique(golay.codeword_index(every))) == 4096


def test_fingerprints_within_three_bits_share_a_search_key():
    r = np.random.default_rng(3)
    own = r.integers(0, 1 << 63, 3000, dtype=np.uint64)
    other = own.copy()
    for _ in range(3):
        other ^= np.uint64(1) << r.integers(0, 64, 3000, dtype=np.uint64)
    keys = [set() for _ in range(6000)]
    for row, key in zip(*search_keys(np.concatenate([own, other]))):
        keys[row].add(int(key))
    assert all(keys[i] & keys[i + 3000] for i in range(3000))


def test_links_connect_what_all_pairs_connect(spark):
    r = np.random.default_rng(5)
    seeds = r.integers(0, 1 << 63, 12, dtype=np.uint64)
    made = {int(s) ^ sum(1 << int(b) for b in r.integers(0, 64, k)) for s in seeds for k in range(7) for _ in range(12)}
    signed = [int(np.uint64(m).view(np.int64)) for m in made]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for block in (4096, 5):
        links = [(x.a, x.b) for x in fingerprint_links(table, 3, block).collect()]
        assert components(signed, links) == components(signed, close)


def test_connected_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(60)}}


def test_near_copies_share_a_component(documents):
    base = prose(1, 400)
    edited = base.replace(base.split()[200], "changed", 1)
    docs = documents([prose(2, 300), base, prose(3, 300), edited, base.upper(), "", None])
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 1, 4: 1, 5: 5, 6: 5}
    assert sorted(r.doc_id for r in one_per_group(docs).collect()) == [0, 1, 2, 5]


def test_one_text_stays_where_ids_repeat(spark):
    base, other = prose(1, 400), prose(2, 300)
    edited = base.replace(base.split()[200], "changed", 1)
    rows = [(1, base, "a"), (5, edited, "b"), (5, other, "c"), (5, other + " end", "d"), (5, other, "e"), (9, other, "f")]
    left = one_per_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in left) == [1, 5] and left[0].text != left[1].text
    assert edited not in [r.text for r in left]


def test_odd_rows(odd, nothing):
    found = near_duplicates(odd).collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in odd.collect())
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {2}
    left = one_per_group(odd)
    assert left.columns == odd.columns
    assert Counter(r.doc_id for r in left.collect()) == {1: 1, 2: 1, 5: 1, 6: 1, None: 2}
    assert near_duplicates(nothing).count() == one_per_group(nothing).count() == 0
