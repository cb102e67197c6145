from collections import Counter

from featurewright.llm.shuffled_shards import write_shuffled_shards
from tests.llm.conftest import prose


def shard_rows(df):
    rows = df.select("shard", "slot", "doc_id", "text").collect()
    return {(row.shard, row.slot): (row.doc_id, row.text) for row in rows}


def test_every_row_gets_one_place(documents, tmp_path):
    texts = [prose(i % 50, 30) for i in range(1003)] + [None, "", ""]
    docs = documents(texts)
    found = write_shuffled_shards(docs, str(tmp_path / "a"), shards=7, bucket_bytes=20_000)
    assert found.columns == [*docs.columns, "slot", "shard"]
    places = shard_rows(found)
    assert Counter(places.values()) == Counter(enumerate(texts))
    sizes = Counter(shard for shard, _ in places)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(places) == {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    again = write_shuffled_shards(docs, str(tmp_path / "b"), shards=7, bucket_bytes=20_000)
    other = write_shuffled_shards(docs, str(tmp_path / "c"), shards=7, bucket_bytes=20_000, seed=1)
    assert shard_rows(again) == places != shard_rows(other)


def test_order_is_random(documents, tmp_path):
    places = shard_rows(write_shuffled_shards(documents(["x"] * 4000), str(tmp_path / "a"), shards=4, bucket_bytes=1000))
    ids = [places[key][0] for key in sorted(places)]
    rising = sum(a < b for a, b in zip(ids, ids[1:]))
    assert 1800 < rising < 2200
    assert all(800 < sum(i < 2000 for i in ids[at : at + 2000]) < 1200 for at in (0, 2000))


def test_odd_rows_and_empty_tables(odd, nothing, tmp_path):
    clashing = odd.withColumnRenamed("score", "Slot").withColumnRenamed("kept", "shard")
    found = write_shuffled_shards(clashing, str(tmp_path / "a"))
    assert Counter(row[0] for row in found.select("doc_id").collect()) == Counter([1, 1, 2, 3, 4, 5, None, None, 6])
    assert write_shuffled_shards(nothing, str(tmp_path / "b")).collect() == []
