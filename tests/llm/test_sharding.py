import zlib
from collections import defaultdict

from cabflow.llm.sharding import shard_by_splitters
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def laws(rows, texts, shards):
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, sizes = defaultdict(list), dict.fromkeys(range(shards), 0)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
    return sizes


def test_near_equal_bytes_and_equal_texts_together(spark):
    texts = random_texts(3000, longest=60) + ["the same text"] * 40
    rows = shard_by_splitters(documents(spark, texts, shard=["old"]), shards=8).collect()
    sizes = laws(rows, texts, 8)
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == "the same text"}) == 1


def test_a_text_that_outweighs_a_shard_is_spread(spark):
    texts = ["one text that a third of all rows share"] * 1000 + random_texts(1000)
    sizes = laws(shard_by_splitters(documents(spark, texts), shards=8).collect(), texts, 8)
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_odd_texts_and_empty_table(spark):
    laws(shard_by_splitters(documents(spark, ODD_TEXTS), shards=3).collect(), ODD_TEXTS, 3)
    assert shard_by_splitters(documents(spark, ["a"]).limit(0)).count() == 0
