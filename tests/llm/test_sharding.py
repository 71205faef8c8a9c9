from collections import defaultdict

from tonearm.llm.sharding import shuffle_into_shards

DOCS = "doc_id long, text string, shard string"


def test_every_row_lands_once_in_even_shards_without_gaps(frame):
    docs = [(i, "x" * (i % 50), "old") for i in range(997)] + [(7, None, None), (7, None, None), (None, "", "")]
    rows = shuffle_into_shards(frame(docs, DOCS), shards=8, bucket_bytes=4000).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(125)) for s in slots.values())
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in rows), key=key) == sorted(((d, t) for d, t, _ in docs), key=key)


def test_the_order_is_seeded_and_mixed(frame):
    docs = frame([(i, "text", "") for i in range(2000)], DOCS)
    once, again, other = ({r.doc_id: (r.slot, r.shard) for r in shuffle_into_shards(docs, 4, seed=s).collect()}
                          for s in (1, 1, 2))
    assert once == again != other
    early = [i for i, (slot, _) in once.items() if slot < 250]
    assert 900 < sum(early) / len(early) < 1100


def test_an_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], DOCS), shards=8).collect() == []
