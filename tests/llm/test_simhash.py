import random

import xxhash

from tonearm.llm import simhash
from tonearm.llm.components import connected_components
from tonearm.llm.simhash import BKTree, block_masks, fingerprint, shard_links, simhash_groups, without_near_duplicates

DOCS = "doc_id long, text string, fingerprint string"


def groups_by_brute_force(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_a_fingerprint_bit_follows_the_majority():
    words = "The QUICK brown fox Äh jumps".split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + 3]).replace("The QUICK", "the quick").replace("QUICK", "quick"), seed=42).intdigest()
              for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert fingerprint("The QUICK\tbrown  fox\nÄh jumps ", 3) % (1 << 64) == expected
    assert fingerprint("A b", 3) % (1 << 64) == xxhash.xxh64("a b", seed=42).intdigest()
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_a_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = [rng.getrandbits(12) for _ in range(400)]
    tree = BKTree()
    for value in values:
        tree.add(value)
    for query in range(0, 4096, 37):
        assert tree.near(query, 2) == [i for i, v in enumerate(values) if (v ^ query).bit_count() <= 2]


def test_no_link_is_lost_even_in_crowded_shards(spark, monkeypatch):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(20)}
    values |= {centres[0] ^ rng.getrandbits(9) << 20 for _ in range(300)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long").repartition(4)
    linked = [(a, b) for a in range(len(values)) for b in range(a) if ((values[a] ^ values[b]) % (1 << 64)).bit_count() <= 2]
    monkeypatch.setattr(simhash, "MOST_IN_A_SHARD", 40)
    wide = shard_links(rows, block_masks(5, 2), 2, 40).collect()
    crowded = {r.doc_id for r in wide if r.other is None}
    assert crowded
    narrow = shard_links(rows.where(rows.doc_id.isin(sorted(crowded))), block_masks(16, 2), 2, 256).collect()
    assert all(r.other is not None for r in narrow)
    found = [(r.doc_id, r.other) for r in wide + narrow if r.other is not None]
    assert set(found) <= {p for a, b in linked for p in ((a, b), (b, a))}
    assert groups_by_brute_force(range(len(values)), found) == groups_by_brute_force(range(len(values)), linked)


def test_groups_match_brute_force(frame):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(15)]
    docs = [(i, base[i % 15] + (" extra" if i % 4 == 0 else ""), "x") for i in range(90)]
    docs += [(200, None, None), (201, "", None), (202, " ", None), (203, "long " * 50_000, None), (5, docs[5][1], "y"), (None, "", "")]
    rows = simhash_groups(frame(docs, DOCS)).collect()
    assert len(rows) == len(docs)
    prints = {d: fingerprint(t, 3) for d, t, _ in docs if d is not None}
    linked = [(a, b) for a in prints for b in prints if ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 2]
    roots = groups_by_brute_force(prints, linked)
    assert all(r.component_id == (None if r.doc_id is None else roots[r.doc_id]) for r in rows)


def test_one_document_of_each_group_stays(frame):
    one, two, three = (" ".join(random.Random(seed).choices("abcdefghijklmnop", k=60)) for seed in (4, 5, 6))
    docs = [(1, one, "x"), (2, one, "x"), (2, two, "x"), (3, two, "x"), (4, three, "x"), (4, three, "x"), (5, None, None),
            (6, "", "x"), (None, one, "x"), (None, "", "x")]
    kept = without_near_duplicates(frame(docs, "doc_id long, text string, fingerprint string"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    expected = [(1, one), (2, two), (4, three), (5, None), (None, one), (None, "")]
    assert sorted((r[:2] for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 540)] + [(7, 7), (None, 3), (3, 2), (2, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(1, 101)} | {i: 500 for i in range(501, 540)}


def test_an_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []
