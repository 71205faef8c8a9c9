from collections import defaultdict
from fractions import Fraction

import pytest

from tonearm.llm.mixing import mix_sources, mix_targets, mixed_texts, sainte_lague, word_count

DOCS = "doc_id long, source string, text string, target string"


def one_by_one(claims, blocks):
    quotas = [0] * len(claims)
    for _ in range(blocks):
        best = max(range(len(claims)), key=lambda i: (Fraction(claims[i], 2 * quotas[i] + 1), -i))
        quotas[best] += 1
    return quotas


@pytest.mark.parametrize("claims", [[53, 24, 23], [5, 5, 5], [1, 0, 1000], [7], [3, 1, 1, 1]])
@pytest.mark.parametrize("blocks", [0, 1, 2, 7, 100])
def test_apportionment_matches_the_rule_one_block_at_a_time(claims, blocks):
    assert sainte_lague(claims, blocks) == one_by_one(claims, blocks)


def test_targets_share_out_what_full_sources_cannot_give():
    assert mix_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mix_targets([0, 10], [3, 1], 1.5, 2) == [0, 15]
    assert mix_targets([], [], 1.5, 2) == []


def test_sources_come_near_their_targets(frame):
    docs = [(i, "abcde"[i % 5] if i % 3 else "a", "w " * (i % 40), "x") for i in range(1500)] + [(None, None, "some words", None)]
    docs += [(9001, "e", None, None), (9002, "e", " \t", None)]
    sized = frame(docs, DOCS).withColumn("size", word_count())
    mixed = mix_sources(sized, blocks=5000, words_per_shard=4000)
    rows = mixed.collect()
    assert len(rows) == len(docs)
    taken, targets = defaultdict(int), {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    assert sorted(rows, key=str) == sorted(mix_sources(sized, blocks=5000, words_per_shard=4000).collect(), key=str)
    words = mixed_texts(mixed).withColumn("size", word_count()).groupBy("source").sum("size").collect()
    assert {s: n for s, n in words} == {s: n for s, n in taken.items() if n}


def test_small_sources_keep_their_share_beside_a_very_large_one(frame):
    sizes = {"large": (4_000_000, 1200), "middle": (400, 2500), "small": (400, 500), "tiny": (400, 50), "word": (1, 1)}
    docs = [(f"{source} {i}", source, size) for source, (size, count) in sizes.items() for i in range(count)]
    taken, targets = defaultdict(int), {}
    for row in mix_sources(frame(docs, "doc_id string, source string, size long")).collect():
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert targets["tiny"] == 40_000
    assert taken == {source: pytest.approx(target, rel=0.01) for source, target in targets.items()}


def test_the_driver_gets_one_row_for_each_source(frame, monkeypatch):
    docs = frame([(i, f"host {i % 40}", 1000) for i in range(4000)], "doc_id long, source string, size long")
    collect, got = type(docs).collect, []
    monkeypatch.setattr(type(docs), "collect", lambda self: got.append(collect(self)) or got[-1])
    mix_sources(docs, words_per_shard=10_000)
    assert [len(rows) for rows in got] == [40]


def test_a_large_shard_is_lined_up_alike_in_many_parts(frame):
    docs = [(i % 390 or None, "ab"[i % 3 > 0], "w " * (i % 17), None) for i in range(400)]
    sized = frame(docs, DOCS).withColumn("size", word_count())
    whole, parted = (mix_sources(sized, blocks=900, most_shards=1, words_per_shard=words).select("doc_id", "source", "size", "taken").collect()
                     for words in (10_000, 20))
    assert len(whole) == len(docs)
    assert sorted(whole, key=str) == sorted(parted, key=str)


def test_a_part_keeps_the_text_before_its_end(frame):
    rows = frame([(1, "  one\ttwo  three ", 3, 5), (2, "x", 1, 0)], "doc_id long, text string, size long, taken long")
    assert sorted(r.text for r in mixed_texts(rows).collect()) == ["  one\ttwo", "  one\ttwo  three "]


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(empty).collect() == []
