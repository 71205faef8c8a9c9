import numpy as np
import pytest

from tonearm.llm.topk import ImpactIndex, top_k

VECTORS = "vec_id long, impacts array<long>, rank string"


def best(rows, query, k):
    scores = [(-int(np.dot(v, query[1])), i) for i, v, _ in rows if i != query[0] and i is not None and len(v) == len(query[1])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("spread", [1, 3, 60])
def test_the_index_keeps_every_vector_that_can_be_among_the_best(spread):
    rng = np.random.default_rng(spread)
    values = np.rint(rng.normal(size=(3000, 24)) * spread).astype(np.int64)
    values[500:900] = values[7]
    index, read = ImpactIndex(values), []
    for query in [*values[:40], np.zeros(24, np.int64)]:
        rows, scores = index.search(query, 5), values @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(rows)
        read.append(len(rows))
    assert spread < 60 or np.median(read) < 200


def test_results_match_brute_force_over_several_blocks(frame):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-200, 200, 12).tolist(), "x") for i in range(900)]
    rows += [(i, rows[3][1], None) for i in range(900, 940)] + [(2000, [1, 2], ""), (None, [5] * 12, "")]
    vectors = frame(rows, VECTORS)
    found = top_k(vectors.where("vec_id % 50 = 0"), vectors, 5, queries_per_block=7, vectors_per_block=200).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(got[row.query_id])
    queries = [r for r in rows if r[0] is not None and r[0] % 50 == 0]
    assert got == {q[0]: b for q in queries if (b := best(rows, q, 5))}


def test_repeated_ids_take_one_rank(frame):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-200, 200, 12).tolist(), "") for i in range(300)]
    rows += [rows[0]] * 3 + rows[100:200] * 2 + [(i, rng.integers(-200, 200, 12).tolist(), "") for i in (0, *range(150, 250))]
    vectors = frame(rows, VECTORS)
    queries, scores = [v for i, v, _ in rows if i == 0], {}
    for i, v, _ in rows:
        if i:
            scores[i] = max(scores.get(i, -10 ** 9), *(int(np.dot(v, q)) for q in queries))
    found = top_k(vectors.where("vec_id = 0"), vectors, 5, vectors_per_block=200).collect()
    expected = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5]
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == expected


def test_few_rows_and_an_empty_table(spark, frame):
    rows = frame([(0, [1, 1], ""), (1, [2, 0], "")], VECTORS)
    assert [tuple(r) for r in top_k(rows.where("vec_id = 0"), rows, 5).collect()] == [(0, 1, 1, 2)]
    empty = spark.createDataFrame([], VECTORS)
    assert top_k(empty, empty, 5).collect() == []
