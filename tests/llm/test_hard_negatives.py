from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonearm.llm.hard_negatives import hard_negatives, hilbert_keys, write_blocks

ROWS = "vec_id long, label int, impacts array<long>, rank string"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_by_steps_of_one(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert all(np.abs(a - b).sum() == 1 for a, b in pairwise(cells[np.argsort(keys)]))


def expected(rows, positives=5, negatives=3):
    found = set()
    for anchor, label, vector, _ in rows:
        if None in (anchor, label, vector) or anchor % 10:
            continue
        scores = [(-int(np.dot(v, vector)), i, of) for i, of, v, _ in rows
                  if None not in (i, of, v) and i != anchor and len(v) == len(vector)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:positives]:
            inside = sorted(s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p)
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside[:negatives], 1)}
    return found


def test_negatives_match_brute_force_over_several_blocks(frame):
    rng = np.random.default_rng(7)
    rows = [(i, int(rng.integers(4)), rng.integers(-20, 30, 6).tolist(), "x") for i in range(400)]
    rows += [(i, i % 3, rows[3][2], None) for i in range(400, 430)] + [(i, 1, [5, i % 7], "") for i in range(500, 530)]
    rows += [(600, None, [1] * 6, ""), (None, 1, [1] * 6, ""), (610, 1, None, ""), (620, 2, [0] * 6, ""), (630, 9, [3] * 6, "")]
    found = hard_negatives(frame(rows, ROWS), F.col("vec_id") % 10 == 0, rows_per_block=50, anchors_per_group=9).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == expected(rows)


def test_repeated_rows_count_once_and_tables_may_be_empty(spark, frame):
    rows = [(0, 1, [4, 4], ""), (1, 1, [5, 5], ""), (2, 2, [4, 4], "")]
    found = hard_negatives(frame(rows * 3, ROWS), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 40, 32)]
    assert hard_negatives(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0


def test_zone_maps_bound_their_blocks(frame, scratch):
    rng = np.random.default_rng(1)
    rows = frame([(i, i % 2, rng.integers(-9, 9, 3).tolist(), "") for i in range(200)], ROWS).drop("rank")
    blocks = write_blocks(rows, f"{scratch}/blocks", rows_per_block=30).collect()
    assert sum(b.rows for b in blocks) == 200
    for block in blocks:
        vectors = np.frombuffer(block.vectors, np.int64).reshape(block.rows, -1)
        assert vectors.min(axis=0).tolist() == block.low and vectors.max(axis=0).tolist() == block.high
