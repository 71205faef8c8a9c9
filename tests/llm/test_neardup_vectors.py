import numpy as np

from tonearm.llm.neardup_vectors import near_duplicates

VECTORS = "vec_id long, vector array<float>, label int, kept string"


def by_brute_force(rows, least):
    usable = [(i, np.array(v, float), g) for i, v, g, _ in rows
              if i is not None and g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = [(a[0], b[0]) for n, a in enumerate(usable) for b in usable[:n]
             if a[2] == b[2] and len(a[1]) == len(b[1])
             and a[1] @ b[1] / (np.linalg.norm(a[1]) * np.linalg.norm(b[1])) >= least]
    root, before = {r[0]: r[0] for r in rows}, None
    while before != root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (sum(i in pair for pair in links), root[i]) for i in root}


def test_groups_match_brute_force(frame):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 40)) * np.linspace(3, 0.2, 40)
    rows = []
    for i in range(500):
        noise = rng.normal(size=40) * rng.choice([0, 0.02, 0.1, 0.2])
        rows.append((i, np.float32(centres[i % 12] + noise).tolist(), int(i % 12) % 3, "x"))
    rows += [(i, rows[5][1], rows[5][2], "") for i in range(600, 640)]
    rows += [(700, None, 1, ""), (701, [0.0] * 40, 1, ""), (702, [float("nan")] * 40, 1, ""), (703, [None] * 40, 1, ""),
             (704, rows[5][1], None, ""), (705, [], 1, ""), (706, [1.0], 1, ""), (707, [2.0], 1, ""), (None, rows[5][1], 1, ""),
             (708, [1e30] * 40, 1, ""), (709, [1e-30] * 40, 1, "")]
    found = near_duplicates(frame(rows, VECTORS), 0.98, vectors_per_tile=60).collect()
    assert len(found) == len(rows)
    expected = by_brute_force(rows, 0.98)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], VECTORS)).collect() == []
