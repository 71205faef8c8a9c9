"""Clustering: hand values, planted topics, and the latent projection against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonearm.operators import kmeans as KM
from tonearm.operators import lsa as L
from tonearm.operators import metrics as M
from tonearm.operators.silhouette import silhouette


def _points(spark, coords):
    rows = [(i, 0, float(x)) for i, x in enumerate(coords) if x != 0]
    return spark.createDataFrame(rows, "doc_id long, feature int, weight double")


def test_silhouette_hand_value(spark):
    weights = _points(spark, [0.0, 1.0, 4.0, 6.0])
    sample = spark.createDataFrame([(0, "a"), (1, "a"), (2, "b"), (3, "b")], "doc_id long, g string")
    assert silhouette(weights, sample, "g").first().silhouette == pytest.approx(0.653734, abs=1e-6)
    single = spark.createDataFrame([(0, "a"), (1, "a")], "doc_id long, g string")
    assert silhouette(weights, single, "g").first().silhouette is None


def test_assignment_ties_go_to_lowest_cluster(spark):
    weights = _points(spark, [0.0, 2.0])
    ids = spark.createDataFrame([(0,), (1,)], "doc_id long")
    centres = np.array([[1.0], [-1.0], [3.0]])
    got = {r.doc_id: (r.cluster, r.distance) for r in KM.assign_nearest(weights, ids, centres).collect()}
    assert got[0] == (0, pytest.approx(1.0))
    assert got[1][0] == 0 and got[1][1] == pytest.approx(1.0)


def test_minibatch_step_formula(spark):
    weights = _points(spark, [1.0, 3.0, 10.0])
    ids = spark.createDataFrame([(0,), (1,), (2,)], "doc_id long")
    centres = np.array([[2.0], [9.0], [100.0]])
    absorbed = np.array([2.0, 0.0, 5.0])
    new, n = KM.minibatch_step(weights, ids, centres, absorbed)
    assert new[0, 0] == pytest.approx((2 * 2.0 + 1.0 + 3.0) / 4)
    assert new[1, 0] == pytest.approx(10.0)
    assert new[2, 0] == 100.0 and list(n) == [4.0, 1.0, 5.0]


def _planted_topics(spark, n_per_topic=25, topics=4, seed=5):
    # made-up documents: each topic uses its own five terms
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    doc = 0
    for t in range(topics):
        for _ in range(n_per_topic):
            w = rng.random(5) + 0.1
            w /= np.linalg.norm(w)
            rows += [(doc, t * 5 + j, float(w[j])) for j in range(5)]
            labels.append((doc, t))
            doc += 1
    weights = spark.createDataFrame(rows, "doc_id long, feature int, weight double")
    return weights, spark.createDataFrame(labels, "doc_id long, label int"), topics * 5


@pytest.mark.parametrize("minibatch", [False, True])
def test_planted_topics_are_recovered(spark, minibatch, scratch):
    weights, labels, size = _planted_topics(spark)
    ids = labels.select("doc_id")
    if minibatch:
        assigned, _ = KM.minibatch_kmeans(weights, ids, 4, size, batch_size=40, init_size=100, seed=3,
                                          batches_path=f"{scratch}/batches")
    else:
        assigned, _ = KM.kmeans(weights, ids, 4, size, seed=3)
    scores = M.agreement_scores(M.contingency(assigned.join(labels, "doc_id"), "label", "cluster"), "label", "cluster")
    assert scores.first().adjusted_rand > 0.9


def test_latent_vectors_match_numpy_svd(spark):
    rng = np.random.default_rng(11)
    x = rng.random((400, 300)) * (rng.random((400, 300)) < 0.05) * np.linspace(2, 0.5, 300)
    rows = [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    weights = spark.createDataFrame(rows, "doc_id long, feature int, weight double")
    v, s = L.right_singular_vectors(weights, 300, 20)
    _, s_np, vt = np.linalg.svd(x, full_matrices=False)
    assert s == pytest.approx(s_np[:20], rel=1e-6)
    assert np.allclose(v.T @ v, np.eye(20), atol=1e-8)
    for j in range(20):
        assert abs(float(np.dot(v[:, j], vt[j]))) == pytest.approx(1.0, abs=1e-6)
        assert v[np.argmax(np.abs(v[:, j])), j] > 0
    projected = L.project(weights, v)
    ratio = L.explained_variance(weights, projected, F.lit(400.0)).first()
    assert 0 <= ratio.explained_variance <= 1
    assert ratio.explained_percent == int(np.floor(100 * ratio.explained_variance))


@pytest.mark.parametrize("switches", [{}, {"use_hashing": True, "minibatch": False}, {"lsa_components": 5, "use_idf": False}])
def test_cluster_corpus_gives_every_selected_post_one_cluster(spark, sf_small, switches):
    from tonearm.plans.clustering import cluster_corpus
    from tonearm.plans.corpus import select_categories

    result = cluster_corpus(spark, sf_small, **switches)
    selected = select_categories(spark, sf_small)
    k = selected.select(F.count_distinct("label")).first()[0]
    rows = result.collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in selected.collect())
    assert all(0 <= r.cluster < k for r in rows)


def test_kmeans_centres_are_member_means(spark):
    weights, labels, size = _planted_topics(spark, n_per_topic=15, seed=9)
    ids = labels.select("doc_id")
    assigned, centres = KM.kmeans(weights, ids, 4, size, seed=1)
    means = KM.member_means(weights, assigned.select("doc_id", "cluster"), centres)
    assert np.allclose(means, centres, atol=1e-9)


def test_scores_and_terms_of_a_run_are_tables(spark, sf_small):
    from tonearm.plans.clustering import cluster_posts, clustering_scores, clustering_terms

    run = cluster_posts(spark, sf_small)
    scores = clustering_scores(run).first()
    h, c = scores.homogeneity, scores.completeness
    assert scores.n_posts == run.docs.count() and scores.n_clusters == len(run.centres)
    assert scores.v_measure == pytest.approx(2 * h * c / (h + c) if h + c else 0) and -1 <= scores.silhouette <= 1
    terms = clustering_terms(run).orderBy("cluster", "position").collect()
    assert [(r.cluster, r.position) for r in terms] == [(k, p) for k in range(len(run.centres)) for p in range(1, 11)]
    assert all(a.weight >= b.weight >= 0 for a, b in zip(terms, terms[1:]) if a.cluster == b.cluster)


def test_late_posts_shape_the_centres(spark):
    # made-up posts of two topics that are settled at once; a third only comes in the last batches
    ids = spark.range(240).withColumnRenamed("id", "doc_id")
    late = {r.doc_id for r in KM.batch_positions(ids, 20, seed=3).where("batch >= 7").collect()}
    rows = [(i, 2 if i in late else i % 2, 1.0) for i in range(240)]
    weights = spark.createDataFrame(rows, "doc_id long, feature int, weight double")
    _, centres = KM.minibatch_kmeans(weights, ids, 2, 3, batch_size=20, init_size=100, seed=3)
    # one centre has taken all the late posts besides half of the others
    assert centres[:, 2].max() == pytest.approx(100 / (100 + 70), abs=0.05)


def test_latent_jobs_match_numpy_above_and_below_the_rank(spark, sf_small):
    from tonearm.plans.clustering import lsa_explained_variance, lsa_projection
    from tonearm.plans.corpus import tfidf_vectors

    docs = sorted(r.doc_id for r in spark.read.parquet(f"{sf_small}/corpus_docs.parquet").select("doc_id").collect())
    cells = tfidf_vectors(spark, sf_small).collect()
    terms = {t: j for j, t in enumerate(sorted({r.term for r in cells}))}
    x = np.zeros((len(docs), len(terms)))
    for r in cells:
        x[docs.index(r.doc_id), terms[r.term]] = r.weight
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    rank = int((s > 1e-9 * s[0]).sum())
    for c in (3, len(docs)):
        kept = min(c, rank)
        v = vt[:kept].T * np.sign(vt[np.arange(kept), np.abs(vt[:kept]).argmax(axis=1)])
        raw = x @ v
        expected = raw / np.maximum(np.linalg.norm(raw, axis=1, keepdims=True), 1e-300)
        got = np.zeros((len(docs), c))
        rows = lsa_projection(spark, sf_small, c).collect()
        for r in rows:
            got[docs.index(r.doc_id), r.component] = r.value
        assert len(rows) == len(docs) * c and np.abs(got[:, kept:]).max(initial=0) < 1e-5
        # the cosines between posts don't depend on how directions of equal weight are turned
        assert np.allclose(got @ got.T, expected @ expected.T, atol=1e-5)
        share = lsa_explained_variance(spark, sf_small, c).first()
        assert share.explained_variance == pytest.approx(raw.var(axis=0).sum() / x.var(axis=0).sum(), abs=1e-6)


def test_runs_write_their_posts_and_scores(spark, sf_small, scratch):
    from tonearm.plans.clustering import cluster_corpus_scores, hashed_cluster_corpus
    from tonearm.plans.corpus import select_categories

    selected = sorted((r.doc_id, r.label) for r in select_categories(spark, sf_small).collect())
    scores = cluster_corpus_scores(spark, sf_small, f"{scratch}/words").collect()
    posts = hashed_cluster_corpus(spark, sf_small, f"{scratch}/hashed").collect()
    for run, clusters in (("words", scores[0].n_clusters), ("hashed", len({r[1] for r in selected}))):
        written = spark.read.parquet(f"{scratch}/{run}/posts").collect()
        assert sorted((r.doc_id, r.label) for r in written) == selected and {r.cluster for r in written} <= set(range(clusters))
        assert spark.read.parquet(f"{scratch}/{run}/scores").first().n_posts == len(selected)
    assert sorted(map(tuple, posts)) == sorted(map(tuple, written)) and len(scores) == 1


def test_passes_of_the_solver_take_a_task_per_core(spark):
    weights = spark.range(4000).selectExpr("id % 400 doc_id", "cast(pmod(hash(id), 300) as int) feature", "1.0D weight")
    weights = weights.distinct()
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.sparkContext.setJobGroup("solver", "")
    try:
        v, _ = L.right_singular_vectors(weights, 300, 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("solver") for s in tracker.getJobInfo(j).stageIds]
    passes = [s.numTasks for s in stages if s and s.name.startswith("treeAggregate")]
    assert passes and max(passes) <= spark.sparkContext.defaultParallelism
    assert np.allclose(v.T @ v, np.eye(5), atol=1e-8)
