"""Clustering jobs over the discussion corpus: k-means variants, latent projection, scores."""

from __future__ import annotations

import logging

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.operators import kmeans as KM
from tonearm.operators import lsa as L
from tonearm.operators import metrics as M
from tonearm.operators import text as T
from tonearm.operators.sampling import sample_documents as sample_docs
from tonearm.operators.silhouette import silhouette
from tonearm.plans.corpus import (
    DEFAULT_CATEGORIES, SAMPLE_DOCUMENTS_SQL, TFIDF_VECTORS_SQL, CorpusFeatures, corpus, select_posts,
)
from tonearm.session import frame_from_pandas, materialize, report_to_stderr, work_path

log = logging.getLogger("tonearm")

FIXED_CENTRES = 8


@dataclass
class FeatureSpace:
    """A long feature table ``doc_id, feature, weight`` with its ids, size and term names."""

    weights: DataFrame
    ids: DataFrame
    size: int
    terms: DataFrame | None  # ``feature, term`` in vocabulary mode, None when hashing


def vocabulary_space(docs: DataFrame, use_idf: bool = True) -> FeatureSpace:
    """Vocabulary TF-IDF (or normalised count) vectors, materialised once for the passes
    that iterative algorithms make over them."""
    feats = CorpusFeatures(docs.select("doc_id", "text"))
    vocab = materialize(feats.vocab)
    feats.__dict__["vocab"] = vocab
    weights = materialize(feats.weights(use_idf).select("doc_id", F.col("term_index").alias("feature"), "weight"))
    size = max(1, vocab.count())
    terms = vocab.select(F.col("term_index").alias("feature"), "term")
    return FeatureSpace(weights, docs.select("doc_id"), size, terms)


def hashing_space(docs: DataFrame, use_idf: bool = True, n_features: int = T.DEFAULT_N_FEATURES) -> FeatureSpace:
    """Hashed feature vectors (with or without IDF), materialised once."""
    feats = CorpusFeatures(docs.select("doc_id", "text"))
    weights = (T.hashed_tfidf(feats.counts, feats.n_docs, n_features) if use_idf
               else T.hashed_tf(feats.counts, n_features))
    return FeatureSpace(materialize(weights.select("doc_id", F.col("bucket").alias("feature"), "weight")),
                        docs.select("doc_id"), n_features, None)


def _n_labels(docs: DataFrame) -> int:
    return int(docs.where(F.col("label").isNotNull()).select(F.count_distinct("label")).first()[0])


def kmeans_clusters(spark: SparkSession, tables_dir: str, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Full-batch k-means on the TF-IDF vectors of all posts, k = number of labels."""
    docs = corpus(spark, tables_dir, ["doc_id", "label", "text"])
    space = vocabulary_space(docs)
    assigned, _ = KM.kmeans(space.weights, space.ids, _n_labels(docs), space.size, max_iter, seed)
    return assigned


def minibatch_kmeans_clusters(spark: SparkSession, tables_dir: str, seed: int = 42, batch_size: int = 1000) -> DataFrame:
    """Mini-batch k-means (batches of 1000 in seeded-hash order until the centres settle),
    then every post labelled."""
    docs = corpus(spark, tables_dir, ["doc_id", "label", "text"])
    space = vocabulary_space(docs)
    assigned, _ = KM.minibatch_kmeans(space.weights, space.ids, _n_labels(docs), space.size, batch_size,
                                      seed=seed,
                                      batches_path=work_path(spark, "minibatches", unique=True))
    return assigned


def first_post_centres(space: FeatureSpace, k: int = FIXED_CENTRES) -> np.ndarray:
    """The vectors of the k lowest-id posts that have at least one feature, in id order."""
    first = space.weights.select("doc_id").distinct().orderBy("doc_id").limit(k)
    numbered = first.withColumn("cluster", (F.row_number().over(Window.orderBy("doc_id")) - 1).cast("int"))
    entries = space.weights.join(F.broadcast(numbered), "doc_id").select("cluster", "feature", F.col("weight").alias("value"))
    return KM.dense_centres(entries, k, space.size)


_FIRST_CENTRES_SQL = f"""
v AS ({TFIDF_VECTORS_SQL}),
c0 AS (SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1)::INTEGER AS cluster
       FROM (SELECT DISTINCT doc_id FROM v ORDER BY doc_id LIMIT {FIXED_CENTRES})),
cv0 AS (SELECT c0.cluster, v.term, v.weight FROM v JOIN c0 ON c0.doc_id = v.doc_id),
xn AS (SELECT d.doc_id, coalesce(sum(v.weight * v.weight), 0) AS nx
       FROM corpus_docs d LEFT JOIN v ON v.doc_id = d.doc_id GROUP BY d.doc_id)
"""


def _nearest_sql(name: str, docs: str, centres: str) -> str:
    """CTEs assigning the ids in ``docs`` to the nearest centre of ``centres`` (cluster, term, weight)."""
    return f"""
{name}_cn AS (SELECT k.cluster, coalesce(sum(c.weight * c.weight), 0) AS nc
              FROM (SELECT cluster FROM c0) k LEFT JOIN {centres} c ON c.cluster = k.cluster GROUP BY k.cluster),
{name}_dot AS (SELECT v.doc_id, c.cluster, sum(v.weight * c.weight) AS dot
               FROM v JOIN {docs} x ON x.doc_id = v.doc_id JOIN {centres} c ON c.term = v.term GROUP BY v.doc_id, c.cluster),
{name}_d AS (SELECT x.doc_id, cn.cluster, xn.nx + cn.nc - 2 * coalesce(dt.dot, 0) AS d2
             FROM {docs} x JOIN xn ON xn.doc_id = x.doc_id CROSS JOIN {name}_cn cn
             LEFT JOIN {name}_dot dt ON dt.doc_id = x.doc_id AND dt.cluster = cn.cluster),
{name} AS (SELECT doc_id, cluster, d2 FROM (
             SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(d2, 12), cluster) AS rn FROM {name}_d)
           WHERE rn = 1)"""


ASSIGN_NEAREST_CENTROID_SQL = f"""
WITH {_FIRST_CENTRES_SQL},
all_docs AS (SELECT doc_id FROM corpus_docs),
{_nearest_sql('a', 'all_docs', 'cv0')}
SELECT doc_id, cluster::INTEGER AS cluster, sqrt(greatest(d2, 0)) AS distance FROM a
"""


def assign_nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post assigned to the nearest of the first eight posts' TF-IDF vectors."""
    docs = corpus(spark, tables_dir, ["doc_id", "text"])
    space = vocabulary_space(docs)
    return KM.assign_nearest(space.weights, space.ids, first_post_centres(space))


def _update_sql(step: int, prev: str, prev_n: str) -> str:
    """CTEs for one mini-batch update of centres ``prev`` (absorbed counts ``prev_n``)."""
    return f""",
x{step} AS (SELECT doc_id FROM ord WHERE batch = {step - 1}),
{_nearest_sql(f'a{step}', f'x{step}', prev)},
m{step} AS (SELECT cluster, count(*) AS m FROM a{step} GROUP BY cluster),
s{step} AS (SELECT a.cluster, v.term, sum(v.weight) AS s FROM a{step} a JOIN v ON v.doc_id = a.doc_id GROUP BY a.cluster, v.term),
cv{step} AS (
  SELECT coalesce(p.cluster, s.cluster) AS cluster, coalesce(p.term, s.term) AS term,
         CASE WHEN m.m IS NULL THEN p.weight
              ELSE (n.n * coalesce(p.weight, 0) + coalesce(s.s, 0)) / (n.n + m.m) END AS weight
  FROM {prev} p FULL JOIN s{step} s ON s.cluster = p.cluster AND s.term = p.term
  LEFT JOIN m{step} m ON m.cluster = coalesce(p.cluster, s.cluster)
  JOIN {prev_n} n ON n.cluster = coalesce(p.cluster, s.cluster)),
n{step} AS (SELECT n.cluster, n.n + coalesce(m.m, 0) AS n FROM {prev_n} n LEFT JOIN m{step} m ON m.cluster = n.cluster)"""


MINIBATCH_UPDATE_FIXED_SQL = f"""
WITH {_FIRST_CENTRES_SQL},
n0 AS (SELECT cluster, 0 AS n FROM c0),
ord AS (SELECT doc_id, (sample_rank - 1) // 1000 AS batch FROM (
          SELECT doc_id, row_number() OVER (
            ORDER BY ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::UBIGINT, doc_id) AS sample_rank
          FROM corpus_docs))
{_update_sql(1, 'cv0', 'n0')}
{_update_sql(2, 'cv1', 'n1')}
SELECT cluster::INTEGER AS cluster, term, weight FROM cv2 WHERE weight <> 0
"""


def minibatch_update_fixed(spark: SparkSession, tables_dir: str, steps: int = 2, batch_size: int = 1000,
                           seed: int = 42) -> DataFrame:
    """Two mini-batch updates from the first eight posts' vectors; the final centres as
    ``cluster, term, weight`` (non-zero weights only)."""
    docs = corpus(spark, tables_dir, ["doc_id", "text"])
    space = vocabulary_space(docs)
    centres = first_post_centres(space)
    absorbed = np.zeros(centres.shape[0])
    positions = KM.batch_positions(space.ids, batch_size, seed)
    batched = space.weights.join(positions, "doc_id")
    for b in range(steps):
        batch = batched.where(F.col("batch") == b).select("doc_id", "feature", "weight")
        centres, absorbed = KM.minibatch_step(batch, positions.where(F.col("batch") == b).select("doc_id"),
                                              centres, absorbed)
    rows = [(int(c), int(j), float(centres[c, j])) for c, j in zip(*np.nonzero(centres))]
    table = spark.createDataFrame(rows, "cluster int, feature int, weight double")
    return table.join(F.broadcast(space.terms), "feature").select("cluster", "term", "weight")


SOURCE_SILHOUETTE_SQL = f"""
WITH v AS ({TFIDF_VECTORS_SQL}),
s AS ({SAMPLE_DOCUMENTS_SQL}),
sv AS (SELECT v.* FROM v JOIN s ON s.doc_id = v.doc_id),
g AS (SELECT s.doc_id, d.source FROM s JOIN corpus_docs d ON d.doc_id = s.doc_id),
nx AS (SELECT g.doc_id, coalesce(sum(sv.weight * sv.weight), 0) AS nx FROM g LEFT JOIN sv ON sv.doc_id = g.doc_id GROUP BY g.doc_id),
dots AS (SELECT a.doc_id AS i, b.doc_id AS j, sum(a.weight * b.weight) AS dot
         FROM sv a JOIN sv b ON a.term = b.term GROUP BY a.doc_id, b.doc_id),
pairs AS (SELECT gi.doc_id AS i, gi.source AS si, gj.source AS sj,
                 sqrt(greatest(ni.nx + nj.nx - 2 * coalesce(dots.dot, 0), 0)) AS d
          FROM g gi JOIN g gj ON gi.doc_id <> gj.doc_id
          JOIN nx ni ON ni.doc_id = gi.doc_id JOIN nx nj ON nj.doc_id = gj.doc_id
          LEFT JOIN dots ON dots.i = gi.doc_id AND dots.j = gj.doc_id),
per AS (SELECT i, si, sj, avg(d) AS md FROM pairs GROUP BY i, si, sj),
ab AS (SELECT i, max(CASE WHEN si = sj THEN md END) AS a, min(CASE WHEN si <> sj THEN md END) AS b FROM per GROUP BY i),
sc AS (SELECT g.doc_id, CASE WHEN ab.a IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0
                             ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s
       FROM g LEFT JOIN ab ON ab.i = g.doc_id)
SELECT CASE WHEN (SELECT count(DISTINCT source) FROM g) < 2 THEN NULL ELSE avg(s) END AS silhouette,
       count(*)::INTEGER AS n_sampled
FROM sc
"""


def source_silhouette(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Mean silhouette of the source grouping over a repeatable 1000-post sample."""
    docs = corpus(spark, tables_dir, ["doc_id", "source", "text"])
    space = vocabulary_space(docs)
    sample = sample_docs(docs, n, seed).join(docs.select("doc_id", "source"), "doc_id")
    return silhouette(space.weights, sample.select("doc_id", "source"), "source")


def lsa_space(space: FeatureSpace, n_components: int = 100,
              reused: bool = False) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """(normalised projection, raw projection, V) of a feature space; ``reused`` computes the projection only once."""
    v, _ = L.right_singular_vectors(space.weights, space.size, n_components)
    projected = L.project_documents(space.weights, v)
    if reused:
        projected = materialize(projected)
    return L.by_component(L.unit_length(projected)), L.by_component(projected), v


def lsa_projection(spark: SparkSession, tables_dir: str, n_components: int = 100) -> DataFrame:
    """TF-IDF vectors projected on the leading right singular directions, unit length.

    One row per post and component; a post without vocabulary terms is a zero row.
    """
    docs = corpus(spark, tables_dir, ["doc_id", "text"])
    space = vocabulary_space(docs)
    normalised, _, v = lsa_space(space, n_components)
    projected = normalised.select("doc_id", F.col("component").cast("int").alias("component"), "value")
    empty = space.ids.join(space.weights.select("doc_id").distinct(), "doc_id", "left_anti")
    zeros = empty.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(v.shape[1] - 1))).alias("component"),
                         F.lit(0.0).alias("value"))
    return projected.unionByName(zeros)


def lsa_explained_variance(spark: SparkSession, tables_dir: str, n_components: int = 100) -> DataFrame:
    """Share of the TF-IDF variance kept by the latent projection, and as a whole percent."""
    docs = corpus(spark, tables_dir, ["doc_id", "text"])
    space = vocabulary_space(docs)
    _, raw, _ = lsa_space(space, n_components)
    n_rows = docs.select(F.count(F.lit(1))).scalar()
    return L.explained_variance(space.weights, raw, n_rows)


@dataclass
class Clustering:
    """A clustered corpus: its posts (``doc_id, label, cluster``), features and centres."""

    docs: DataFrame
    posts: DataFrame
    space: FeatureSpace  # the posts' own features
    clustered: FeatureSpace  # what was clustered: the same, or their latent projection
    centres: np.ndarray
    components: np.ndarray | None
    explained: DataFrame | None


def cluster_posts(spark: SparkSession, tables_dir: str, labels: list[str] | None = DEFAULT_CATEGORIES,
                  use_idf: bool = True, use_hashing: bool = False, n_features: int = T.DEFAULT_N_FEATURES,
                  lsa_components: int | None = None, minibatch: bool = True, seed: int = 42) -> Clustering:
    """Cluster the posts of the chosen labels into as many clusters as labels (see :func:`cluster_corpus`)."""
    docs = materialize(select_posts(corpus(spark, tables_dir, ["doc_id", "label", "source", "text"]), labels))
    space = hashing_space(docs, use_idf, n_features) if use_hashing else vocabulary_space(docs, use_idf)
    clustered, components, explained = space, None, None
    if lsa_components:
        normalised, raw, components = lsa_space(space, lsa_components, reused=True)
        latent = normalised.select("doc_id", F.col("component").alias("feature"), F.col("value").alias("weight"))
        clustered = FeatureSpace(materialize(latent), space.ids, components.shape[1], None)
        explained = L.explained_variance(space.weights, raw, docs.select(F.count(F.lit(1))).scalar())
    k = _n_labels(docs)
    if minibatch:
        assigned, centres = KM.minibatch_kmeans(clustered.weights, clustered.ids, k, clustered.size, seed=seed,
                                                batches_path=work_path(spark, "minibatches", unique=True))
    else:
        assigned, centres = KM.kmeans(clustered.weights, clustered.ids, k, clustered.size, seed=seed)
    posts = materialize(assigned.join(docs.select("doc_id", "label"), "doc_id").select("doc_id", "label", "cluster"))
    return Clustering(docs, posts, space, clustered, centres, components, explained)


def clustering_scores(run: Clustering, seed: int = 42) -> DataFrame:
    """One row: posts, clusters, agreement with the labels and the silhouette of a 1000-post sample."""
    agreement = M.agreement_scores(M.contingency(run.posts, "label", "cluster"), "label", "cluster")
    sample = sample_docs(run.docs, 1000, seed).join(run.posts.select("doc_id", "cluster"), "doc_id")
    apart = silhouette(run.clustered.weights, sample.select("doc_id", "cluster"), "cluster").select("silhouette")
    counts = run.posts.agg(F.count(F.lit(1)).alias("n_posts"), F.lit(len(run.centres)).alias("n_clusters"))
    # three tables of one row each
    return counts.join(agreement).join(apart).select(
        "n_posts", "n_clusters", "homogeneity", "completeness", "v_measure", "adjusted_rand", "silhouette")


def clustering_terms(run: Clustering, n: int = 10) -> DataFrame:
    """``cluster, position, term, weight``: the heaviest vocabulary terms of each centre."""
    centres = run.centres if run.components is None else L.centres_to_terms(run.centres, run.components)
    by_term = frame_from_pandas(run.posts.sparkSession, pd.DataFrame(
        {"feature": np.arange(centres.shape[1], dtype=np.int32), "weights": list(np.maximum(centres, 0).T.copy())}),
        "feature int, weights array<double>")
    order = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    return (run.space.terms.join(by_term, "feature").select("term", F.posexplode("weights").alias("cluster", "weight"))
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
            .select("cluster", "position", "term", "weight"))


def cluster_corpus(spark: SparkSession, tables_dir: str, labels: list[str] | None = DEFAULT_CATEGORIES,
                   use_idf: bool = True, use_hashing: bool = False, n_features: int = T.DEFAULT_N_FEATURES,
                   lsa_components: int | None = None, minibatch: bool = True, seed: int = 42,
                   report: bool = True) -> DataFrame:
    """Cluster the selected posts into as many clusters as labels and score the result.

    Switches: ``use_idf`` (False gives normalised counts), ``use_hashing`` (hashed
    features instead of a vocabulary), ``lsa_components`` (latent projection first) and
    ``minibatch`` (False for full-batch k-means). Reports sample and feature counts, the
    scores, top terms per cluster (vocabulary mode) and explained variance (latent mode) on
    stderr; :func:`clustering_scores` and :func:`clustering_terms` give them as tables.
    Returns ``doc_id, label, cluster``.
    """
    run = cluster_posts(spark, tables_dir, labels, use_idf, use_hashing, n_features, lsa_components, minibatch, seed)
    if report:
        report_to_stderr()
        log.info("clustered on %d features: %s", run.space.size, clustering_scores(run, seed).first().asDict())
        if run.space.terms is not None:
            for row in clustering_terms(run).orderBy("cluster", "position").collect():
                log.info("cluster %d term %d: %s", row.cluster, row.position, row.term)
        if run.explained is not None:
            log.info("explained variance: %s", run.explained.first().asDict())
    return run.posts


def write_run(run: Clustering, out_dir: str) -> DataFrame:
    """Write a run's ``posts`` (``doc_id, label, cluster``) and its one row of ``scores`` under ``out_dir``; returns the scores."""
    run.posts.write.parquet(f"{out_dir}/posts")
    clustering_scores(run).coalesce(1).write.parquet(f"{out_dir}/scores")
    log.info("clustered posts and their scores: %s", out_dir)
    return run.posts.sparkSession.read.parquet(f"{out_dir}/scores")


def cluster_corpus_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the clusters of the chosen categories agree with their labels.

    Writes the posts and the scores under ``out_dir``, by default a fresh folder of the shared work area.
    """
    return write_run(cluster_posts(spark, tables_dir), out_dir or work_path(spark, "clusterings", unique=True))


def cluster_top_terms(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten heaviest vocabulary terms of each cluster of the chosen categories."""
    return clustering_terms(cluster_posts(spark, tables_dir), n)


def hashed_cluster_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clusters of the chosen categories by hashed features after a latent projection.

    Writes the posts and the scores under ``out_dir``, by default a fresh folder of the shared work area, and reports
    sample and feature counts and the explained variance.
    """
    run = cluster_posts(spark, tables_dir, use_hashing=True, lsa_components=100)
    scores = write_run(run, out_dir or work_path(spark, "clusterings", unique=True)).first()
    report_to_stderr()
    log.info("clustered %d posts on %d hashed features: %s, explained variance %s", scores["n_posts"], run.space.size,
             scores.asDict(), run.explained.first().asDict())
    return run.posts
