"""Reports on the labelled corpus: its size at every level, and labels suggested by the posts' wording."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.text import tokens
from tonearm.plans.corpus import TFIDF_VECTORS_SQL, TOKENS_SQL, CorpusFeatures, corpus
from tonearm.session import materialize

log = logging.getLogger("tonearm")

_LEVELS_SQL = """CASE WHEN grouping(label) = 0 AND grouping(source) = 0 THEN 'label_source' WHEN grouping(label) = 0 THEN 'label'
            WHEN grouping(source) = 0 THEN 'source' ELSE 'all' END"""

CORPUS_BREAKDOWN_SQL = f"""
WITH d AS (SELECT label, source, {TOKENS_SQL} AS tokens FROM corpus_docs),
s AS (SELECT {_LEVELS_SQL} AS level, label, source, count(*) AS n_docs, sum(len(tokens))::BIGINT AS n_tokens
      FROM d GROUP BY GROUPING SETS ((label, source), (label), (source), ())),
t AS (SELECT {_LEVELS_SQL} AS level, label, source, count(DISTINCT term) AS n_terms
      FROM (SELECT label, source, unnest(tokens) AS term FROM d) GROUP BY GROUPING SETS ((label, source), (label), (source), ()))
SELECT s.*, coalesce(t.n_terms, 0) AS n_terms FROM s LEFT JOIN t
ON t.level = s.level AND t.label IS NOT DISTINCT FROM s.label AND t.source IS NOT DISTINCT FROM s.source
"""


def corpus_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, words and distinct words by label and source, by each of them and in total, from one pass over the texts.

    ``level`` tells a total from the group of posts without a label.
    """
    found = corpus(spark, tables_dir, ["label", "source", "text"]).select("label", "source", tokens(F.col("text")).alias("tokens"))
    # the null term carries what each post adds to the sums, every other term only itself
    terms = found.select("label", "source", F.size("tokens").alias("n"), F.explode(
        F.array_prepend(F.array_distinct("tokens"), F.lit(None))).alias("term"))
    once = terms.groupBy("label", "source", "term").agg(
        F.count_if(F.col("term").isNull()).alias("docs"), F.sum(F.when(F.col("term").isNull(), F.col("n")).otherwise(0)).alias("tokens"))
    label, source = F.col("label"), F.col("source")
    by_level = once.groupingSets([[label, source], [label], [source], []], label, source).agg(
        F.grouping_id().alias("level"), F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"),
        F.count_distinct("term").alias("n_terms"))
    names = F.array(*[F.lit(name) for name in ("label_source", "label", "source", "all")])
    return by_level.where("n_docs > 0").select(F.get(names, F.col("level").cast("int")).alias("level"), "label", "source", "n_docs", "n_tokens", "n_terms")


SUGGEST_POST_LABELS_SQL = f"""
WITH v AS ({TFIDF_VECTORS_SQL}), d AS (SELECT doc_id, label FROM corpus_docs),
l AS (SELECT d.label, v.* FROM v JOIN d ON d.doc_id = v.doc_id WHERE d.label IS NOT NULL),
s AS (SELECT label, term, sum(weight) AS w FROM l GROUP BY label, term),
z AS (SELECT s.label, sum(w * w) AS square, any_value(n) AS n
      FROM s JOIN (SELECT label, count(DISTINCT doc_id) AS n FROM l GROUP BY label) c ON c.label = s.label GROUP BY s.label),
p AS (SELECT v.doc_id, s.label, sum(v.weight * s.w) AS dot FROM v JOIN s ON s.term = v.term GROUP BY v.doc_id, s.label),
c AS (SELECT p.doc_id, p.label, round(CASE WHEN d.label IS DISTINCT FROM p.label THEN dot / sqrt(square)
                                           WHEN n > 1 THEN (dot - 1) / sqrt(square - 2 * dot + 1) ELSE 0 END, 9) AS similarity
      FROM p JOIN z ON z.label = p.label JOIN d ON d.doc_id = p.doc_id),
b AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, label) AS r FROM c WHERE similarity > 0)
SELECT d.doc_id, d.label, b.label AS suggested_label, coalesce(b.similarity, 0.0) AS similarity
FROM d LEFT JOIN b ON b.doc_id = d.doc_id AND b.r = 1
"""


def suggest_post_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every post, the label whose other posts are most like it in wording.

    A post is compared with the summed vector of each label's posts; where it is one of them, its own share is
    taken out of the dot product and the norm. Logs how many labelled posts get their own label.
    """
    posts = corpus(spark, tables_dir, ["doc_id", "label", "text"])
    weights = materialize(CorpusFeatures(posts.select("doc_id", "text")).weights().select("doc_id", "term_index", "weight"))
    labels = posts.select("doc_id", "label")
    sums = materialize(weights.join(labels.where("label is not null"), "doc_id").groupBy("label", "term_index").agg(
        F.sum("weight").alias("sum")))
    members = labels.where("label is not null").join(weights, "doc_id", "left_semi").groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    sizes = sums.groupBy("label").agg(F.sum(F.col("sum") * F.col("sum")).alias("square")).join(members, "label")
    dots = weights.join(sums, "term_index").groupBy("doc_id", "label").agg(F.sum(F.col("weight") * F.col("sum")).alias("dot"))
    dot, square = F.col("dot"), F.col("square")
    others = F.when(~F.equal_null("label", "own"), dot / F.sqrt(square)).when(
        F.col("members") > 1, (dot - 1) / F.sqrt(square - 2 * dot + 1)).otherwise(0.0)
    likeness = dots.join(sizes, "label").join(labels.withColumnRenamed("label", "own"), "doc_id").select(
        "doc_id", "label", F.round(others, 9).alias("similarity")).where("similarity > 0")
    best = likeness.groupBy("doc_id").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "label")).alias("best"))
    suggested = materialize(labels.join(best, "doc_id", "left").select(
        "doc_id", "label", F.col("best.label").alias("suggested_label"), F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("similarity")))
    labelled, agreed = suggested.agg(F.count("label"), F.count_if(F.col("label") == F.col("suggested_label"))).first()
    log.info("suggest_post_labels: %d of %d labelled posts get their own label", agreed, labelled)
    return suggested
