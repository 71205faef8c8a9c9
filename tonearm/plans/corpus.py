"""Jobs over the labelled discussion corpus: tokens, features, vocabulary and label scores.

The clustering features follow one recipe: lower-cased word tokens, English stop words
removed, a vocabulary of terms in 2..n/2 posts capped at the 10,000 most frequent, and
count x smoothed IDF weights scaled to unit length. ``*_SQL`` constants state the
exact results for checking in DuckDB.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.text import ENGLISH_STOP_WORDS, TOKEN_PATTERN
from tonearm.operators import metrics as M
from tonearm.operators import text as T
from tonearm.operators.sampling import sample_documents as sample_docs
from tonearm.operators.similarity import similar_pairs
from tonearm.session import materialize
from tonearm.sources.tables import read_table

DEFAULT_CATEGORIES = ["orbit.talk", "belief.misc", "pixel.render", "puck.league"]


@dataclass
class CorpusFeatures:
    """The feature tables of one corpus, built lazily and shared between steps."""

    docs: DataFrame
    stop_words: list[str] | None = None
    max_features: int | None = T.DEFAULT_MAX_FEATURES
    min_df: int = 2
    max_df: float = 0.5

    @cached_property
    def n_docs(self) -> Column:
        """Number of posts (posts without tokens included) as a scalar subquery."""
        return self.docs.select(F.count(F.lit(1))).scalar()

    @cached_property
    def counts(self) -> DataFrame:
        """Term counts, materialised once: the vocabulary, IDF and weights all read them."""
        docs = T.spread_by_id(self.docs)
        return materialize(T.term_counts(T.content_tokens(docs, self.stop_words)))

    @cached_property
    def vocab(self) -> DataFrame:
        return T.vocabulary(self.counts, self.n_docs, self.min_df, self.max_df, self.max_features)

    @cached_property
    def idf(self) -> DataFrame:
        return T.idf_weights(self.vocab, self.n_docs)

    def weights(self, use_idf: bool = True) -> DataFrame:
        """``doc_id, term, term_index, weight`` unit-length vocabulary vectors."""
        return T.vocabulary_weights(self.counts, self.idf, use_idf)


def corpus(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_docs", columns)


def features(spark: SparkSession, tables_dir: str) -> CorpusFeatures:
    """The feature tables of every post of the corpus."""
    return CorpusFeatures(corpus(spark, tables_dir, ["doc_id", "text"]))


# --- SQL fragments -----------------------------------------------------------------------

_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
TOKENS_SQL = f"regexp_extract_all(lower(text), '{TOKEN_PATTERN}')"
CONTENT_TOKENS_SQL = f"list_filter({TOKENS_SQL}, lambda t: NOT list_contains({_STOP_LIST_SQL}, t))"

TERM_COUNTS_SQL = f"""
SELECT doc_id, term, count(*) AS count
FROM (SELECT doc_id, unnest({CONTENT_TOKENS_SQL}) AS term FROM corpus_docs)
GROUP BY doc_id, term
"""

CORPUS_VOCABULARY_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
st AS (SELECT term, count(*) AS df, sum(count)::BIGINT AS total FROM tc GROUP BY term),
kept AS (SELECT * FROM st WHERE df >= 2 AND df <= 0.5 * (SELECT count(*) FROM corpus_docs)
         ORDER BY total DESC, term ASC LIMIT 10000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, df, total FROM kept
"""

IDF_WEIGHTS_SQL = f"""
SELECT term, df, ln((1.0 + (SELECT count(*) FROM corpus_docs)) / (1.0 + df)) + 1.0 AS idf
FROM ({CORPUS_VOCABULARY_SQL})
"""

_RAW_WEIGHTS_SQL = f"""
SELECT tc.doc_id, tc.term, tc.count * i.idf AS w
FROM ({TERM_COUNTS_SQL}) tc JOIN ({IDF_WEIGHTS_SQL}) i ON i.term = tc.term
"""

TFIDF_VECTORS_SQL = f"""
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM ({_RAW_WEIGHTS_SQL})
"""

NORMALIZED_COUNT_VECTORS_SQL = f"""
SELECT doc_id, term, count / sqrt(sum(count * count) OVER (PARTITION BY doc_id)) AS weight
FROM (SELECT tc.doc_id, tc.term, tc.count::DOUBLE AS count
      FROM ({TERM_COUNTS_SQL}) tc JOIN ({CORPUS_VOCABULARY_SQL}) v ON v.term = tc.term)
"""

_BUCKET_SUMS_SQL = f"""
WITH tc AS ({TERM_COUNTS_SQL}),
h AS (SELECT term, ('0x' || substr(md5(term), 1, 8))::UBIGINT AS h FROM (SELECT DISTINCT term FROM tc))
SELECT tc.doc_id, (h.h % 10000)::INTEGER AS bucket,
       sum(CASE WHEN h.h < 2147483648 THEN 1 ELSE -1 END * tc.count) AS s
FROM tc JOIN h ON h.term = tc.term GROUP BY tc.doc_id, bucket
"""

SIGNED_HASHED_TF_SQL = f"""
SELECT doc_id, bucket, s / sqrt(sum(s * s) OVER (PARTITION BY doc_id)) AS weight
FROM (SELECT doc_id, bucket, s::DOUBLE AS s FROM ({_BUCKET_SUMS_SQL}) WHERE s <> 0)
"""

HASHED_TFIDF_VECTORS_SQL = f"""
WITH v AS (SELECT doc_id, bucket, abs(s)::DOUBLE AS v FROM ({_BUCKET_SUMS_SQL}) WHERE s <> 0),
bdf AS (SELECT bucket, count(*) AS df FROM v GROUP BY bucket),
w AS (SELECT v.doc_id, v.bucket, v.v * (ln((1.0 + (SELECT count(*) FROM corpus_docs)) / (1.0 + bdf.df)) + 1.0) AS w
      FROM v JOIN bdf ON bdf.bucket = v.bucket)
SELECT doc_id, bucket, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
"""


# --- jobs ---------------------------------------------------------------------------------

TOKENIZE_DOCUMENTS_SQL = f"SELECT doc_id, {TOKENS_SQL} AS tokens FROM corpus_docs"
CONTENT_TOKENS_QUERY_SQL = f"SELECT doc_id, {CONTENT_TOKENS_SQL} AS tokens FROM corpus_docs"


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's lower-cased word tokens, in order."""
    return T.tokenize(corpus(spark, tables_dir, ["doc_id", "text"]))


def content_tokens(spark: SparkSession, tables_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Every post's tokens without stop words, in order with repeats."""
    return T.content_tokens(corpus(spark, tables_dir, ["doc_id", "text"]), stop_words)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-stop-word term in each post."""
    return features(spark, tables_dir).counts


def corpus_vocabulary(spark: SparkSession, tables_dir: str, max_features: int = T.DEFAULT_MAX_FEATURES) -> DataFrame:
    """The clustering vocabulary with its document frequencies and totals."""
    feats = features(spark, tables_dir)
    feats.max_features = max_features
    return feats.vocab


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed IDF of every vocabulary term."""
    return features(spark, tables_dir).idf.select("term", "df", "idf")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF vectors of the posts over the vocabulary."""
    return features(spark, tables_dir).weights().select("doc_id", "term", "weight")


def normalized_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length vocabulary count vectors, without IDF."""
    return features(spark, tables_dir).weights(use_idf=False).select("doc_id", "term", "weight")


def hashed_tfidf_vectors(spark: SparkSession, tables_dir: str, n_features: int = T.DEFAULT_N_FEATURES) -> DataFrame:
    """Unit-length hashed TF-IDF vectors (absolute signed bucket sums x IDF)."""
    feats = features(spark, tables_dir)
    return T.hashed_tfidf(feats.counts, feats.n_docs, n_features)


def signed_hashed_tf(spark: SparkSession, tables_dir: str, n_features: int = T.DEFAULT_N_FEATURES) -> DataFrame:
    """Unit-length signed hashed term frequencies."""
    return T.hashed_tf(features(spark, tables_dir).counts, n_features)


FEATURE_SHAPE_SQL = f"""
SELECT 'vocabulary' AS mode, (SELECT count(*) FROM corpus_docs) AS n_samples,
       (SELECT count(*) FROM ({CORPUS_VOCABULARY_SQL})) AS n_features
UNION ALL
SELECT 'hashing', (SELECT count(*) FROM corpus_docs), 10000::BIGINT
"""


def feature_shape(spark: SparkSession, tables_dir: str, n_features: int = T.DEFAULT_N_FEATURES) -> DataFrame:
    """Samples and features of the vocabulary and hashing spaces, one row per mode."""
    feats = features(spark, tables_dir)
    n_vocab = feats.vocab.select(F.count(F.lit(1))).scalar()
    base = feats.docs.agg(F.count(F.lit(1)).alias("n_samples"))
    vocab_row = base.select(F.lit("vocabulary").alias("mode"), "n_samples", n_vocab.cast("long").alias("n_features"))
    hash_row = base.select(F.lit("hashing").alias("mode"), "n_samples", F.lit(n_features).cast("long").alias("n_features"))
    return vocab_row.unionByName(hash_row)


CORPUS_SUMMARY_SQL = f"""
SELECT count(*) AS n_docs, count(DISTINCT label) AS n_labels,
       count(*) FILTER (WHERE label IS NULL) AS n_unlabelled,
       count(*) FILTER (WHERE len({TOKENS_SQL}) = 0) AS n_without_tokens
FROM corpus_docs
"""


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, labels (the default cluster count), unlabelled posts and posts without tokens."""
    docs = corpus(spark, tables_dir, ["doc_id", "label", "text"])
    no_tokens = F.size(T.tokens(F.col("text"))) == 0
    return docs.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("label").alias("n_labels"),
        F.count_if(F.col("label").isNull()).alias("n_unlabelled"),
        F.count_if(no_tokens).alias("n_without_tokens"),
    )


SELECT_CATEGORIES_SQL = (
    "SELECT doc_id, label, text FROM corpus_docs WHERE label IN ("
    + ", ".join(f"'{c}'" for c in DEFAULT_CATEGORIES)
    + ")"
)


def select_posts(docs: DataFrame, labels: list[str] | None = DEFAULT_CATEGORIES) -> DataFrame:
    """Posts whose label is listed exactly, or every labelled post when ``labels`` is None."""
    if labels is None:
        return docs.where(F.col("label").isNotNull())
    return docs.where(F.col("label").isin(list(labels)))


def select_categories(spark: SparkSession, tables_dir: str,
                      labels: list[str] | None = DEFAULT_CATEGORIES) -> DataFrame:
    """The posts of the listed categories (all labelled posts when None)."""
    return select_posts(corpus(spark, tables_dir, ["doc_id", "label", "text"]), labels)


SAMPLE_DOCUMENTS_SQL = """
SELECT doc_id, sample_rank::INTEGER AS sample_rank FROM (
  SELECT doc_id, row_number() OVER (
    ORDER BY ('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::UBIGINT, doc_id) AS sample_rank
  FROM corpus_docs)
WHERE sample_rank <= 1000
"""


def sample_documents(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` posts in seeded-hash order."""
    return sample_docs(corpus(spark, tables_dir, ["doc_id"]), n, seed)


LABEL_SOURCE_CONTINGENCY_SQL = """
SELECT label, source, count(*) AS n_docs FROM corpus_docs WHERE label IS NOT NULL GROUP BY label, source
"""


def label_source_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (label, source) pair."""
    docs = corpus(spark, tables_dir, ["label", "source"]).where(F.col("label").isNotNull())
    return M.contingency(docs, "label", "source").withColumnRenamed("n", "n_docs")


LABEL_SOURCE_AGREEMENT_SQL = f"""
WITH c AS ({LABEL_SOURCE_CONTINGENCY_SQL}),
n AS (SELECT sum(n_docs)::DOUBLE AS n FROM c),
a AS (SELECT label, sum(n_docs)::DOUBLE AS nc FROM c GROUP BY label),
b AS (SELECT source, sum(n_docs)::DOUBLE AS nk FROM c GROUP BY source),
hs AS (SELECT (SELECT -sum(nc / n * ln(nc / n)) FROM a, n) AS h_class,
              (SELECT -sum(nk / n * ln(nk / n)) FROM b, n) AS h_cluster,
              (SELECT sum(c.n_docs / n * ln(n * c.n_docs / (a.nc * b.nk)))
                 FROM c JOIN a ON a.label = c.label JOIN b ON b.source = c.source, n) AS mi),
sc AS (SELECT CASE WHEN h_class = 0 THEN 1.0 ELSE mi / h_class END AS h,
              CASE WHEN h_cluster = 0 THEN 1.0 ELSE mi / h_cluster END AS k FROM hs),
pr AS (SELECT (SELECT sum(n_docs::DOUBLE * (n_docs - 1) / 2) FROM c) AS s,
              (SELECT sum(nc * (nc - 1) / 2) FROM a) AS sa,
              (SELECT sum(nk * (nk - 1) / 2) FROM b) AS sb,
              (SELECT n * (n - 1) / 2 FROM n) AS np)
SELECT h AS homogeneity, k AS completeness,
       CASE WHEN h + k = 0 THEN 0.0 ELSE 2 * h * k / (h + k) END AS v_measure,
       CASE WHEN (sa + sb) / 2 - sa * sb / np = 0 THEN 1.0
            ELSE (s - sa * sb / np) / ((sa + sb) / 2 - sa * sb / np) END AS adjusted_rand
FROM sc, pr
"""


def label_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each post's list source agrees with its category (labels as classes)."""
    table = label_source_contingency(spark, tables_dir)
    return M.agreement_scores(table, "label", "source", "n_docs")


LABEL_TOP_TERMS_SQL = f"""
WITH v AS ({TFIDF_VECTORS_SQL}),
lab AS (SELECT label, count(*) AS n FROM corpus_docs WHERE label IS NOT NULL GROUP BY label),
m AS (SELECT d.label, v.term, sum(v.weight) / any_value(lab.n) AS mean_weight
      FROM v JOIN corpus_docs d ON d.doc_id = v.doc_id JOIN lab ON lab.label = d.label
      GROUP BY d.label, v.term),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(mean_weight, 12) DESC, term) AS position
      FROM m WHERE mean_weight > 0)
SELECT label, position::INTEGER AS position, term, mean_weight FROM r WHERE position <= 10
"""


def top_terms(weights: DataFrame, groups: DataFrame, group_col: str, n: int = 10,
              term_col: str = "term", id_col: str = "doc_id") -> DataFrame:
    """The ``n`` heaviest terms of each group's mean vector: ``group, position, term, mean_weight``.

    ``groups`` maps every member (``id_col``) to its group, members without terms included,
    so the mean divides by the whole group size.
    """
    from pyspark.sql import Window

    sizes = groups.groupBy(group_col).agg(F.count(F.lit(1)).alias("_members"))
    sums = (
        weights.join(groups, id_col)
        .groupBy(group_col, term_col)
        .agg(F.sum("weight").alias("_sum"))
        .join(F.broadcast(sizes), group_col)
        .select(group_col, term_col, (F.col("_sum") / F.col("_members")).alias("mean_weight"))
        .where(F.col("mean_weight") > 0)
    )
    order = Window.partitionBy(group_col).orderBy(F.desc(F.round("mean_weight", 12)), F.asc(term_col))
    ranked = sums.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= n).select(group_col, "position", term_col, "mean_weight")


def label_top_terms(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each label's mean TF-IDF vector."""
    docs = corpus(spark, tables_dir, ["doc_id", "label", "text"])
    feats = CorpusFeatures(docs.select("doc_id", "text"))
    labels = docs.where(F.col("label").isNotNull()).select("doc_id", "label")
    return top_terms(feats.weights(), labels, "label", n)


PAIR_TFIDF_SIMILARITY_SQL = f"""
WITH t AS (
  SELECT pair_id, 0 AS side, unnest(regexp_extract_all(lower(text_a), '{TOKEN_PATTERN}')) AS term FROM text_pairs
  UNION ALL
  SELECT pair_id, 1 AS side, unnest(regexp_extract_all(lower(text_b), '{TOKEN_PATTERN}')) AS term FROM text_pairs),
c AS (SELECT pair_id, term, count(*) FILTER (WHERE side = 0) AS ca, count(*) FILTER (WHERE side = 1) AS cb
      FROM t GROUP BY pair_id, term),
w AS (SELECT pair_id, ca * CASE WHEN ca > 0 AND cb > 0 THEN 1.0 ELSE 1.0 + ln(1.5) END AS wa,
             cb * CASE WHEN ca > 0 AND cb > 0 THEN 1.0 ELSE 1.0 + ln(1.5) END AS wb FROM c),
s AS (SELECT pair_id, sum(wa * wb) AS dot, sum(wa * wa) AS aa, sum(wb * wb) AS bb FROM w GROUP BY pair_id)
SELECT p.pair_id, CASE WHEN s.aa > 0 AND s.bb > 0 THEN least(1.0, s.dot / sqrt(s.aa * s.bb)) ELSE 0.0 END AS cosine
FROM text_pairs p LEFT JOIN s ON s.pair_id = p.pair_id
"""


def pair_tfidf_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of the two texts of every pair, with IDF fitted on the pair."""
    pairs = read_table(spark, tables_dir, "text_pairs", ["pair_id", "text_a", "text_b"])
    return T.pair_cosine(pairs)


SIMILAR_DOCUMENT_PAIRS_SQL = f"""
WITH v AS ({TFIDF_VECTORS_SQL})
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, least(1.0, sum(a.weight * b.weight)) AS cosine
FROM v a JOIN v b ON a.term = b.term AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id HAVING sum(a.weight * b.weight) >= 0.8
"""


def similar_document_pairs(spark: SparkSession, tables_dir: str, min_cosine: float = 0.8) -> DataFrame:
    """Every pair of posts with TF-IDF cosine at least ``min_cosine`` (exact)."""
    feats = features(spark, tables_dir)
    return similar_pairs(materialize(feats.weights().select("doc_id", "term", "weight")), feats.vocab, min_cosine)
