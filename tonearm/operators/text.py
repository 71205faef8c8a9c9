"""Text features as long tables: tokens, term counts, vocabulary, IDF and TF-IDF weights.

Documents stay in long form (``doc_id, term, value``) so every step is a join or an
aggregation that Spark partitions by document or by term. Sparse vectors are only built
at the MLlib boundary (see ``tonearm.operators.vectors``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.keys import TWO_POW_31, md5_prefix32
from tonearm.functions.text import ENGLISH_STOP_WORDS, tokens, without_words

DEFAULT_N_FEATURES = 10000
DEFAULT_MAX_FEATURES = 10000


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, tokens``: lower-cased word runs of two or more characters, in order."""
    return docs.select(id_col, tokens(F.col(text_col)).alias("tokens"))


def content_tokens(docs: DataFrame, stop_words: list[str] | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens with every stop word removed; order and repeats of the rest are kept."""
    words = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    return docs.select(id_col, without_words(tokens(F.col(text_col)), words).alias("tokens"))


def spread_by_id(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Hash-partition a small document scan over all cores before tokenising.

    A few megabytes of text can arrive as a single scan split although tokenising it is
    CPU-heavy. When the scan has fewer partitions than the cluster has cores, documents
    are spread by id, which also lets the per-document aggregations and windows that
    follow run without another shuffle. Large scans keep their own partitioning.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < cores:
        return docs.repartition(cores, id_col)
    return docs


def term_counts(token_lists: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, term, count`` from ``doc_id, tokens``; documents without tokens have no rows.

    Each document's tokens sit in one partition, so the map-side partial aggregation
    already produces its final counts and only distinct terms per document are shuffled.
    ``explode_outer`` plus a null filter keeps the optimizer from adding a
    ``size(tokens) > 0`` predicate, which would tokenise every document twice.
    """
    exploded = token_lists.select(id_col, F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull())
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``term, df, total`` over a term-count table."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").cast("long").alias("total")
    )


def vocabulary(counts: DataFrame, n_docs: Column, min_df: int = 2, max_df: float = 0.5,
               max_features: int | None = DEFAULT_MAX_FEATURES) -> DataFrame:
    """``term, term_index, df, total``: terms in ``min_df``..``max_df * n`` documents, the
    ``max_features`` with the largest total count (ties by term), indexed alphabetically.

    The cut is a distributed top-k; numbering then runs over at most ``max_features``
    rows, so the unkeyed window is bounded by the cap.
    """
    stats = document_frequencies(counts).where(
        (F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs)
    )
    if max_features is not None:
        stats = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    index = (F.row_number().over(Window.orderBy("term")) - 1).cast("int")
    return stats.select("term", index.alias("term_index"), "df", "total")


def smoothed_idf(df: Column, n_docs: Column) -> Column:
    """ln((1 + n) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def idf_weights(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """``term, term_index, df, idf`` for the vocabulary."""
    return vocab.select("term", "term_index", "df", smoothed_idf(F.col("df"), n_docs).alias("idf"))


def l2_normalize(weights: DataFrame, value_col: str = "weight", id_col: str = "doc_id") -> DataFrame:
    """Scale each document's values to unit Euclidean length (all-zero documents have no rows)."""
    norm = F.sqrt(F.sum(F.col(value_col) * F.col(value_col)).over(Window.partitionBy(id_col)))
    return weights.withColumn(value_col, F.col(value_col) / norm)


def vocabulary_weights(counts: DataFrame, vocab_idf: DataFrame, use_idf: bool = True) -> DataFrame:
    """``doc_id, term, term_index, weight``: count (x idf), unit length per document.

    The vocabulary is capped at ``max_features`` rows, so broadcasting it is bounded.
    """
    joined = counts.join(F.broadcast(vocab_idf.select("term", "term_index", "idf")), "term")
    raw = F.col("count") * F.col("idf") if use_idf else F.col("count").cast("double")
    weights = joined.select("doc_id", "term", "term_index", raw.alias("weight"))
    return l2_normalize(weights)


def term_hash_columns(term: Column, n_features: int) -> tuple[Column, Column]:
    """(bucket, sign) of a term: bucket = h mod n_features, sign = +1 when h < 2^31."""
    h = md5_prefix32(term)
    bucket = (h % F.lit(n_features)).cast("int")
    sign = F.when(h < F.lit(TWO_POW_31), F.lit(1)).otherwise(F.lit(-1))
    return bucket, sign


def signed_bucket_sums(counts: DataFrame, n_features: int = DEFAULT_N_FEATURES) -> DataFrame:
    """``doc_id, bucket, value``: sum of sign x count per bucket; zero sums dropped.

    Terms are hashed inline on every row: a join with a table of hashed terms would
    send all rows of a frequent term to one task.
    """
    bucket, sign = term_hash_columns(F.col("term"), n_features)
    sums = (
        counts.select("doc_id", bucket.alias("bucket"), (sign * F.col("count")).alias("_v"))
        .groupBy("doc_id", "bucket")
        .agg(F.sum("_v").alias("value"))
    )
    return sums.where(F.col("value") != 0)


def hashed_tf(counts: DataFrame, n_features: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Signed hashed term frequencies scaled to unit length: ``doc_id, bucket, weight``."""
    sums = signed_bucket_sums(counts, n_features).select(
        "doc_id", "bucket", F.col("value").cast("double").alias("weight")
    )
    return l2_normalize(sums)


def hashed_tfidf(counts: DataFrame, n_docs: Column, n_features: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Absolute hashed sums x smoothed idf over buckets, unit length: ``doc_id, bucket, weight``."""
    sums = signed_bucket_sums(counts, n_features).select(
        "doc_id", "bucket", F.abs("value").cast("double").alias("value")
    )
    bucket_df = sums.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    weighted = sums.join(F.broadcast(bucket_df), "bucket").select(  # at most n_features rows
        "doc_id", "bucket", (F.col("value") * smoothed_idf(F.col("df"), n_docs)).alias("weight")
    )
    return l2_normalize(weighted)


def pair_cosine(pairs: DataFrame, id_col: str = "pair_id", a_col: str = "text_a", b_col: str = "text_b") -> DataFrame:
    """Cosine similarity of two texts with IDF fitted on that pair alone.

    A term in both texts has idf 1, a term in one has idf 1 + ln 1.5 (the smoothed idf
    with n = 2). Either side without tokens gives 0.
    """
    side_tokens = pairs.select(
        id_col,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), tokens(F.col(a_col)).alias("tokens")),
                F.struct(F.lit(1).alias("side"), tokens(F.col(b_col)).alias("tokens")),
            )
        ).alias("s"),
    ).select(id_col, "s.side", F.explode("s.tokens").alias("term"))
    per_term = side_tokens.groupBy(id_col, "term").agg(
        F.count_if(F.col("side") == 0).alias("ca"), F.count_if(F.col("side") == 1).alias("cb")
    )
    idf = F.when((F.col("ca") > 0) & (F.col("cb") > 0), F.lit(1.0)).otherwise(F.lit(1.0) + F.log(F.lit(1.5)))
    weighted = per_term.select(id_col, (F.col("ca") * idf).alias("wa"), (F.col("cb") * idf).alias("wb"))
    sums = weighted.groupBy(id_col).agg(
        F.sum(F.col("wa") * F.col("wb")).alias("dot"),
        F.sum(F.col("wa") * F.col("wa")).alias("aa"),
        F.sum(F.col("wb") * F.col("wb")).alias("bb"),
    )
    cosine = F.when(
        (F.col("aa") > 0) & (F.col("bb") > 0),
        F.least(F.lit(1.0), F.col("dot") / F.sqrt(F.col("aa") * F.col("bb"))),
    ).otherwise(F.lit(0.0))
    scored = sums.select(id_col, cosine.alias("cosine"))
    return pairs.select(id_col).join(scored, id_col, "left").select(
        id_col, F.coalesce(F.col("cosine"), F.lit(0.0)).alias("cosine")
    )
