"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of word stems is learned from labelled documents: stems that toxic documents use
far more often than clean ones. Each text then becomes a few densities: lexicon words,
lexicon words near a second-person pronoun, capitals, punctuation and obfuscated words.
Spark ML's gradient-boosted trees rank the documents, isotonic regression turns the ranks
into probabilities.

Fitting uses a bounded sample of labelled rows; every text is scored as a whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.session import materialize
from tonearm.sources.tables import read_table

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch tu toi te ton ta tes vous votre vos usted ustedes tú ti tus".split())
#: Characters that stand in for letters.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+(?:[*@$!.\-_]+[^\W_]+)*")
STEM_LENGTHS = (4, 5, 6)
NEAR = 5
FEATURES = ("lexicon_density", "lexicon_words", "near_second_person", "capitals", "punctuation", "obfuscated",
            "obfuscated_lexicon", "second_person", "digits_of_word_count")


def plain_word(word: str) -> str:
    """A lower-case word without stand-ins for letters and without marks between them."""
    plain = word.lower()
    if plain.isalpha():
        return plain
    return re.sub(r"[\W_]", "", plain if plain.isdigit() else plain.translate(STAND_INS))


def stems(word: str) -> set[str]:
    """The word and its beginnings, by which inflected forms meet."""
    return {word, *(word[:n] + "~" for n in STEM_LENGTHS if len(word) > n)}


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The ``FEATURES`` of one text; all zero without words."""
    text = text or ""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    known: dict[str, bool] = {}
    toxic, second, odd = [], [], []
    for at, word in enumerate(words):
        hit = known.get(word)
        if hit is None:
            hit = known[word] = not lexicon.isdisjoint(stems(plain_word(word)))
        if hit:
            toxic.append(at)
        if not word.isalpha() and not word.isdigit():
            odd.append(at)
        elif len(word) < 9 and word.lower() in SECOND_PERSON:
            second.append(at)
    close = {at + step for at in second for step in range(-NEAR, NEAR + 1)}
    count, length = len(words), len(text)
    letters = sum(map(len, words))
    capitals = sum(map(str.isupper, text))
    spaces = text.count(" ") + text.count("\n")
    return [len(toxic) / count, float(len(toxic)), len(close.intersection(toxic)) / count, capitals / length, (length - letters - spaces) / length,
            len(odd) / count, len(set(toxic) & set(odd)) / count, len(second) / count, float(len(str(count)))]


def toxic_rank() -> F.Column:
    """The trees' own estimate, which the calibration maps to a probability."""
    return vector_to_array("probability")[1]


def stem_sets(texts: pd.Series) -> pd.Series:
    """The distinct stems of each text."""
    return pd.Series([sorted(set().union(*(stems(plain_word(w)) for w in set(WORD.findall(text or "")))))
                      for text in texts])


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; without ``trees`` every text scores ``share``, the labels' mean."""

    lexicon: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` and a column ``score`` from 0 to 1 (replaced, if there is one).

        Null and empty texts score as texts without any sign of toxicity; ``score`` depends on
        the text alone, so repeated rows score alike.
        """
        docs = docs.drop("score")
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.share))
        kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                           self.features(text).alias("features"))
        ranked = self.trees.transform(kept).select("_row", toxic_rank().alias("rank"))
        return self.calibration.transform(ranked).select("_row.*", "score")

    def features(self, text: str) -> F.Column:
        lexicon = self.lexicon
        of = F.pandas_udf(lambda texts: pd.Series([text_features(t, lexicon) for t in texts]), "array<double>")
        return array_to_vector(of(text))


def fit_toxicity(labelled: DataFrame, most_rows: int = 20_000, most_stems: int = 5_000, least_documents: int = 5,
                 least_share: float = 0.01, least_lift: float = 20.0, seed: int = 42) -> ToxicityModel:
    """Learn from rows of ``text`` and ``toxic`` (0 or 1).

    About ``most_rows`` rows are used, chosen by a seeded hash of their text. A stem enters the
    lexicon if at least ``least_documents`` and ``least_share`` of the toxic texts hold it and
    its share among them is ``least_lift`` times that among clean texts. Rows without a label are left out. If only
    one label occurs, or none, there is nothing to learn and the model is a constant.
    """
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("label"))
    share = min(1.0, most_rows / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = materialize(labelled.where(drawn))
    clean, toxic = (sample.where(F.col("label") == kind).count() for kind in (0, 1))
    if not clean or not toxic:
        return ToxicityModel(frozenset(), toxic / max(clean + toxic, 1))

    found = F.pandas_udf(stem_sets, "array<string>")
    uses = (sample.dropDuplicates(["text"]).select("label", F.explode(found("text")).alias("stem"))
            .groupBy("stem").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    lift = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    enough = F.col("bad") >= max(least_documents, least_share * toxic)
    lexicon = frozenset(row.stem for row in uses.where(enough & (lift >= least_lift))
                        .orderBy(F.desc("bad"), "stem").limit(most_stems).collect())

    model = ToxicityModel(lexicon, toxic / (clean + toxic))
    rows = materialize(sample.select("label", model.features("text").alias("features")))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=seed).fit(rows)
    ranked = trees.transform(rows).select("label", toxic_rank().alias("rank"))
    curve = IsotonicRegression(featuresCol="rank", predictionCol="score").fit(ranked)
    return ToxicityModel(lexicon, model.share, trees, curve)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all documents, never used to learn from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5 == 0


def fit_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out())
    return fit_toxicity(read_table(spark, tables_dir, "documents", ["doc_id", "text"]).join(labels, "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, as a probability and a verdict."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return fit_on_tables(spark, tables_dir).score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
