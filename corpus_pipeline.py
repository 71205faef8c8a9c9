"""From raw documents to packed training sequences.

Toxic documents go, then repeated lines, then near-duplicates; what is left is mixed by source
and packed. Each stage takes ``(spark, docs, tables_dir)``; its result is written and read
again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import line_runs, mixing, packing, simhash, toxicity
from tonearm.session import work_path
from tonearm.sources.tables import table_path


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    return toxicity.fit_on_tables(spark, tables_dir).score(docs).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the line runs that earlier documents already have."""
    return _like(docs, line_runs.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.without_near_duplicates(docs, shingle=3, most_bits=2).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _like(docs, mixing.mixed_texts(mixing.mix_sources(docs.withColumn("size", mixing.word_count()))))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; intermediate tables go to the shared work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = work_path(spark, "corpus", unique=True)
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
