"""Mixing sources to target weights.

Each source has a target number of words. The mix is cut into equal blocks of words, small
beside even the smallest target, and Sainte-Lague apportionment hands the blocks to the sources
one by one, always to the highest quotient. A source is spread over shards by a hash of its
documents, as many as its size asks for, and its quota is split by their words to the last word,
so small sources keep their share however large the others are. A shard's documents then line up
in a seeded order and its quota is filled from the front: whole passes first, then the words that
come first in that order. A document at the end of the quota is taken in part.

A shard's line is cut into parts of about equal size. A task lines up one part, knowing how many
words lie before it; so neither a large source nor a large shard is ever held by one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> F.Column:
    """Words of a text column, parted by ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most_passes: float) -> list[float]:
    """Words wanted of each source: ``share`` times all words, split by weight, none above
    ``most_passes`` times its size; what a full source can't give is shared out again."""
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each > most_passes * sizes[i]]
        for i in full or open_:
            targets[i] = most_passes * sizes[i] if full else weights[i] * each
            left -= targets[i]
        given = set(full or open_)
        open_ = [i for i in open_ if i not in given]
    return targets


def sainte_lague(claims: Sequence[float], blocks: int) -> list[int]:
    """Blocks for each claim by the highest quotients claim / (2 * quota + 1), ties to the first."""
    if not sum(claims):
        return [0] * len(claims)
    sizes = np.array(claims, float)
    low, high = 0.0, 2 * sum(claims) / max(blocks, 1) + 2 * max(claims)
    for _ in range(200):  # the least divisor whose rounded quotas don't exceed the blocks
        middle = (low + high) / 2
        fits = middle and np.floor(sizes / middle + 0.5).sum() <= blocks
        low, high = (low, middle) if fits else (middle, high)
    quotas = np.floor(sizes / high + 0.5).astype(int).tolist()
    queue = [(-c / (2 * q + 1), i) for i, (c, q) in enumerate(zip(claims, quotas, strict=True)) if c]
    heapq.heapify(queue)
    for _ in range(blocks - sum(quotas)):
        i = queue[0][1]
        quotas[i] += 1
        heapq.heapreplace(queue, (-claims[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_passes: int = 2,
                blocks: int = 1 << 20, words_per_shard: int = 1_000_000, most_shards: int = 1024,
                seed: int = 42) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words); all columns stay, and
    ``source_size``, ``target`` and ``taken`` are added or replaced. ``taken`` counts repeats:
    a document's first words come once more than its last ones where a quota ends inside it.
    Sources take the weights in code-point order, a null source last, repeating them as
    needed. Documents without words take no part (``taken`` is 0); an empty table gives an
    empty result. There are at least ``blocks`` blocks, and more where the smallest target is
    under a hundred of them. The driver holds one row for each source; shards that grow beyond
    ``words_per_shard`` are lined up in more parts.
    """
    docs = docs.drop("source_size", "target", "taken")
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), "doc_id")
    found = docs.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row.words for row in found]
    targets = mix_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most_passes)

    smallest = min((t for t in targets if t), default=0)
    block = max(1, min(round(share * sum(sizes) / blocks), int(smallest / 100)))
    plan, spread = [], []
    for row, target, quota in zip(found, targets, sainte_lague(targets, round(sum(targets) / block)), strict=True):
        passes, rest = divmod(min(quota * block, most_passes * row.words), max(row.words, 1))
        plan.append((row.source, row.words, float(target), passes, rest))
        if row.words >= words_per_shard:
            shards = min(most_shards, 1 << (row.words // words_per_shard).bit_length())
            spread.append((row.source, shards, 1 << (row.words // (shards * words_per_shard)).bit_length()))
    plan = spark.createDataFrame(plan, "_source string, source_size long, target double, _passes long, _rest long")
    spread = spark.createDataFrame(spread, "_large string, _shards long, _parts long")

    docs = (docs.join(F.broadcast(spread), F.col("source").eqNullSafe(F.col("_large")), "left")
            .withColumn("_of", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.coalesce("_shards", F.lit(1))))
            .withColumn("_part", F.floor(place * (F.coalesce("_parts", F.lit(1)) / 2.0 ** 64)))
            .drop(*spread.columns))
    shard = Window.partitionBy("source", "_of")
    lines = (docs.groupBy("source", "_of", "_part").agg(F.sum("size").alias("_sum"))
             .select(F.col("source").alias("_from"), F.col("_of").alias("_in"), F.col("_part").alias("_at"),
                     (F.sum("_sum").over(shard.orderBy("_part")) - F.col("_sum")).alias("_earlier"),
                     F.sum("_sum").over(shard).alias("_words"),
                     F.sum("_sum").over(Window.partitionBy("source").orderBy("_of")).alias("_until"))  # whole shards
             .join(plan, F.col("_from").eqNullSafe(F.col("_source"))))
    up_to, before_it = (F.expr(f"cast(_rest as decimal(19)) * cast({words} as decimal(19)) div greatest(source_size, 1)")
                        for words in ("_until", "_until - _words"))
    lines = lines.select("_from", "_in", "_at", "source_size", "target", "_passes", (up_to - before_it - F.col("_earlier")).alias("_left"))

    before = F.sum("size").over(Window.partitionBy("source", "_of", "_part").orderBy(place, "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.least(F.greatest(F.col("_left") - F.col("_before"), F.lit(0)), F.col("size"))
    same_line = F.col("source").eqNullSafe(F.col("_from")) & (F.col("_of") == F.col("_in")) & (F.col("_part") == F.col("_at"))
    return (docs.withColumn("_before", before).join(lines, same_line)
            .withColumn("taken", (F.col("_passes") * F.col("size") + part).cast("long"))
            .drop("_of", "_part", "_before", "_from", "_in", "_at", "_passes", "_left"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` as often as the mix takes them, the last pass cut to its words."""
    whole = F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    left = F.col("taken") - whole * F.col("size")
    words = F.concat(F.array_repeat(F.col("size"), whole), F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<bigint>")))
    first_words = F.concat_ws("", F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)),
                                          F.lit(1), F.col("_take").cast("int")))
    return (mixed.withColumn("_take", F.explode(words))
            .withColumn("text", F.when(F.col("_take") < F.col("size"), first_words).otherwise(F.col("text")))
            .drop("_take"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    return mix_sources(docs.select("doc_id", "source", word_count().alias("size"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
