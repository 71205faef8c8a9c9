"""Shuffling a corpus larger than memory into shards of equal row counts.

A two-pass external shuffle. The first pass scatters rows uniformly, by a seeded hash, into
buckets that fit in a task's memory. The second pass runs a seeded Fisher-Yates shuffle on
each bucket and writes it. The buckets, one after the other, are one uniformly shuffled
stream; it is dealt out to the shards in turn, so their row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.llm.schemas import extended
from tonearm.session import work_path
from tonearm.sources.tables import read_table

BUCKET, PLACE = "_bucket", "_place"
ROWS_PER_BATCH = 2000


def text_bytes(text: str = "text") -> F.Column:
    """UTF-8 bytes of a text column, a null counting as none, plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def placed(schema: T.StructType) -> T.StructType:
    """The schema of the written buckets."""
    return extended(schema, **{BUCKET: T.IntegerType(), PLACE: T.LongType()})


def write_shuffled_buckets(docs: DataFrame, folder: str, buckets: int, seed: int) -> None:
    """Scatter rows into ``buckets`` and write each in a random order, with ``_bucket`` and ``_place``."""

    def shuffle(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        bucket = TaskContext.get().partitionId()
        order = np.random.default_rng([seed, bucket]).permutation(rows.num_rows)  # a Fisher-Yates shuffle
        for at in range(0, len(order), ROWS_PER_BATCH):
            part = rows.take(pa.array(order[at:at + ROWS_PER_BATCH]))
            places = pa.array(range(at, at + part.num_rows), pa.int64())
            part = part.append_column(BUCKET, pa.array([bucket] * part.num_rows, pa.int32()))
            yield from part.append_column(PLACE, places).combine_chunks().to_batches()

    content = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    # sorted first, so that a task that runs again shuffles the same rows from the same order
    (docs.repartition(buckets, content).sortWithinPartitions(content)
     .mapInArrow(shuffle, placed(docs.schema)).write.parquet(folder))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 42, bucket_bytes: int = 48 << 20) -> DataFrame:
    """All rows and columns of ``docs``, with their ``shard`` and gapless ``slot`` in it.

    The shuffled rows are written under the session's shared work folder; the result reads
    them. Null texts, empty texts and repeated rows are rows like any other. An empty table
    gives an empty result. Columns called ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    folder = work_path(spark, "shuffled", unique=True)
    write_shuffled_buckets(docs, folder, buckets=-(-total // bucket_bytes) or 1, seed=seed)
    written = spark.read.schema(placed(docs.schema)).parquet(folder)
    # one row a bucket: the running count needs no key
    counts = written.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(BUCKET, (F.sum("_rows").over(Window.orderBy(BUCKET)) - F.col("_rows")).alias("_before"))
    position = F.col("_before") + F.col(PLACE)
    # broadcast, so the texts aren't shuffled again: a row of a few bytes for each bucket_bytes of text
    return (written.join(F.broadcast(before), BUCKET)
            .select(*[F.col(f"`{c}`") for c in docs.columns],
                    (position % shards).cast("int").alias("shard"),
                    F.floor(position / shards).alias("slot")))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards; a row tells a document's place and checksum."""
    shuffled = shuffle_into_shards(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shards=8)
    return shuffled.select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"))
