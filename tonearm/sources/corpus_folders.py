"""Corpora stored as one folder per category holding one text file per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BYTES_PER_TASK = 32 * 2**20


def read_label_folders(spark: SparkSession, root: str, min_partitions: int | None = None) -> DataFrame:
    """``doc_id, label, text``: the id from the file name, the label from its folder, and
    the whole file decoded as UTF-8 (line breaks and white space kept).

    Whole-file records keep empty posts, which the file-based DataFrame sources skip
    (they do not list zero-length files). Unless told otherwise, Spark would read all files in two tasks; here every core
    takes part, and no task reads much more than ``BYTES_PER_TASK``.
    """
    if min_partitions is None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
        min_partitions = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    files = spark.sparkContext.wholeTextFiles(f"{root.rstrip('/')}/*/*", min_partitions)
    frame = spark.createDataFrame(files, "path string, text string")
    parts = F.split(F.col("path"), "/")
    name = F.url_decode(F.element_at(parts, -1))
    folder = F.url_decode(F.element_at(parts, -2))
    return frame.select(
        F.regexp_extract(name, r"^(\d+)", 1).cast("long").alias("doc_id"),
        folder.alias("label"),
        "text",
    )
