"""Reading the Parquet tables a job works on, and writing parts of a table exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet file of a table in a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; selecting columns here keeps the scan pruned."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any file system that Spark reads; other failures raise."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_once(rows: DataFrame, path: str) -> None:
    """Write rows as the Parquet folder ``path``, or leave what an earlier run has written there.

    The rows first go to a hidden folder beside it, and one rename makes them visible. So readers never
    meet half a part, and a step that runs again after a failure neither repeats nor replaces rows.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        return
    attempt = f"{path.rstrip('/').rpartition('/')[0]}/_attempts/{uuid.uuid4().hex}"
    rows.write.parquet(attempt)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"could not rename {attempt} to {path}")
