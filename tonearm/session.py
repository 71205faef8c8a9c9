"""Session helpers: a tuned local session and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting points at shared
storage; only when it is unset (a laptop, a unit test) is a private folder created.
"""

from __future__ import annotations

import gc
import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoint files of DataFrames that are no longer referenced are removed by Spark
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tonearm") -> SparkSession:
    """A local session with adaptive execution on, for tests, benchmarks and notebooks."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", os.environ.get("TONEARM_DRIVER_MEMORY", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    report_to_stderr()
    return spark


def report_to_stderr() -> None:
    """Show the jobs' reports (counts, scores, top terms) on stderr at INFO level."""
    log = logging.getLogger("tonearm")
    if not log.handlers:
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(name)s: %(message)s"))
        log.addHandler(handler)
        log.setLevel(logging.INFO)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a private temporary folder; on a cluster the setting must name
    shared storage, because executors write and read checkpoints there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage for checkpoints and work tables")
        configured = tempfile.mkdtemp(prefix="tonearm-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared work folder; ``unique`` appends a fresh run id."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    pieces = [base, "tonearm", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint to the shared checkpoint folder.

    Used where a plan contains a sampled or non-deterministic step (range bounds,
    partition-position ids) that must not be recomputed differently after an executor
    is lost.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    # persisted first, so the checkpoint write reads the computed rows instead of
    # recomputing the plan a second time
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a query go as soon as the query has ended.

    Otherwise they stay on the executors' disks until the driver's JVM happens to collect its garbage. For
    queries whose result is written or small: running the same DataFrame again repeats its shuffles.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files and cached blocks removed of everything that is no longer referenced.

    Spark notices unreferenced ones when the driver's JVM collects its garbage, which on a driver with little to do
    is long after the executors' disks have filled.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_table(df: DataFrame, name: str) -> DataFrame:
    """The rows, computed once, written as a Parquet table of the work folder and read from there.

    As :func:`materialize`, it fixes sampled and non-deterministic steps. It takes less disk, as columns are
    compressed and no shuffle files stay, but later steps can't use how the rows were partitioned.
    """
    path = work_path(df.sparkSession, name, unique=True)
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frame_from_pandas(spark: SparkSession, pdf, schema: str) -> DataFrame:
    """Create a DataFrame from a small driver-side pandas frame through Arrow.

    Used for bounded matrices (centres, projection bases) that are joined by feature
    index; Arrow is switched on for this conversion only.
    """
    key = "spark.sql.execution.arrow.pyspark.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pdf, schema)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
