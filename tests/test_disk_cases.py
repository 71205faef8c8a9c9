"""Long jobs leave neither shuffle files nor a queue of small Spark jobs behind."""

import numpy as np
from pyspark.sql import functions as F
from tonearm.operators import kmeans as KM
from tonearm.session import work_table


def shuffles(spark) -> set[str]:
    """The shuffles with files on this machine's disk."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


def test_written_table_leaves_no_shuffle_files(spark):
    before = shuffles(spark)
    rows = spark.range(5000).groupBy((F.col("id") % 700).alias("k")).agg(F.count("*").alias("n"))
    assert work_table(rows, "test").agg(F.sum("n")).first()[0] == 5000
    assert len(shuffles(spark) - before) <= 1  # that of the sum just read


def test_many_minibatches_take_few_jobs(spark):
    ids = spark.range(600).withColumnRenamed("id", "doc_id")
    weights = ids.selectExpr("doc_id", "cast(doc_id % 2 as int) feature", "1.0D weight")
    spark.sparkContext.setJobGroup("minibatches", "")
    assigned, centres = KM.minibatch_kmeans(weights, ids, 2, 2, batch_size=5, init_size=50)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("minibatches"))
    assert jobs < 120
    assert np.allclose(sorted(centres.tolist()), [[0, 1], [1, 0]])
    assert assigned.where("distance < 1e-6").count() == 600
