"""tonearm: listening-data recommendation, text clustering and story-feed cleaning on Spark.

Every public function takes and returns Spark DataFrames (or writes them), so the
work is planned by Catalyst and runs on the executors. The package layout:

* ``sources``   readers and writers for the raw formats (delimited listening lines,
                legacy tuple text, ``<SEP>`` catalogues, story-search JSON, label folders,
                factor models).
* ``functions`` column expressions (key hashing, tokenising, title cleaning, local time).
* ``operators`` DataFrame-to-DataFrame steps (dense ids, feedback, splits, TF-IDF,
                k-means, cluster scores, top-N recommendation, story paging).
* ``plans``     complete jobs over a folder of tables, one function per job.
* ``streaming`` Structured Streaming versions of the ingest and story jobs.
"""

__version__ = "0.1.0"
