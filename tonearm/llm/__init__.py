"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator: a function on DataFrames with a general interface, and a
thin query function taking ``(spark, tables_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
