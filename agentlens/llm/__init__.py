"""Preparing text corpora for training language models.

Every module holds one operator on DataFrames and one job that runs it on a
folder of Parquet tables (``documents``, ``benchmark``, ``conversations``).
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
