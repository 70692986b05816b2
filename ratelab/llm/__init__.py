"""Operators that prepare text corpora for training language models.

Each module holds one operator over ordinary DataFrames. Spark reads, partitions
and shuffles the data; numpy and tokenizer libraries work on the batches that a
task is given.
"""

import sys

from pyspark import cloudpickle

# Python workers may not have this package on their path: ship its functions with
# the jobs that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
