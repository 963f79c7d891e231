"""Preparation of text corpora for language models: filtering, deduplication, tokens, packing.

Every operator takes and returns DataFrames.  Where an operator needs Python,
Spark still partitions and shuffles the rows and the Python works on the Arrow
batches of one task.  The package's code travels with the tasks, so executors
only need the third-party libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
