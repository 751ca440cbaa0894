"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with the columns `doc_id` (an integer) and `text`. Spark partitions and shuffles the data;
each task processes its text as NumPy arrays, in batches of bounded size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
