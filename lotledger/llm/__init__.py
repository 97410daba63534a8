"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Neither has to be unique or non-null.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
