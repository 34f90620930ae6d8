"""Operators that prepare text, embeddings and conversations for training language models.

Inputs are DataFrames with fixed column names (``doc_id`` and ``text``, ``vec_id`` and
``embedding``, ...). Each operator selects the columns it needs, so extra columns never interfere.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
