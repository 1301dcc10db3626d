"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Operators that add columns or filter rows pass
all other columns through unchanged, except that an added column overwrites an existing one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
