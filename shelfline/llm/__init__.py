"""Operators that turn a table of documents into training data for language models.

Every operator reads ``doc_id`` and ``text`` (some also ``source``) and ignores all other columns,
regardless of name. Null text is treated as empty, a null ``doc_id`` is a valid id that sorts last,
and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
