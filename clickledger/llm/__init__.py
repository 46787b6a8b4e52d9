"""Corpus preprocessing for LLM training: filtering, deduplication, sanitization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and read only the
columns named in their docstrings. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
