"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and shard.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only the columns they need, so extra columns never collide with internal ones. Empty input produces
empty output. Each operator documents how it handles nulls, empty texts and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
