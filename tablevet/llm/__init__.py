"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, a null or duplicate ``doc_id`` gets no special handling,
empty input produces empty output, and an output column replaces an input column of the same name.

Nothing else in tablevet depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need tablevet installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
