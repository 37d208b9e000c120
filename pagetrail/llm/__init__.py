"""Operators that turn a web crawl into training data for language models.

Each module defines one operator, which takes and returns DataFrames. ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
