"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. See README.md in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
