"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
