"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not depend on this package. Its task functions are pickled by value
and shipped with each job, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
