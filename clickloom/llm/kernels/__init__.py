"""Executor-side Python kernels for the corpus operators.

These modules are pickled by value, so executors need their third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
