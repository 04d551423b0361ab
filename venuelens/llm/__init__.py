"""Operators that prepare document collections for language-model training.

Functions of this package travel to executors with the tasks that call them,
so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
