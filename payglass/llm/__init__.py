"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its code is pickled by value with the tasks that use it, so
executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
