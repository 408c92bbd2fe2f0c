"""Operators that prepare a text corpus for language-model training.

Functions that run inside tasks are sent with their code, so executors need
Python, numpy, pyarrow and xxhash, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
