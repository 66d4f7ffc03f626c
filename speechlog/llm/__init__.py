"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this subpackage. Its task code is pickled by value, so
executors need dependencies such as NumPy and PyArrow, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
