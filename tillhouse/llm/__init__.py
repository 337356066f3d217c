"""Text and embedding preprocessing for language model training.

This package is pickled by value and shipped with each job, so executors need its third-party
dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
