"""Operators that prepare text corpora for training language models.

Functions in this subpackage are pickled by value and shipped to the executors with each job, so
it only needs to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
