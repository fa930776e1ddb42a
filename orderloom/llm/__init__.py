"""Text corpus preparation for language model training: cleaning, filtering, deduplication, tokenization and packing.

Operators that add columns preserve all input rows and columns, but overwrite any input column that
has the same name as an output column. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
