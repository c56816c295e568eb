"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Provider data can arrive days late and be redelivered indefinitely, so no job drops rows with a watermark, and results
are independent of micro-batch boundaries. Jobs keep their state in Spark's state store, where each batch accesses
only its own keys, and write only changed rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
