"""Data mining for tabletop-game catalogues on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
