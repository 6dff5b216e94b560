"""Air-quality collection, cleaning, warehousing and analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run on executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
