"""Heart-disease screening on Spark: ingest, explore, train, score and monitor."""

import sys

from pyspark import cloudpickle

from cardiflow.spec import HEART_EXAMS, TableSpec

__all__ = ["HEART_EXAMS", "TableSpec"]
__version__ = "0.1.0"

# Pickle the few NumPy helpers that run inside tasks by value, so executors do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
