"""Spark jobs and DataFrame operators for analyzing vehicle component wear."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed. Any module such a function references is serialized in full, including its
# imports, and the state in ``session`` is not picklable. Use ``from module import helper`` for
# modules that persist tables.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
