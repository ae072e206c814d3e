"""Spark jobs that build aggregation pyramids and vector map tiles from gridded statistics."""

import sys

from pyspark import cloudpickle

from quadrille.functions.crs import BUILT_IN, Register
from quadrille.grid import GridSpec, Level, Schedule

__all__ = ["BUILT_IN", "GridSpec", "Level", "Register", "Schedule"]

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
