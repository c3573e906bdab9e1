"""Tallyloom: text statistics, survey reports, data cleaning, outliers and recommenders on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used in tasks ship with the job and executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
