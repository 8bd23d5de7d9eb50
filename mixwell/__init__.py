"""Gaussian mixture clustering and density analytics on Spark DataFrames.

A *points* table is any DataFrame with a ``features`` column of type ``array<double>``.
"""

import sys

from pyspark import cloudpickle

from mixwell.model import Mixture

# Pickle this package by value, so executors need NumPy and PyArrow but not mixwell installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Mixture"]
