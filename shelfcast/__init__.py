"""Demand forecasting for large panels of daily series, on Spark."""

import sys

from pyspark import cloudpickle

from shelfcast.errors import InputError, TooFewDates
from shelfcast.spec import SALES, PanelSpec

__all__ = ["SALES", "InputError", "PanelSpec", "TooFewDates"]

# Pickle the few functions that run in Python workers by value, so executors need numpy,
# pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
