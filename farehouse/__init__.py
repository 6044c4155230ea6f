"""A bronze, silver and gold lakehouse for taxi trips on PySpark."""

import sys

from pyspark import cloudpickle

from farehouse.months import Month
from farehouse.operators.star import Star
from farehouse.session import build_session
from farehouse.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "Month", "Star", "build_session"]

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
