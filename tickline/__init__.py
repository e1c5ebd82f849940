"""tickline: market-data analytics on Spark.

Decodes and cleans quote feeds, stores ticks and daily bars, keeps rollups,
raises price alerts and answers latest-price, history, return and summary
queries for every symbol at once. Every operator is a function from
DataFrames to a DataFrame; the same functions serve batch jobs and
Structured Streaming jobs.
"""

__all__ = ["schemas", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (frame decoding, the quote board state)
# is shipped with the task by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
