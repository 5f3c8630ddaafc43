"""Spark jobs for trip and event data: ingest, conform, merge, model, validate and report.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` Structured Streaming utilities, and ``plans`` the jobs built
from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
