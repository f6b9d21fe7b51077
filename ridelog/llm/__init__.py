"""Prepare text corpora for training language models: filter, deduplicate, scan, mix and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
