"""Operators that prepare a text corpus for LLM training. See this package's README.md."""

from pyspark import cloudpickle

import leadwise

# Pickle the package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(leadwise)
