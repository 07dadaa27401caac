"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take and return DataFrames;
:mod:`gearlake.llm.queries` applies each to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
