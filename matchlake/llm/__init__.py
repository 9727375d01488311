"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns. Unless documented
otherwise, null text is treated as empty, other columns pass through, output columns overwrite input
columns of the same name, duplicate rows each get a result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
