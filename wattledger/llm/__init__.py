"""Operators that prepare a text corpus for training language models.

Most take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, they follow these conventions:

* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
* Null text is treated as empty. Texts are never truncated.
* When the smallest id takes precedence, null ids sort last. Rows with the same id have equal rank.
* Each input row produces one output row, so duplicate rows are preserved and empty input gives empty output.
* All input columns are passed through. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
