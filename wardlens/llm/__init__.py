"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes documents with ``doc_id`` and ``text`` and returns
one row per input row, including duplicates and null ids. Null text is treated as an empty string,
and empty input produces an empty result. Other columns pass through, but any input column with
the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
