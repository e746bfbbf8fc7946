"""Operators that prepare a document collection for training a language model.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, treats
null text as empty, and ignores all other columns. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
