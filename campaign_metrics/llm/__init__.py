"""Operators that prepare text collections for training language models.

Documents are rows of ``doc_id`` (integer) and ``text``; other columns are
carried along untouched. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, which therefore need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
