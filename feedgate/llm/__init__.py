"""Operators that turn raw web pages, documents and chat logs into LLM training data.

Nothing else in feedgate imports this package. All operators follow the same convention: an output
column overwrites any input column of the same name, and all other input columns are left
unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need feedgate installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
