"""Preparing text corpora for language-model training.

Operators take and return DataFrames. Their Python functions are shipped to the workers
by value, so only NumPy, pyarrow and (where an operator says so) a tokenizer library have
to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
