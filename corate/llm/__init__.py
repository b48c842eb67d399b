"""Operators that prepare LLM training data from a web crawl.

Nothing else in the library depends on this package. Its executor-side code is pickled by value,
so executors need NumPy, pandas, PyArrow and ``tokenizers``, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
