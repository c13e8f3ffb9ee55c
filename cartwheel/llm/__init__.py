"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or pages.  Worker-side code is
pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
