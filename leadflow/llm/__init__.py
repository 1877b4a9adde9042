"""Operators that clean, deduplicate and mix text documents into training data for language models.

Each module holds one operator. :mod:`leadflow.llm.queries` applies every
operator to whole tables of documents or pages.

Functions that Spark sends to Python workers are pickled by value, so the
workers need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
