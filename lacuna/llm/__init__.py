"""Operators that turn a document corpus into training data for language models.

They read the columns ``doc_id`` (an integer) and ``text``, and ignore any others. Null text is treated as an empty
string. Ids may be duplicated or null: a document is identified by the combination of its id and text.

Task code is pickled by value, so executors need its dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
