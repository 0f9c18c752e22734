"""Text corpus preprocessing for language model training.

Operators take documents with an integer ``doc_id`` and a ``text`` column. They select only the
columns they need, which avoids name collisions, and filters return all input columns unchanged.
Empty input produces empty output. Each operator documents how it handles nulls and duplicates.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
