"""Prepare language model training data from a text corpus: score, filter, deduplicate, mix and pack it.

Each operator selects only the columns it needs, so extra input columns never collide with its own. Null text is
treated as an empty string. Documents are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
