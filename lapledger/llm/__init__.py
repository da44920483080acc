"""Text corpus preprocessing for language model training: filtering, deduplication, search and tokenization.

Operators select only the columns they need, so extra input columns never cause name collisions. Texts are
never truncated and are processed in batches of a few megabytes, so task memory grows only with the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
