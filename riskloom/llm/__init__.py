"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Each operator has its own module, and ``queries`` applies them to whole tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
