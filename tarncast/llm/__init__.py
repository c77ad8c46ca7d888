"""Text preprocessing for LLM training: crawl archives, filtering, deduplication, chat formatting and packing.

Nothing else in the library depends on this package. Each operator takes DataFrames and reads only its documented
columns, so other columns may have any name. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
