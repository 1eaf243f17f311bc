"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Every operator takes and returns DataFrames. :mod:`.documents` describes their shared edge-case handling, and
:mod:`.queries` applies each one to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
