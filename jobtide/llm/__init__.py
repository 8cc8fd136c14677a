"""Text corpus preparation for language model training: filtering, deduplication and token files.

All operators follow the same conventions. They select only the columns they need, so extra columns
cannot collide with their output. Rows with a null id are dropped. Rows are deduplicated by id,
keeping the text that sorts last. Null text is treated as empty, texts are never truncated, and
empty input produces empty output. Ties are broken by id, so results do not depend on input order
or partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
