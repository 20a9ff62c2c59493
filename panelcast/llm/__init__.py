"""Text corpus preprocessing for language model training.

Operators take a DataFrame of *documents* with at least ``doc_id`` and ``text`` columns. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long texts are never truncated.
- A null ``doc_id`` is passed through. Duplicate rows get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read. Operators that add columns preserve the extra ones, but overwrite any that has
  the same name as an output column.

Words, lines and passages are compared by 64-bit hash wherever they are shuffled. Aggregates are materialized
before being joined back to their source rows, so Spark knows their size: small ones are broadcast, and otherwise
adaptive query execution splits the skewed partitions.
"""

import sys

from pyspark import cloudpickle

# Serialize code with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
