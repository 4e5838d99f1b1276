"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Unless documented otherwise, all operators follow these conventions:

- Documents have `doc_id` and `text` columns. Null text is treated as empty.
- Each input row produces its own output, so duplicate rows produce duplicate results. Rows that
  share a `doc_id` are one document and are never considered duplicates of each other.
- A row with a null id cannot be referenced. It is excluded from comparisons and left intact.
- Other columns are ignored or passed through. An output column overwrites an input column of the
  same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
