"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns a DataFrame; ``queries`` applies them to a data directory. Unless
an operator documents otherwise:

- Null text is treated as empty, and an empty table produces an empty result.
- Every row is a separate document, even if its ``doc_id`` is null or duplicated.
- Only the named input columns are read. When input columns are passed through, an output column
  replaces any input column of the same name.
- Results do not depend on input partitioning. Intermediate tables are staged in the shared
  directory and tasks are safe to retry, so losing an executor only causes recomputation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package need not be installed on the executors. Task code must
# therefore not reference the staging functions, which are only available on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
