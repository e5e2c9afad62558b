"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row is evaluated on its own text, even if its `doc_id` is null or duplicated.
- Empty input produces an empty result with the same output schema.
- Extra columns never affect the result. When they are passed through, an output column overwrites
  any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
