"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text``, reads no other column
unless documented, and returns a new DataFrame keyed by ``doc_id``. Edge cases are handled
consistently:

- Null text is treated as an empty string. Long texts are not truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
