"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes documents with an integer ``doc_id`` and a ``text`` column, and
handles edge cases as follows:

- Null text is treated as an empty string. Long texts are never truncated.
- Rows with the same id and text are duplicates of one document and get the same result. Rows that share only
  the id are different documents. Null ids are allowed and sort last.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
