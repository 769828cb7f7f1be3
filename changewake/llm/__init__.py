"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
- Duplicate rows produce duplicate results, and empty input produces empty output.
- Other columns are not read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
