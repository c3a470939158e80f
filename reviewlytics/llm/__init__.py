"""Prepare a document corpus for language model training.

Every operator takes a DataFrame with a ``text`` column; those that compare documents also require
``doc_id``. Unless an operator's docstring says otherwise:

- Null text is treated as empty. Text is never truncated.
- Each input row produces one output row, including duplicate rows and null or duplicate ids.
  Empty input produces empty output.
- Other columns pass through unchanged, unless an output column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
