"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and share these rules:

- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of their names and values.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
