"""Text corpus preparation for LLM training: scoring, filtering, deduplication and tokenization.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column. Null text is treated
as empty, text is never truncated, and other columns are ignored unless documented otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
