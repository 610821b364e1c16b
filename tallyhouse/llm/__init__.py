"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, each operator

- returns one row per input row, including duplicates and null ids, and no rows for empty input;
- passes all other columns through, overwriting any that share a name with an output column;
- processes each text without truncation and treats null text as an empty string.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
