"""Corpus preprocessing for LLM training: scanning, filtering, deduplication, mixing and sharding.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* ``doc_id`` may be null or duplicated. Each input row is a separate document with its own result.
* Other columns are ignored or passed through. Output columns overwrite input columns of the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
