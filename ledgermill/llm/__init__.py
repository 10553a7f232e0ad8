"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. See the package's `README.md` for an overview.
"""

from pyspark import cloudpickle

import ledgermill

# Pickle the library by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(ledgermill)
