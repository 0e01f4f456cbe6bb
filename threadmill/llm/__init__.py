"""Operators that turn a corpus of documents into training data for language models.

Every operator except whitening takes a DataFrame with an integer ``doc_id`` and a string ``text`` column. Other
columns are not read unless documented, so they may have any name. Each operator documents how it handles nulls and
duplicate rows. Empty input always produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
