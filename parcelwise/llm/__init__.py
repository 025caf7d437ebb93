"""Operators that turn a raw text corpus into training data for language models.

The document operators take a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise, they
return every row, including duplicates, with result columns appended. A result column overwrites an input column of
the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
