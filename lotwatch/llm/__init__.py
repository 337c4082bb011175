"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an
operator returns its input rows with columns added, replacing existing columns of the same name.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import lotwatch

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(lotwatch)
