"""Operators that turn a corpus of documents into training data for language models.

A document is a row with a ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is treated as
empty, other columns are ignored regardless of name, each input row produces one output row (including duplicates and
rows with a null id), and empty input produces empty output.
"""

from pyspark import cloudpickle

import evenkeel

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(evenkeel)
