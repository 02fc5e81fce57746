"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a string column `text`; those that compare or
order documents also need an integer `doc_id`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
