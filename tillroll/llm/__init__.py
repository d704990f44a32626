"""Text preprocessing for language-model training: archives, filtering, deduplication, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
