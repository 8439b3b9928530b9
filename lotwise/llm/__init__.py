"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with their tasks, so workers
# need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
