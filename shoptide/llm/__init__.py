"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs.py`` applies
them to a folder of tables.  Nothing else in the library imports this
package.

Functions that run inside Python tasks travel with the task, so executors
need numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
