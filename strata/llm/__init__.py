"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface, plus the functions
of ``(spark, data_dir)`` that apply it to whole tables. The subpackage stands
on its own: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so tasks
# run where the library is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
