"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame -> DataFrame functions, and
``queries`` applies them to a data folder.  Nothing outside this subpackage
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage that run inside tasks travel with the job, so
# executors need Python's packages but no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
