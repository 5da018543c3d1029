"""Operators that prepare text corpora for training language models.

The code of this subpackage travels with the tasks that use it, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
