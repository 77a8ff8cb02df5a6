"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies them to the
tables of a folder.  Python code inside tasks works on Arrow batches with numpy.  The modules are
shipped with the tasks, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
