"""Operators that prepare text collections for training language models.

Every operator works on a DataFrame of documents (or pages) and keeps its work
in Spark jobs.  Where a task needs byte-level work, Python functions run on
Arrow batches inside the task.  Those functions travel to the executors by
value, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
