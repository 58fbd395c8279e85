"""Operators that prepare text corpora for training language models.

Functions of this package that run inside Spark tasks travel to the executors with the job, so a cluster needs no
installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
