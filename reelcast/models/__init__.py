"""Binary classifiers with training and inference on Spark.

All models take *vectors*: rows with a ``model_name`` that identifies the target model and ``features``,
an array of doubles. Training also requires a unique key and a boolean ``label``.
"""

import sys

from pyspark import cloudpickle

# This is the only library code that runs on executors. Pickle it by value so that it ships with the
# tasks and the library does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
