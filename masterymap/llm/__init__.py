"""Operators that prepare documents, pages and vectors for language-model training.

Every operator takes and returns DataFrames. Texts and vectors are worked
on in Arrow batches inside Spark tasks; counts, groups and links move
through Spark's own shuffles, and tables needed more than once are written
below the shared folder that ``spark.checkpoint.dir`` names.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors inside the tasks, models with them (Spark
# broadcasts large ones), so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
