"""Practice analytics on Spark.

From a question catalog and the activity exports of a practice platform
(finished, wrong and bookmarked questions per learner) this package finds
each learner's weak knowledge points, builds the point-to-questions and
subject-to-points indexes, and keeps the results in a versioned keyed
store of cells that can be scanned, read, upserted and deleted in bulk.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the
work; only the writers run actions.
"""

__version__ = "0.1.0"
