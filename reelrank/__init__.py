"""reelrank: recommendation and rating analytics on Spark DataFrames.

The library cleans a film catalogue and a rating log, enriches them with nested
film metadata, profiles them, builds TF-IDF item similarity and fuzzy title
matches, and produces popularity, matrix-factorisation, content-based and hybrid
recommendations for all users at once, with hold-out evaluation.

Every operator takes DataFrames and returns a DataFrame; nothing is collected to
the driver except scalars and small bounded tables.
"""

import sys

from pyspark import cloudpickle

# The pandas kernels run in Python workers that may not have this package
# installed; pickling its functions by value ships them with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session", "tables"]
