"""Prepare LLM training text: language identification, deduplication, filtering, scoring, archiving and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are ignored unless the
operator returns the input rows. Ids may be null or duplicated. ``jobs`` applies each operator to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
