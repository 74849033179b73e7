"""Text corpus preparation for language-model training: scanning, scoring, deduplication and mixing.

Operators take a DataFrame of documents and the names of its ID and text columns. Null text is
treated as empty. Reports expose the ID as `doc_id` and drop all other input columns, while filters
return the input columns unchanged, so column names cannot collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
