"""Operators that turn a table of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Row-wise operators add their output columns,
overwriting any with the same name, and give identical results for duplicate rows. Cross-document operators
run Spark jobs eagerly and materialize intermediate results in scratch tables under ``spark.checkpoint.dir``.
Texts are never truncated, and an empty input gives an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
