"""Text corpus preprocessing for language model training.

An operator takes a DataFrame of documents (``doc_id``, ``text``, and in some cases ``lang`` or
``source``) and returns the same rows with its results in an added struct column, named by the
``into`` argument. An existing column of that name is replaced. All other columns pass through
unchanged, regardless of their names. :mod:`verdictflow.llm.jobs` applies each operator to the
tables in a corpus directory.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
