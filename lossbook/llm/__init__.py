"""Operators that turn web pages and documents into training data for language models.

Nothing else in the library imports this package. Operators that preserve their input columns
overwrite any column with the same name as one they add, and pass all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
