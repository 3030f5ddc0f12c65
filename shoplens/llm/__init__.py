"""Operators that prepare text for language-model training."""

from pyspark import cloudpickle

import shoplens

# Ship this package's code to Python workers with each function, so that they need not have it installed.
cloudpickle.register_pickle_by_value(shoplens)
