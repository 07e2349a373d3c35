"""Clinical cohort analytics on Spark: phenotyping, clustering, patient graphs and outcome models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and the helpers they call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
