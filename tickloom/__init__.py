"""Market tick analytics on PySpark: price feed polling, indicators and question answering."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few Python functions that run on executors are serialized
# with their tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
