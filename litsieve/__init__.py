"""Build a classified corpus of biomedical citations with Spark and keep it up to date."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package does not need to be installed on executors.
# These functions import their dependencies by name, because referencing a module would serialize all of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
