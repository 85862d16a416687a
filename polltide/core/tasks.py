"""Support for NumPy kernels, which run inside Spark tasks on Arrow batches."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module or package with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
