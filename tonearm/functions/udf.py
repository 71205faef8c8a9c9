"""Shipping the few Python functions that run inside tasks.

Functions used with ``mapInPandas`` are pickled with their module's code, so executors
need only PySpark, NumPy and pandas, not this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle a module's functions by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(module)
