"""Shipping Python task code to workers that may not have this package installed."""

from __future__ import annotations

from types import ModuleType


def ship_by_value(*modules: ModuleType) -> None:
    """Serialize functions of `modules` by value, so Python workers can run them without
    importing the module. The functions must only use plain module-level values and
    libraries installed on the workers."""
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)
