"""Shipping this package's Python code with the tasks that run it.

Python UDFs and Python data sources run in executor-side Python workers.
Registering the package for pickling by value sends the functions and
classes those tasks need along with the task, so executors need no copy of
the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_package() -> None:
    """Pickle this package's functions and classes by value from now on."""
    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)
