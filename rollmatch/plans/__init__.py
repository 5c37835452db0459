"""Predefined jobs that run on a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. A job that writes tables also takes an output
``folder``. When rerun with the same folder, it overwrites, updates or resumes its previous output. If none is given, it
starts from scratch under the shared folder (see :mod:`rollmatch.workspace`).

Where a job's result can be expressed in plain SQL, a ``*_SQL`` constant in DuckDB's dialect is defined next to the
job, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
