"""Helpers for the few steps that run Python code on executors."""

import sys
from collections.abc import Callable

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package installed.

    From the package's other modules, the function may only use plain constants and functions with this decorator.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


@runs_in_tasks
def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
