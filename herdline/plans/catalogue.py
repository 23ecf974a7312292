"""Registry for looking up queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "trade_reports",
    "trade_cleaning",
    "trade_audits",
    "trade_series",
    "time_series",
    "markets",
    "models",
    "census_responses",
    "census_records",
    "boundaries",
    "herds",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name, in definition order."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
