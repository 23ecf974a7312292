"""Spark session setup for the command-line tools, and temporary config overrides scoped to a single step."""

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class _SettingOverride:
    """A reference-counted config override: the user's original value, if any, and the number of open contexts."""

    chosen: str | None
    blocks: int = 0
    is_changed: bool = False


_active_overrides: dict[tuple[object, str], _SettingOverride] = {}
_overrides_lock = threading.Lock()


def session() -> SparkSession:
    """Return the active session unchanged, or create one tuned for directories of small report files."""
    active_session = SparkSession.getActiveSession()
    return active_session or tune_for_small_files(
        SparkSession.builder.appName("herdline").getOrCreate()
    )


def tune_for_small_files(spark: SparkSession) -> SparkSession:
    """Configure a session to use fewer tasks for small files, without overriding the user's settings.

    By default Spark launches one task per 32 files when reading, and one task per file when listing.
    These settings affect every query in the session, so only the session's owner should call this; jobs never do.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def default_setting(
    spark: SparkSession, name: str, value: str
) -> AbstractContextManager[None]:
    """Set a config value within the context, unless the user has already set one. It is unset on exit."""
    return _override_setting(
        spark, name, value, lambda: spark.conf.get(name, None) is None
    )


def limited_setting(
    spark: SparkSession, name: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Cap a size config at ``max_bytes`` within the context, even if the user set it higher. It is restored on exit."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return _override_setting(
        spark,
        name,
        str(max_bytes),
        lambda: parse_bytes(spark.conf.get(name)) > max_bytes,
    )


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: str, is_needed: Callable[[], bool]
) -> Iterator[None]:
    """Override a config value if needed, and restore it when the session's last context on any thread exits.

    Spark reads some settings both when planning and when executing a write, and fails if they change in between.
    """
    key = (spark._jsparkSession, name)
    with _overrides_lock:
        override = _active_overrides.get(key) or _SettingOverride(
            spark.conf.get(name, None)
        )
        if is_needed():
            spark.conf.set(name, value)
            override.is_changed = True
        override.blocks += 1
        _active_overrides[key] = override
    try:
        yield
    finally:
        with _overrides_lock:
            override.blocks -= 1
            if not override.blocks:
                del _active_overrides[key]
                if override.is_changed and override.chosen is None:
                    spark.conf.unset(name)
                elif override.is_changed:
                    spark.conf.set(name, override.chosen)
