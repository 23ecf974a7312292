"""Audit reporting for jobs: write full audits as JSON Lines and log their first rows."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from herdline.sources.sinks import write_lines

log = logging.getLogger("herdline")

Audits = Mapping[str, DataFrame]

MAX_LOGGED_ROWS = 20

_MAX_CONCURRENT_AUDITS = 16


@contextmanager
def reported_failure(job: str) -> Iterator[None]:
    """Log any exception with the job name and re-raise it. Also works as a decorator."""
    try:
        yield
    except Exception:
        log.exception("the %s job failed", job)
        raise


def log_schema(name: str, df: DataFrame) -> None:
    """Log a table's column names and types."""
    log.info(
        "%s has the columns %s",
        name,
        ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
    )


def report(
    audits: Audits, folder: str | None = None, warn_of: Collection[str] = ()
) -> None:
    """Log the first rows of each audit, and write it in full to ``<folder>/<name>`` if a folder is given.

    Audits are computed concurrently. Those named in ``warn_of`` are logged as warnings if they are non-empty.
    Warnings and truncated audits end with the total row count and the output path, if any.
    """
    with reporting(folder, warn_of) as submit_audits:
        submit_audits(audits)


@contextmanager
def reporting(
    folder: str | None = None, warn_of: Collection[str] = ()
) -> Iterator[Callable[[Audits], None]]:
    """Non-blocking variant of ``report``. Yields a function that submits audits to run in the background.

    On exit, waits for the audits, logs them in submission order, and re-raises the exception of any that failed.
    """
    log_levels = defaultdict(
        lambda: logging.INFO, dict.fromkeys(warn_of, logging.WARNING)
    )
    futures = {}

    def run_audit(name: str, audit_df: DataFrame) -> list[str]:
        json_df = audit_df.select(
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("value")
        )
        if folder:
            json_df = write_lines(json_df, f"{folder}/{name}")
            if not log.isEnabledFor(log_levels[name]):
                return []
        preview = [row.value for row in json_df.take(MAX_LOGGED_ROWS + 1)]
        if len(preview) > (0 if name in warn_of else MAX_LOGGED_ROWS):
            preview[MAX_LOGGED_ROWS:] = [
                f"{json_df.count()} in all"
                + (f", listed in {folder}/{name}" if folder else "")
            ]
        return preview

    def submit_audits(audits: Audits) -> None:
        for name, audit_df in audits.items():
            futures[name] = pool.submit(
                inheritable_thread_target(audit_df.sparkSession)(run_audit),
                name,
                audit_df,
            )

    with ThreadPoolExecutor(_MAX_CONCURRENT_AUDITS) as pool:
        yield submit_audits
    for name, future in futures.items():
        lines = future.result()
        level = log_levels[name] if lines else logging.INFO
        log.log(
            level, "%s:\n  %s", name.replace("_", " "), "\n  ".join(lines or ["none"])
        )
