"""Base class for streaming jobs.

Rows can arrive over a year late and none may be dropped, so no watermark could ever evict entries from Spark's
state store. The jobs keep their state in stored tables instead, where it is partitioned, compressed and
queryable. After a restart, Spark replays an unfinished micro-batch with the same batch ID, and a stored table
commits each ID only once, which gives exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint together in a dedicated folder."""

    def __init__(self, output_dir: str, name: str):
        self.folder = f"{output_dir}/{name}"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Triggers at an interval such as ``"1 minute"``, or else stops once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream).writeStream.foreachBatch(self.apply).trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations. Filter pushdown and column pruning reach the file scan only from here."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent, since a batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""
