"""A Parquet table with a commit log that applies each batch exactly once, keyed by its ``delivery`` ID.

Plain Parquet cannot be updated in place, so a batch writes the partitions it changes to new directories under
``data/``. It then commits by adding one small file under ``log/``, which records the batch ID, its directories and
the partitions they replace. Until that file exists, readers and restarted jobs see the previous snapshot.
The table supports one writer at a time and never deletes files.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from herdline.runtime.hints import bounded_distinct, count_rows_by_group
from herdline.sources.folders import HadoopDirectory
from herdline.sources.sinks import use_concurrent_writers

# Maps each partition name to its directory, relative to data/.
PartitionDirs = dict[str, str]
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass
class _Snapshot:
    """Table state replayed from the commit log: the directories each batch wrote, and those in each partition."""

    deliveries: dict[str, PartitionDirs] = field(default_factory=dict)
    partitions: dict[str, list[str]] = field(default_factory=dict)

    def advance(
        self, delivery: str, written: PartitionDirs, replaced: list[str]
    ) -> None:
        """Apply one commit log entry."""
        for name in replaced:
            self.partitions.pop(name, None)
        for name, directory in written.items():
            self.partitions.setdefault(name, []).append(directory)
        self.deliveries[delivery] = written

    def next_file(self) -> str:
        return f"{len(self.deliveries) + 1:08d}.json"

    def folders(self, partitions: Iterable[str]) -> list[str]:
        return [
            directory
            for name in partitions
            for directory in self.partitions.get(name, ())
        ]

    def split(self, written: PartitionDirs) -> tuple[PartitionDirs, PartitionDirs]:
        """Split the written directories into those for new partitions and those for existing ones."""
        new_dirs = {
            name: directory
            for name, directory in written.items()
            if name not in self.partitions
        }
        return new_dirs, {
            name: directory
            for name, directory in written.items()
            if name not in new_dirs
        }


class StoredTable:
    """A table at ``path``, which need not exist yet. Writes are idempotent: a committed ``delivery`` ID is skipped.

    ``partition`` is a low-cardinality integer expression over the table's columns, such as a year. Rows that can
    update or duplicate each other must share a partition. Set ``rebalance`` if a batch may span dozens of
    partitions: it adds a shuffle to avoid every task writing a small file to each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        rebalance: bool = False,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._is_partitioned = partition is not None
        self._partition = (
            coalesce(partition, lit(0)) if self._is_partitioned else lit(0)
        )
        self._rebalance = rebalance
        self._data = f"{path}/data"
        self._log = HadoopDirectory(spark, f"{path}/log")
        self._version = _Snapshot()

    def deliveries(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(self._latest().deliveries)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        snapshot = self._latest()
        return self._read(snapshot.folders(snapshot.partitions))

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._read(self._latest().deliveries[delivery].values())

    def unused_folders(self) -> list[str]:
        """List data directories outside the current snapshot, for a retention policy to delete between runs."""
        snapshot = self._latest()
        write_ids = HadoopDirectory(self._spark, self._data).names()
        all_dirs = {
            directory
            for write_id in write_ids
            for directory in self._folders_of(write_id).values()
        }
        return [
            f"{self._data}/{directory}"
            for directory in sorted(
                all_dirs - set(snapshot.folders(snapshot.partitions))
            )
        ]

    def append(self, delivery: str, df: DataFrame) -> None:
        """Append rows to the table."""
        if snapshot := self._before(delivery):
            self._commit(snapshot, delivery, self._write(df))

    def append_unseen(self, delivery: str, df: DataFrame, key: str) -> None:
        """Append the distinct rows whose ``key`` is not already in the table, in a single write.

        Only partitions with incoming rows are scanned for existing keys. Finding them takes one pass over the
        input's partitioning columns, which also determines how many tasks each partition needs.
        """
        if snapshot := self._before(delivery):
            row_counts = count_rows_by_group(df, self._partition)
            existing_keys_df = self._read(
                snapshot.folders(f"part={part}" for part in row_counts)
            ).select(key)
            new_df = bounded_distinct(
                df.join(existing_keys_df, key, "left_anti"), self._partition, row_counts
            )
            self._commit(snapshot, delivery, self._write(new_df, is_balanced=True))

    def merge(self, delivery: str, updates_df: DataFrame, combine: CombineFn) -> None:
        """Upsert rows, rewriting only the affected partitions.

        ``combine`` reduces incoming and existing rows to one row per key. It must give the same result whether
        or not some of those rows were already combined.
        """
        if snapshot := self._before(delivery):
            if self._is_partitioned:
                new_dirs, updated_dirs = snapshot.split(
                    self._write(combine(updates_df))
                )
                self._commit(
                    snapshot,
                    delivery,
                    new_dirs | self._combined(snapshot, self, updated_dirs, combine),
                    updated_dirs,
                )
            else:
                existing_df = self._read(snapshot.folders(snapshot.partitions))
                self._commit(
                    snapshot,
                    delivery,
                    self._write(combine(updates_df.unionByName(existing_df))),
                    snapshot.partitions,
                )

    def follow(self, source: "StoredTable", combine: CombineFn) -> None:
        """Merge each batch appended to ``source`` but not yet committed here. Both must be partitioned the same way."""
        snapshot = self._latest()
        for delivery, batch_dirs in source._latest().deliveries.items():
            if delivery not in snapshot.deliveries:
                self._commit(
                    snapshot,
                    delivery,
                    self._combined(snapshot, source, batch_dirs, combine),
                    batch_dirs,
                )

    def replace(self, delivery: str, df: DataFrame) -> None:
        """Overwrite the entire table."""
        if snapshot := self._before(delivery):
            self._commit(snapshot, delivery, self._write(df), snapshot.partitions)

    def _latest(self) -> _Snapshot:
        """Replay any new commit log entries and return the latest snapshot."""
        while self._log.has(self._version.next_file()):
            self._version.advance(
                **json.loads(self._log.read_text(self._version.next_file()))
            )
        return self._version

    def _before(self, delivery: str) -> _Snapshot | None:
        """Return the base snapshot for a batch, or None if the batch is already committed."""
        snapshot = self._latest()
        return None if delivery in snapshot.deliveries else snapshot

    def _commit(
        self,
        snapshot: _Snapshot,
        delivery: str,
        written: PartitionDirs,
        replaced: Iterable[str] = (),
    ) -> None:
        """Write a batch's log entry and advance the snapshot. Fails if another writer has committed in the meantime."""
        entry = {"delivery": delivery, "written": written, "replaced": list(replaced)}
        self._log.create_text(snapshot.next_file(), json.dumps(entry))
        snapshot.advance(**entry)

    def _combined(
        self,
        snapshot: _Snapshot,
        source: "StoredTable",
        updated_dirs: PartitionDirs,
        combine: CombineFn,
    ) -> PartitionDirs:
        """Rewrite the affected partitions by combining their existing rows with the updates from ``source``."""
        union_df = source._read(updated_dirs.values()).unionByName(
            self._read(snapshot.folders(updated_dirs))
        )
        return self._write(combine(union_df)) if updated_dirs else {}

    def _write(self, df: DataFrame, is_balanced: bool = False) -> PartitionDirs:
        """Stage rows in new directories, which are not visible to readers until committed."""
        write_id = uuid.uuid4().hex
        df = df.to(self._schema).withColumn("part", self._partition)
        if self._rebalance and not is_balanced:
            df = df.hint("rebalance", "part")
        with use_concurrent_writers(df.sparkSession):
            df.write.partitionBy("part").parquet(f"{self._data}/{write_id}")
        return self._folders_of(write_id)

    def _folders_of(self, write_id: str) -> PartitionDirs:
        names = HadoopDirectory(self._spark, f"{self._data}/{write_id}").names()
        return {
            name: f"{write_id}/{name}" for name in names if name.startswith("part=")
        }

    def _read(self, directories: Iterable[str]) -> DataFrame:
        paths = [f"{self._data}/{directory}" for directory in directories]
        if not paths:
            return (
                self._spark.range(0)
                .select(lit(None).cast(self._schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
