"""Streaming jobs for the trade feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    month,
    struct,
    to_date,
    year,
)

from herdline.functions.dates import month_start, year_month
from herdline.jobs.reporting import report
from herdline.jobs.stores import SeriesStore
from herdline.operators.rows import sums, total
from herdline.operators.trade.labels import clean_and_label, filter_unmapped
from herdline.operators.trade.quality import daily_quality
from herdline.runtime.session import default_setting
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import WINDOW, AnalysisWindow
from herdline.sources.stored_table import StoredTable
from herdline.sources.tables import SCHEMAS
from herdline.streaming.job import StreamingJob


class TradeSeriesJob(StreamingJob):
    """Incrementally updates the series table as trade rows arrive, for example from new report files."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lookup: DataFrame,
        window: AnalysisWindow = WINDOW,
    ):
        super().__init__(output_dir, "live_series")
        self._store = SeriesStore(spark, self.folder)
        self._lookup = lookup
        self._window = window

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_and_label(stream, self._lookup, self._window)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._store.apply(batch_id, batch)

    def read(self) -> DataFrame:
        return self._store.read().drop("first_batch", "last_batch")


class TradeIngestionJob(StreamingJob):
    """Ingests rows into the ``records`` table, deduplicating on ``record_id`` however late duplicates arrive."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(output_dir, "landed_trade")
        # Duplicates share the original's received_at, so deduplication only has to scan that month's partition.
        received_month = year("received_at") * 100 + month("received_at")
        self.records = StoredTable(
            spark,
            f"{self.folder}/records",
            SCHEMAS["trade_records"],
            received_month,
            rebalance=True,
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # Keep splits small: a backlog is shuffled to many tasks, and Spark buffers each split's rows uncompressed.
        with default_setting(
            stream.sparkSession, "spark.sql.files.maxPartitionBytes", "32m"
        ):
            return super().catch_up(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.records.append_unseen(str(batch_id), batch, "record_id")

    def read(self) -> DataFrame:
        """Return the record count, total value and quantity per ``year_month``; null periods map to ``unknown``."""
        by_month = self.records.read().groupBy(
            month_start("period").alias("year_month")
        )
        totals = by_month.agg(
            count("*").alias("num_records"),
            total("value").alias("total_value"),
            total("quantity").alias("total_quantity"),
        )
        return totals.withColumn(
            "year_month", coalesce(year_month("year_month"), lit("unknown"))
        )


class QualityMonitor(StreamingJob):
    """Counts incomplete, negative, out-of-window and late rows in the feed per received date."""

    _COUNTS = (
        "num_rows",
        "missing_required",
        "outside_window",
        "negative_rows",
        "late_rows",
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, window: AnalysisWindow = WINDOW
    ):
        super().__init__(output_dir, "daily_quality")
        schema = "received_day date, " + ", ".join(
            f"{name} bigint" for name in self._COUNTS
        )
        self._days = StoredTable(spark, f"{self.folder}/days", schema)
        self._window = window

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("record_id", "commodity")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._days.merge(
            str(batch_id), daily_quality(batch, self._window), self._add_up
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _add_up(self, daily_counts: DataFrame) -> DataFrame:
        return daily_counts.groupBy("received_day").agg(*sums(*self._COUNTS))


class UnmappedCommodityMonitor(StreamingJob):
    """Appends a row to ``alerts`` when an unmapped commodity is first seen, and maintains its running totals."""

    _FIRST_ROW = (
        "commodity string, first_row struct<received_at:timestamp_ntz,record_id:bigint>"
    )

    def __init__(self, spark: SparkSession, output_dir: str, lookup: DataFrame):
        super().__init__(output_dir, "unmapped_commodities")
        totals_schema = f"{self._FIRST_ROW}, last_received timestamp_ntz, num_rows bigint, total_value bigint"
        self.alerts = StoredTable(spark, f"{self.folder}/alerts", self._FIRST_ROW)
        self._tallies = StoredTable(spark, f"{self.folder}/tallies", totals_schema)
        self._lookup = lookup

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_unmapped(
            stream.filter(isnotnull("commodity")), self._lookup
        ).select(
            "commodity",
            struct("received_at", "record_id").alias("first_row"),
            col("received_at").alias("last_received"),
            lit(1).alias("num_rows"),
            coalesce("value", lit(0)).alias("total_value"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delivery_id = str(batch_id)
        batch_totals = checkpoint_table(self._add_up(batch))
        if delivery_id not in self.alerts.deliveries():
            self.alerts.append_unseen(delivery_id, batch_totals, "commodity")
            new_alerts = {
                "new_unmapped_commodities": self.alerts.read_delivery(delivery_id)
            }
            report(new_alerts, warn_of=new_alerts)
        self._tallies.merge(delivery_id, batch_totals, self._add_up)

    def read(self) -> DataFrame:
        """Return each unmapped commodity with its first record ID, first and last seen dates, and totals."""
        return self._tallies.read().select(
            "commodity",
            col("first_row.record_id").alias("first_record_id"),
            to_date("first_row.received_at").alias("first_seen"),
            to_date("last_received").alias("last_seen"),
            "num_rows",
            "total_value",
        )

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("commodity").agg(
            F.min("first_row").alias("first_row"),
            F.max("last_received").alias("last_received"),
            *sums("num_rows", "total_value"),
        )
