"""Streaming queries. Each job starts from an empty store and runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from herdline.plans import inputs
from herdline.runtime.workspace import new_scratch_path
from herdline.sources.tables import stream_table
from herdline.sources.trade_reports import stream_report_folder
from herdline.streaming.census import StateInventoryJob
from herdline.streaming.trade import (
    TradeSeriesJob,
    QualityMonitor,
    TradeIngestionJob,
    UnmappedCommodityMonitor,
)


def stream_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series table by streaming report files from a landing folder."""
    job = TradeSeriesJob(
        spark, new_scratch_path(spark, "live-series"), inputs.lookup(spark, data_dir)
    )
    return job.catch_up(
        stream_report_folder(spark, inputs.restore_report_folder(spark, data_dir))
    )


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the trade stream, and return monthly totals."""
    job = TradeIngestionJob(spark, new_scratch_path(spark, "landing"))
    return job.catch_up(stream_table(spark, data_dir, "trade_records"))


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-window, negative and late rows in the trade stream by day received."""
    job = QualityMonitor(spark, new_scratch_path(spark, "quality"))
    return job.catch_up(stream_table(spark, data_dir, "trade_records"))


def stream_unmapped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped commodities that triggered an alert in the trade stream, with their running totals."""
    job = UnmappedCommodityMonitor(
        spark, new_scratch_path(spark, "unmapped"), inputs.lookup(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "trade_records"))


def stream_state_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cattle inventory of each contiguous state, using the latest response per county."""
    job = StateInventoryJob(spark, new_scratch_path(spark, "state-herds"))
    return job.catch_up(stream_table(spark, data_dir, "census_responses"))
