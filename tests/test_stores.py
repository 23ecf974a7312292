"""Tests that stored tables and streams give the same result regardless of batching, order, replays or crashes."""

import itertools
import os
import random
import time
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from herdline import cli
from herdline.commodities import build_label_lookup
from herdline.jobs.stores import (
    CensusStore,
    ReportStore,
    SeriesStore,
    split_batches_by_year,
)
from herdline.operators.trade.labels import clean_and_label
from herdline.plans import (
    census_records_sql,
    inputs,
    streams,
    streams_sql,
    trade_reports_sql,
)
from herdline.sources.folders import HadoopDirectory
from herdline.sources.stored_table import StoredTable
from herdline.sources.tables import read_table, stream_table, table_path
from herdline.sources.trade_reports import restore_reports, stream_report_folder
from herdline.streaming.census import StateInventoryJob
from herdline.streaming.trade import (
    TradeSeriesJob,
    QualityMonitor,
    TradeIngestionJob,
    UnmappedCommodityMonitor,
)
from tests.builders import LABELS, figure, report, table, trade, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    session_settings,
    task_metrics,
)


@contextmanager
def crash(commit: int, once_logged: bool = False):
    """Inject a failure at the nth commit to any stored table and assert that the block raises.

    The failure occurs just before the commit is logged, or just after if ``once_logged`` is true.
    """
    original_create_text = HadoopDirectory.create_text
    commit_counter = itertools.count(1)

    def failing_create_text(directory, name, text):
        should_fail = next(commit_counter) == commit
        if once_logged or not should_fail:
            original_create_text(directory, name, text)
        if should_fail:
            raise OSError("staged crash")

    with mock.patch.object(
        HadoopDirectory, "create_text", failing_create_text
    ), pytest.raises(Exception, match="staged crash"):
        yield


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def make_batch(*years):
        trades_df = table(
            spark,
            "trade_records",
            [trade(date(year, 1, 1), quantity=2) for year in years],
        )
        return clean_and_label(trades_df, build_label_lookup(spark, LABELS))

    store = SeriesStore(spark, str(tmp_path))
    assert store.read().isEmpty()
    store.apply(1, make_batch(2020, 2021))
    snapshot_df = store.read()
    with crash(commit=1):
        store.apply(2, make_batch(2021, 2022))
    assert_same_rows(store.read(), snapshot_df)

    restarted = SeriesStore(spark, str(tmp_path))
    for batch_id, batch_df in [
        (1, make_batch(2020, 2021)),
        (2, make_batch(2021, 2022)),
        (2, make_batch(2021, 2022)),
        (3, make_batch()),
    ]:
        restarted.apply(batch_id, batch_df)
    result_df = restarted.read().select(
        F.year("period"), "total_value", "avg_unit_price", "first_batch", "last_batch"
    )
    assert_same_rows(
        result_df,
        [(2020, 100, 50.0, 1, 1), (2021, 200, 50.0, 1, 2), (2022, 100, 50.0, 2, 2)],
    )
    assert restarted.table.deliveries() == ["1", "2", "3"]

    unchanged_files = set(snapshot_df.inputFiles()) & set(restarted.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {"part=2020"}
    unused_dirs = restarted.table.unused_folders()
    assert unused_dirs and not any(
        path in file for path in unused_dirs for file in restarted.read().inputFiles()
    )


def test_concurrent_write_conflict_fails_instead_of_losing_batch(spark, tmp_path):
    writer, concurrent_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )

    def merge_with_concurrent_append(df):
        concurrent_writer.append("other", spark.range(2))
        return df

    with pytest.raises(FileExistsError):
        writer.merge("mine", spark.range(5), merge_with_concurrent_append)
    assert writer.deliveries() == ["other"] and writer.read().count() == 2


@pytest.mark.parametrize(
    ("store_type", "name", "sql"),
    [
        (ReportStore, "trade_reports", trade_reports_sql.REPORT_REVISION_UPSERT_SQL),
        (CensusStore, "census_records", census_records_sql.CENSUS_CURRENT_UPSERT_SQL),
    ],
    ids=["reports", "census"],
)
def test_upsert_handles_overlapping_out_of_order_batches(
    spark, tmp_path, data_dir, store_type, name, sql
):
    df = read_table(spark, data_dir, name)

    def apply_batch(batch_id, *buckets):
        store_type(spark, str(tmp_path)).apply(
            batch_id, df.filter(pmod(F.hash(df[0]), lit(3)).isin(*buckets))
        )

    apply_batch("a", 2)
    with crash(commit=2):
        apply_batch("b", 0, 2)
    apply_batch("b", 0, 2)
    apply_batch("c", 1, 0)
    apply_batch("a", 2)
    assert_matches_sql(store_type(spark, str(tmp_path)).read(), sql, data_dir)


def test_census_rows_with_incomplete_key_are_quarantined_once(
    spark, tmp_path, data_dir
):
    census_df = inputs.census(spark, data_dir)
    store = CensusStore(spark, str(tmp_path))
    null_key_df = census_df.filter("agg_level_desc = 'COUNTY' AND state_ansi IS NULL")
    for batch_id in ("first", "again"):
        store.apply(batch_id, null_key_df.union(null_key_df))
    assert store.read().isEmpty() and not null_key_df.isEmpty()
    assert_same_rows(store.quarantine.read(), null_key_df.distinct())


def test_yearly_batch_pushes_filter_down_to_scan(spark, data_dir):
    year, batch_df = next(
        split_batches_by_year(inputs.census(spark, data_dir), "load_time")
    )
    assert (
        f"GreaterThanOrEqual(load_time,{year}-01-01T00:00), LessThan(load_time,{year + 1}-"
        in physical_plan(batch_df)
    )


def test_single_row_upsert_rewrites_few_files_within_year(spark, tmp_path):
    def make_census(location_ids, base_row_id):
        rows = [
            figure(county_ansi=str(location_id), row_id=base_row_id + location_id)
            for location_id in location_ids
        ]
        return table(spark, "census_records", rows)

    def make_reports(location_ids, report_id):
        lines = [
            f"2020-01-01,B,State {location_id},1,1" for location_id in location_ids
        ]
        return table(spark, "trade_reports", [report(*lines, report_id=report_id)])

    for store, make_batch in [
        (CensusStore(spark, str(tmp_path)), make_census),
        (ReportStore(spark, str(tmp_path)), make_reports),
    ]:
        store.apply("all", make_batch(range(100), 0))
        original_files = set(store.read().inputFiles())
        store.apply("one", make_batch([7], 1000))
        assert (
            0
            < len(original_files - set(store.read().inputFiles()))
            <= len(original_files) / 8
        )


def test_batch_with_duplicates_is_written_once_and_commit_log_is_incremental(
    spark, tmp_path
):
    job = TradeIngestionJob(spark, str(tmp_path))
    for batch_id in range(3):
        rows = [
            trade(record_id=i, received_at=datetime(2020, i + 1, 1))
            for i in (batch_id, batch_id + 1)
        ]
        job.apply(table(spark, "trade_records", rows * 2), batch_id)
    assert_same_rows(job.records.read().select("record_id"), [(0,), (1,), (2,), (3,)])
    assert len(list(Path(job.folder, "records/data").iterdir())) == 3
    _, second_size, third_size = (
        path.stat().st_size
        for path in sorted(Path(job.folder, "records/log").glob("*.json"))
    )
    assert second_size == third_size


def test_skewed_month_is_ingested_in_one_shuffle_and_split_across_tasks(
    spark, tmp_path
):
    ids = explode(sequence(lit(1), lit(510_000)))
    trades_df = table(spark, "trade_records", [trade(quantity=None)]).withColumn(
        "record_id", ids
    )
    job = TradeIngestionJob(spark, str(tmp_path))
    with task_metrics(spark, tmp_path / "log") as tasks:
        job.apply(trades_df.withColumn("record_id", col("record_id") % 505_000), 0)
    assert job.records.read().count() == 505_000
    shuffle_tasks = [
        task
        for task in tasks
        if task["Shuffle Write Metrics"]["Shuffle Records Written"] > 1
    ]
    assert [task["Peak Execution Memory"] for task in shuffle_tasks] == [0]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 300_000
    )


def backdate(path: Path, years: int) -> None:
    """Set a file's access and modification times to ``years`` ago, as if it was moved in from an old archive."""
    os.utime(path, (time.time() - years * 366 * 86400,) * 2)


def run_stream_with_restarts(
    spark, tmp_path, data_dir, table_name, make_job, commits_per_batch
):
    """Stream a table as three files of randomly ordered rows, each a year older than the previous one.

    The job is restarted for each file, and a crash is injected for the second and third.
    """
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    shuffled_indices = random.Random(8).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    input_dir = Path(table_path(str(tmp_path), table_name))
    input_dir.mkdir()

    def run_job():
        return make_job().catch_up(stream_table(spark, str(tmp_path), table_name))

    for file_index in range(3):
        pq.write_table(
            arrow_table.take(shuffled_indices[file_index::3]),
            input_dir / f"{file_index}.parquet",
        )
        backdate(input_dir / f"{file_index}.parquet", years=file_index)
        if file_index:
            with crash(commit=commits_per_batch, once_logged=file_index == 2):
                run_job()
        run_job()
    return run_job()


def test_ingestion_stores_each_record_exactly_once(spark, tmp_path, data_dir):
    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        data_dir,
        "trade_records",
        lambda: TradeIngestionJob(spark, f"{tmp_path}/store"),
        1,
    )
    assert_matches_sql(result_df, streams_sql.STREAM_TRADE_DEDUP_SQL, data_dir)
    stored_df = TradeIngestionJob(spark, f"{tmp_path}/store").records.read()
    assert_same_rows(stored_df, read_table(spark, data_dir, "trade_records").distinct())


def test_daily_quality_counts_each_row_exactly_once(spark, tmp_path, data_dir):
    result_df = run_stream_with_restarts(
        spark,
        tmp_path,
        data_dir,
        "trade_records",
        lambda: QualityMonitor(spark, f"{tmp_path}/store"),
        1,
    )
    assert_matches_sql(result_df, streams_sql.STREAM_DAILY_QUALITY_SQL, data_dir)


def test_each_unmapped_commodity_raises_one_alert(spark, tmp_path, data_dir, caplog):
    def make_job():
        return UnmappedCommodityMonitor(
            spark, f"{tmp_path}/store", inputs.lookup(spark, data_dir)
        )

    result_df = run_stream_with_restarts(
        spark, tmp_path, data_dir, "trade_records", make_job, 2
    )
    assert_matches_sql(result_df, streams_sql.STREAM_UNMAPPED_ALERTS_SQL, data_dir)
    assert_same_rows(
        make_job().alerts.read().select("commodity"), result_df.select("commodity")
    )
    assert "new unmapped commodities" in caplog.text


def test_state_totals_reflect_revisions(spark, tmp_path, data_dir):
    def make_job():
        return StateInventoryJob(spark, f"{tmp_path}/store")

    result_df = run_stream_with_restarts(
        spark, tmp_path, data_dir, "census_responses", make_job, 3
    )
    assert_matches_sql(result_df, streams_sql.STREAM_STATE_INVENTORY_SQL, data_dir)
    rejected_rows = make_job().rejected.read().collect()
    assert {row.status for row in rejected_rows} == {
        "http_error",
        "malformed",
        "no_data",
    }
    assert len(rejected_rows) == len({row.response_id for row in rejected_rows})


def test_report_files_are_processed_once_across_restarts_regardless_of_age(
    spark, tmp_path, data_dir
):
    archive_df = read_table(spark, data_dir, "trade_reports")
    input_dir = f"{tmp_path}/inbox"
    store_dir = f"{tmp_path}/store"
    job = TradeSeriesJob(spark, store_dir, inputs.lookup(spark, data_dir))
    restore_reports(archive_df.filter("flow_type = 'Export'"), input_dir)
    with crash(commit=2, once_logged=True):
        job.catch_up(stream_report_folder(spark, input_dir, files_per_batch=60))
    restore_reports(archive_df, input_dir)
    for path in Path(input_dir).glob("*/flow_type=Import/*.csv"):
        backdate(path, years=1)
    cli.main(
        [
            "watch-reports",
            input_dir,
            store_dir,
            "--lookup",
            table_path(data_dir, "commodity_lookup"),
        ]
    )
    assert_matches_sql(job.read(), streams_sql.STREAM_REPORT_SERIES_SQL, data_dir)


def test_report_stream_uses_small_batches(spark, tmp_path, little_python_memory):
    count = 8 * spark.sparkContext.defaultParallelism
    reports = [report("2020-01-01,B,Idaho,100,2", " " * 400_000)] * count
    write_table(tmp_path / "trade_reports.parquet", "trade_reports", reports)
    write_table(
        tmp_path / "commodity_lookup.parquet",
        "commodity_lookup",
        [{"commodity": "B", "commodity_label": "b"}],
    )
    expected = (
        date(2020, 1, 1),
        "Idaho",
        "Bovine",
        "Export",
        "b",
        100 * count,
        2 * count,
        count,
        50.0,
    )
    assert_same_rows(streams.stream_report_series(spark, str(tmp_path)), [expected])


def test_report_stream_uses_small_batches_despite_large_arrow_batch_limit(
    spark, tmp_path, little_python_memory
):
    count = 8 * spark.sparkContext.defaultParallelism
    reports = [report("2020-01-01,B,Idaho,100,2", " " * 400_000)] * count
    write_table(tmp_path / "trade_reports.parquet", "trade_reports", reports)
    write_table(
        tmp_path / "commodity_lookup.parquet",
        "commodity_lookup",
        [{"commodity": "B", "commodity_label": "b"}],
    )
    expected = (
        date(2020, 1, 1),
        "Idaho",
        "Bovine",
        "Export",
        "b",
        100 * count,
        2 * count,
        count,
        50.0,
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {conf_key: "64m"}):
        assert_same_rows(streams.stream_report_series(spark, str(tmp_path)), [expected])
        assert spark.conf.get(conf_key) == "64m"
