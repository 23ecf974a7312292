"""Aggregate raw trade records into monthly series, auditing every stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from herdline.jobs.reporting import log_schema, report, reported_failure, reporting
from herdline.operators.profiles import count_by, distinct_values
from herdline.operators.rows import sums
from herdline.operators.trade import cleaning, labels, series
from herdline.runtime.workspace import materialize_as_parquet
from herdline.settings import WINDOW, AnalysisWindow
from herdline.sources.sinks import write_parquet
from herdline.sources.trade_reports import read_report_folder

OUTPUT_PARTITION_COLUMNS = ("animal_type", "flow_type", "year")

_WARNING_AUDITS = ("unmapped_commodities",)


@reported_failure("trade series")
def run(
    spark: SparkSession,
    reports_dir: str,
    lookup: DataFrame,
    output_dir: str,
    window: AnalysisWindow = WINDOW,
) -> DataFrame:
    """Build the series table from a directory of trade reports, writing all audits to ``<output_dir>/audits``.

    One scan pre-aggregates the files into a table whose size scales with the number of series rather than input
    rows. The series and audit counts are derived from that table. A second scan exports the rows outside the window
    without a shuffle. Each audit is submitted as soon as its input is available.
    """
    labels.validate_unique_keys(lookup)
    trade = read_report_folder(spark, reports_dir)
    with reporting(f"{output_dir}/audits", warn_of=_WARNING_AUDITS) as submit_audits:
        submit_audits({"rows_outside_window": cleaning.outside_window(trade, window)})
        aggregated_df = materialize_as_parquet(
            labels.pre_aggregate(trade, lookup, window)
        )
        valid_df = labels.clean_and_label(aggregated_df, lookup, window)
        submit_audits(build_dropped_row_audits(aggregated_df, lookup, window))
        submit_audits(
            _build_row_audits(cleaning.clean(aggregated_df, window), valid_df, lookup)
        )
        series_df = series.build_series_table(valid_df)
        submit_audits(_build_series_audits(series_df, window))
    log_schema("the series table", series_df)
    return series_df


def build_series(
    trade: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    window: AnalysisWindow = WINDOW,
) -> DataFrame:
    """Build the series table in one scan of ``trade``, writing dropped-row audits to ``<output_dir>/audits``."""
    aggregated_df = materialize_as_parquet(labels.pre_aggregate(trade, lookup, window))
    report(
        build_dropped_row_audits(aggregated_df, lookup, window),
        f"{output_dir}/audits",
        warn_of=_WARNING_AUDITS,
    )
    return series.build_series_table(
        labels.clean_and_label(aggregated_df, lookup, window)
    )


def build_dropped_row_audits(
    trade: DataFrame, lookup: DataFrame, window: AnalysisWindow = WINDOW
) -> dict[str, DataFrame]:
    """Return audits that explain why rows are dropped, each computed at the corresponding pipeline stage."""
    cleaned_df = cleaning.clean(trade, window)
    return {
        "date_window": cleaning.audit_date_window(trade, window),
        "null_counts": cleaning.count_nulls(cleaning.filter_to_window(trade, window)),
        "unmapped_commodities": labels.unmapped_commodities(cleaned_df, lookup),
        "labelling": labels.audit_labelling(labels.with_labels(cleaned_df, lookup)),
    }


def publish_series(series_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the series to ``<output_dir>/series``, partitioned by animal, flow and year; return partition totals."""
    # Rebalancing produces a few evenly sized files per partition and splits skewed partitions across tasks.
    rebalanced_df = series_df.withColumn("year", year("period")).hint(
        "rebalance", *OUTPUT_PARTITION_COLUMNS
    )
    output_df = write_parquet(
        rebalanced_df, f"{output_dir}/series", partition_by=OUTPUT_PARTITION_COLUMNS
    )
    # Partition directory names cannot encode an empty string, so it is read back as null.
    return (
        output_df.fillna("")
        .groupBy(*OUTPUT_PARTITION_COLUMNS)
        .agg(
            count("*").alias("num_series_rows"),
            *sums("num_transactions", "total_value", "total_quantity"),
        )
    )


def _build_row_audits(
    cleaned_df: DataFrame, valid_df: DataFrame, lookup: DataFrame
) -> dict[str, DataFrame]:
    return {
        "rows_per_year": count_by(cleaning.with_calendar_columns(cleaned_df), "year"),
        "excluded_commodities": labels.excluded_commodities(cleaned_df, lookup),
        "rows_per_label": count_by(valid_df, "commodity_label"),
        "top_series": series.get_top_series_by_value(valid_df),
    }


def _build_series_audits(
    series_df: DataFrame, window: AnalysisWindow
) -> dict[str, DataFrame]:
    return {
        "series_count": series.compute_cardinality(series_df),
        "coverage": series.summarize_coverage(series_df, window),
        "labels_present": distinct_values(series_df, "commodity_label"),
    }
