"""Monthly time series queries over the analysis window."""

from pyspark.sql import DataFrame, SparkSession

from herdline.operators.trade import features, timeseries
from herdline.plans import inputs


def series_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense panel for modelling, with one row per series and month."""
    return timeseries.build_dense_panel(inputs.load_labelled_trade(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' coverage gaps: runs of consecutive months without trade."""
    return timeseries.find_gaps(inputs.load_labelled_trade(spark, data_dir))


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' month-over-month and year-over-year value ratios and trailing 12-month total."""
    return timeseries.growth(inputs.load_labelled_trade(spark, data_dir))


def series_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend, seasonal index and seasonally adjusted head count of each active series."""
    return timeseries.decompose_seasonality(inputs.load_labelled_trade(spark, data_dir))


def series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each series' head count, using the alpha with the lowest squared forecast error."""
    return timeseries.fit_exponential_smoothing(
        inputs.load_labelled_trade(spark, data_dir)
    )


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' head counts to identify growing and declining trade."""
    return timeseries.fit_linear_trends(inputs.load_labelled_trade(spark, data_dir))


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest level shift in each active series' head count, to date structural breaks."""
    return timeseries.detect_level_shifts(inputs.load_labelled_trade(spark, data_dir))


def series_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time series features as of the start of each month, with its final head count as the target."""
    return features.build_training_table(inputs.load_labelled_trade(spark, data_dir))
