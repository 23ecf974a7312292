"""Clustering of series by seasonal profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    lit,
    sqrt,
    transform,
    when,
)

from herdline.functions.arrays import squared_distance
from herdline.operators.clustering import weighted_kmeans
from herdline.operators.rows import total
from herdline.operators.trade.timeseries import aggregate_monthly
from herdline.settings import WINDOW, AnalysisWindow


def build_seasonal_profiles(
    trades: DataFrame, window: AnalysisWindow = WINDOW, min_months: int = 6
) -> DataFrame:
    """Return ``profile`` and ``peak_month`` for series with a positive quantity in at least ``min_months`` months.

    A profile holds each calendar month's share of the series' head count, from January to December.
    """
    head_counts = (
        total(when(col("month") == month, col("total_quantity")))
        for month in range(1, 13)
    )
    return (
        aggregate_monthly(trades.filter(col("quantity") > 0), window)
        .withColumn("month", F.month(window.month_start("month_no")))
        .groupBy("series_id")
        .agg(
            array(*head_counts).alias("head"),
            F.sum("total_quantity").alias("all"),
            F.count("*").alias("months"),
        )
        .filter(col("months") >= min_months)
        .select(
            "series_id",
            transform("head", lambda count: count / col("all")).alias("profile"),
            array_position("head", array_max("head")).cast("int").alias("peak_month"),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each series a k-means ``cluster`` and compute its profile's ``distance`` to the centroid."""
    distance = sqrt(squared_distance("profile", "centre")).alias("distance")
    clustered = weighted_kmeans(profiles, "profile", lit(1.0), num_clusters)
    return clustered.select("series_id", "peak_month", "cluster", distance)
