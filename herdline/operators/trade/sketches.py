"""Approximate aggregates using mergeable, bounded-size sketches, which avoid shuffling the raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from herdline.functions.dates import month_start
from herdline.functions.keys import series_id

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_price_quantiles(trades: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of price per head for each commodity label and flow.

    Each estimate is an observed price whose rank is off by at most ``rank_error`` times the group's row count.
    """
    unit_price = try_divide("value", "quantity")
    quantiles = percentile_approx(
        unit_price, list(PRICE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        trades.filter(col("quantity") > 0)
        .groupBy("commodity_label", "flow_type")
        .agg(
            count("*").alias("num_rows"),
            *(
                get(quantiles, index).alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def active_series(trades: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate distinct series and partner states per month, and distinct series over the trailing 12 months.

    Theta sketches of the default size have a standard error of about 0.8%, and the estimate is independent
    of row order. The trailing count is the union of twelve monthly sketches, so the input is scanned
    only once.
    """

    def build_sketch(column: Column | str) -> Column:
        # Hash first, because theta sketches ignore empty strings.
        return theta_sketch_agg(xxhash64(column), lg_nom_entries)

    monthly_count_cols = ("num_rows", "active_series", "active_states")
    return (
        trades.groupBy(month_start("period").alias("month"))
        .agg(
            count("*").alias("num_rows"),
            build_sketch(series_id()).alias("series"),
            theta_sketch_estimate(build_sketch("state")).alias("active_states"),
        )
        .withColumn("active_series", theta_sketch_estimate("series"))
        .withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", "age").alias("month"))
        .agg(
            *(
                F.max(when(col("age") == 0, col(name))).alias(name)
                for name in monthly_count_cols
            ),
            theta_sketch_estimate(theta_union_agg("series", lg_nom_entries)).alias(
                "active_series_12m"
            ),
        )
        .filter(isnotnull("num_rows"))
    )
