"""Point-in-time correct features for trade models, accounting for rows that arrive up to years late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from herdline.functions.keys import series_id
from herdline.operators.rows import sums, total
from herdline.runtime.hints import materialize_for_join, estimate_task_count
from herdline.runtime.workspace import materialize_as_parquet
from herdline.settings import WINDOW, AnalysisWindow

LAGS = (2, 3, 12)

_MARKET_KEY = ["animal_type", "flow_type", "commodity_label"]
_MONTHS_PER_YEAR = 12


def build_training_table(
    valid_trade: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Build features for each series as of the start of each month after the window's first year.

    A row is available once both its period and its ``received_at`` have passed, and a series is included from
    then on. The features are the head counts at each of ``LAGS``, the trailing 12-month head counts of the series
    and of its market, and the latest unit price. ``target_quantity`` is the month's final head count, regardless
    of when it was received.
    """
    series_key = ["series_id", *_MARKET_KEY]
    month_no = window.month_no("period")
    as_of_month = col("now")
    available_after = least(
        greatest(month_no, window.month_no("received_at")), lit(window.months)
    )
    arrivals = materialize_as_parquet(
        valid_trade.groupBy(
            series_id().alias("series_id"),
            *_MARKET_KEY,
            month_no.alias("month_no"),
            available_after.alias("known_after"),
        ).agg(*sums("value", "quantity"))
    )
    # Each arrival is exploded across all later months, so size the partitions by the exploded row count.
    (exploded_row_count,) = arrivals.agg(total(window.months - col("month_no"))).first()

    def sum_available(measure: str) -> Column:
        return F.sum(when(col("known_after") < as_of_month, col(measure))).alias(
            measure
        )

    age_months = as_of_month - col("month_no")
    quantity = col("quantity")
    series_features = materialize_as_parquet(
        # Each series now has at most one row per pair of months, and the steps below need no further shuffle.
        arrivals.repartition(
            estimate_task_count(valid_trade.sparkSession, exploded_row_count),
            "series_id",
        )
        .withColumn("now", explode(sequence("month_no", lit(window.months - 1))))
        .filter(as_of_month >= _MONTHS_PER_YEAR)
        .groupBy(*series_key, "now", "month_no")
        .agg(
            sum_available("value"),
            sum_available("quantity"),
            F.sum("quantity").alias("final"),
        )
        .groupBy(*series_key, "now")
        .agg(
            count("quantity").alias("known_months"),
            *(
                total(when(age_months == lag, quantity)).alias(f"quantity_lag{lag}")
                for lag in LAGS
            ),
            total(when(age_months <= _MONTHS_PER_YEAR, quantity)).alias("quantity_12m"),
            min_by(
                try_divide("value", "quantity"), when(quantity > 0, age_months)
            ).alias("last_unit_price"),
            total(when(age_months == 0, col("final"))).alias("target_quantity"),
        )
        .filter(col("known_months") > 0)
    )
    market_features = materialize_for_join(
        series_features.groupBy(*_MARKET_KEY, "now").agg(
            F.sum("quantity_12m").alias("market_quantity_12m")
        )
    )
    return series_features.join(market_features, [*_MARKET_KEY, "now"]).select(
        "series_id",
        window.month_start("now").alias("month"),
        *(f"quantity_lag{lag}" for lag in LAGS),
        "quantity_12m",
        "market_quantity_12m",
        "last_unit_price",
        "target_quantity",
    )
