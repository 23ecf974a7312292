"""Detect monthly volume and price anomalies.

A sparse series can halve by chance, so a disruption is often detectable only in the total of its *market*: all
series with the same animal type and flow. Markets are therefore scored as well, and when a market is anomalous,
a lower threshold applies to the series that deviate in the same direction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    ln,
    median,
    percentile,
    regr_intercept,
    regr_slope,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from herdline.functions.keys import SERIES_DIMENSIONS, series_id
from herdline.operators.rows import sums
from herdline.operators.trade.volume_model import estimate_baseline_volumes
from herdline.runtime.hints import materialize_for_join
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import WINDOW, AnalysisWindow

_MARKET_KEY = ["animal_type", "flow_type"]
_PRICE_POOL_KEY = ["commodity_label", "flow_type"]
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the standard deviation of log prices, however stable a series has been.
_PRICE_NOISE = 0.15
# Clip log prices to within this distance of their median so that data entry errors do not bias the trend fit.
_PRICE_CLAMP = 0.5
# With random lot arrivals, the standard deviation of sqrt(volume) is about this fraction of sqrt(lot size).
_LOT_NOISE = 0.6


def detect_anomalies(
    valid_trade: DataFrame,
    window: AnalysisWindow = WINDOW,
    threshold: float = 3.5,
    market_wide_threshold: float = 2.0,
    min_price_history_months: int = 12,
) -> DataFrame:
    """Return one row per anomalous month and ``measure`` (volume or price) of a ``scope`` (market or series).

    Expected volume comes from the trend and seasonality model, and expected price from a linear fit to the series'
    log prices. ``score`` is a robust z-score of ``observed`` against ``expected``, negative for a drop.
    ``market_wide`` indicates that the market deviated in the same direction. Every series is scored. Those with
    fewer than ``min_price_history_months`` active months are too sparse for a trend fit and are compared with
    the pooled prices of their label and flow.
    """
    panel = checkpoint_table(estimate_baseline_volumes(valid_trade, window))
    market_anomalies = _with_volume_score(
        panel.groupBy(*_MARKET_KEY, "month_no").agg(
            *sums("quantity", "expected", "num_rows")
        ),
        _MARKET_KEY,
    ).filter(F.abs("volume_score") >= threshold)
    priced = panel.withColumn("price", try_divide("value", "quantity"))
    priced = priced.join(
        materialize_for_join(_compute_pooled_price_stats(priced)),
        _PRICE_POOL_KEY,
        "left",
    )
    scored_series = _with_price_score(
        _with_volume_score(priced, SERIES_DIMENSIONS), min_price_history_months
    ).join(
        market_anomalies.select(
            *_MARKET_KEY, "month_no", signum("volume_score").alias("market_move")
        ),
        [*_MARKET_KEY, "month_no"],
        "left",
    )

    def explode_measures(
        df: DataFrame, scope: str, id_col: Column, *measures: Column
    ) -> DataFrame:
        month = window.month_start("month_no").alias("month")
        return df.select(
            lit(scope).alias("scope"),
            id_col.alias("series_id"),
            month,
            inline(array(*measures)),
        )

    def build_volume_struct(market_wide: Column) -> Column:
        return _anomaly_struct("volume", "quantity", "expected", market_wide)

    price_struct = _anomaly_struct("price", "price", "normal_price", lit(False))
    follows_market = signum("volume_score").eqNullSafe(col("market_move"))
    effective_threshold = when(col("market_wide"), market_wide_threshold).otherwise(
        threshold
    )
    return (
        explode_measures(
            scored_series,
            "series",
            series_id(),
            build_volume_struct(follows_market),
            price_struct,
        )
        .filter(F.abs("score") >= effective_threshold)
        .union(
            explode_measures(
                market_anomalies,
                "market",
                concat_ws("_", *_MARKET_KEY),
                build_volume_struct(lit(True)),
            )
        )
    )


def _with_volume_score(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``volume_score``, using a square-root transform to stabilize variance across high and low seasons."""
    series_window = Window.partitionBy(*keys)
    lot_size = F.sum("quantity").over(series_window) / F.sum("num_rows").over(
        series_window
    )
    residual = sqrt("quantity") - sqrt("expected")
    return panel.withColumn(
        "volume_score", _score(residual, series_window, sqrt(lot_size) * _LOT_NOISE)
    )


def _compute_pooled_price_stats(panel: DataFrame) -> DataFrame:
    """Compute the median and robust standard deviation of log prices for each label and flow.

    Log prices are rounded to keep the aggregation state of the exact quartiles small.
    """
    quartiles = percentile(F.round(ln("price"), 2), [0.25, 0.5, 0.75])
    sigma = greatest(
        (quartiles[2] - quartiles[0]) / 2 * _MAD_TO_SIGMA, lit(_PRICE_NOISE)
    )
    return panel.groupBy(*_PRICE_POOL_KEY).agg(
        quartiles[1].alias("pool_middle"), sigma.alias("pool_noise")
    )


def _with_price_score(panel: DataFrame, min_price_history_months: int) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_DIMENSIONS)
    log_price = ln("price")
    median_log_price = col("middle")
    clamped = least(
        greatest(log_price, median_log_price - _PRICE_CLAMP),
        median_log_price + _PRICE_CLAMP,
    )
    regr_args = when(isnotnull(log_price), clamped), col("month_no")
    trend = regr_intercept(*regr_args).over(series_window) + regr_slope(
        *regr_args
    ).over(series_window) * col("month_no")
    is_sparse = col("active_months") < min_price_history_months
    residual = log_price - ln("normal_price")
    score = when(is_sparse, residual / col("pool_noise")).otherwise(
        _score(residual, series_window, lit(_PRICE_NOISE))
    )
    return (
        panel.withColumn("middle", median(log_price).over(series_window))
        .withColumn(
            "normal_price", exp(when(is_sparse, col("pool_middle")).otherwise(trend))
        )
        .withColumn("price_score", score)
    )


def _score(residual: Column, series_window: WindowSpec, min_sigma: Column) -> Column:
    """Return a robust z-score, scaled by the median absolute residual so that anomalies do not inflate the scale."""
    return try_divide(
        residual,
        greatest(
            median(F.abs(residual)).over(series_window) * _MAD_TO_SIGMA, min_sigma
        ),
    )


def _anomaly_struct(
    measure: str, observed_col: str, expected_col: str, market_wide: Column
) -> Column:
    return struct(
        lit(measure).alias("measure"),
        col(observed_col).cast("double").alias("observed"),
        col(expected_col).alias("expected"),
        col(f"{measure}_score").alias("score"),
        market_wide.alias("market_wide"),
    )
