"""A baseline model of each series' monthly head count, for forecasting and anomaly detection.

Most series are too sparse to estimate their own seasonality or trend, so both are pooled across series:

    head count = level of the series * seasonality of its commodity label * trend of its partner state

Seasonality and trend estimates are shrunk towards no effect, more strongly for small samples. Months with
market-wide disruption are excluded from the fit, so that a border closure is not mistaken for seasonality.
"""

import statistics
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    get,
    greatest,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from herdline.functions.arrays import array_sum
from herdline.functions.keys import SERIES_DIMENSIONS, series_id
from herdline.operators.rows import total
from herdline.operators.trade.timeseries import by_month, month_numbers
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import WINDOW, AnalysisWindow

# Number of trade rows at which a seasonality or trend estimate gets a shrinkage weight of 0.5.
_SEASON_SHRINKAGE_ROWS = 100
_TREND_SHRINKAGE_ROWS = 200
# A month is disrupted if its total differs from that calendar month's median across years by more than this factor.
_DISRUPTION_THRESHOLD = 1.5


def forecast_volumes(
    trades: DataFrame, window: AnalysisWindow = WINDOW, horizon: int = 12
) -> DataFrame:
    """Forecast the window's last ``horizon`` months from the earlier months, for series seen in training.

    Returns ``forecast_quantity``, ``actual_quantity`` and ``naive_quantity`` (the same month a year earlier).
    To forecast the future, pass a window that ends ``horizon`` months after the data.
    """
    if not 0 < horizon < window.months:
        raise ValueError(
            f"cannot forecast {horizon} of the window's {window.months} months"
        )
    forecast_start = window.months - horizon

    def get_quantity(month_no: Column) -> Column:
        return coalesce(try_element_at("history", month_no).quantity, lit(0))

    return (
        _predict_volumes(
            _checkpoint_monthly_totals(trades, window), forecast_start, window.months
        )
        .filter(col("month_no") >= forecast_start)
        .select(
            series_id().alias("series_id"),
            window.month_start("month_no").alias("month"),
            get_quantity(col("month_no")).alias("actual_quantity"),
            get_quantity(col("month_no") - 12).alias("naive_quantity"),
            col("expected").alias("forecast_quantity"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the model and naive sums of squared errors, and the forecast and actual totals."""
    actual = col("actual_quantity")
    return forecasts.agg(
        F.sum(F.pow(col("forecast_quantity") - actual, 2)).alias("model_squared_error"),
        F.sum(F.pow(col("naive_quantity") - actual, 2)).alias("naive_squared_error"),
        F.sum("forecast_quantity").alias("forecast_total"),
        F.sum(actual).alias("actual_total"),
    )


def estimate_baseline_volumes(
    trades: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Estimate the ``expected`` head count for every series and month, fitting the model on the whole window.

    Also returns the month's ``quantity`` and ``num_rows``, the ``value`` of its rows with a positive quantity,
    and the series' number of ``active_months``.
    """
    return (
        _predict_volumes(
            _checkpoint_monthly_totals(trades, window), window.months, window.months
        )
        .withColumns(
            {
                "totals": try_element_at("history", "month_no"),
                "active_months": size("history"),
            }
        )
        .select(*SERIES_DIMENSIONS, "month_no", "expected", "totals.*", "active_months")
        .fillna(0, ["quantity", "num_rows"])
    )


def _checkpoint_monthly_totals(trades: DataFrame, window: AnalysisWindow) -> DataFrame:
    totals = trades.groupBy(
        *SERIES_DIMENSIONS, window.month_no("period").alias("month_no")
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(when(col("quantity") > 0, col("value"))).alias("value"),
        F.count("*").alias("num_rows"),
    )
    return checkpoint_table(totals)


def _predict_volumes(
    monthly: DataFrame, training_months: int, months: int
) -> DataFrame:
    """Predict the ``expected`` head count of each series seen in training, for every ``month_no`` below ``months``.

    ``history`` maps the series' months to their totals; only the training months influence the model.
    """
    normal_months = _find_undisrupted_months(monthly, training_months)
    mid_month = statistics.fmean(normal_months)
    is_normal = col("month_no").isin(normal_months)
    training = monthly.filter(is_normal)

    series = (
        monthly.groupBy(*SERIES_DIMENSIONS)
        .agg(
            F.min("month_no").alias("first_month"),
            total(when(is_normal, col("quantity"))).alias("volume"),
            total(when(is_normal, col("num_rows"))).alias("num_rows"),
            by_month(struct("quantity", "value", "num_rows")).alias("history"),
        )
        .filter(col("first_month") < training_months)
    )
    monthly_factors = transform(
        month_numbers(months),
        lambda month_no: coalesce(get("season", month_no % 12), lit(1.0))
        * exp(coalesce("growth", lit(0.0)) * (month_no - mid_month)),
    )
    exposure = array_sum(
        F.filter("shape", lambda _, month_no: month_no.isin(normal_months))
    )
    bias_correction = 1 - _selection_bias_rows(training) / greatest("num_rows", lit(1))
    return (
        series.join(_seasons(training, normal_months), "commodity_label", "left")
        .join(_estimate_growth_rates(training, normal_months), "state", "left")
        .withColumn("shape", monthly_factors)
        .withColumn("level", col("volume") * bias_correction / exposure)
        .select("*", posexplode_outer("shape").alias("month_no", "factor"))
        .select(
            *SERIES_DIMENSIONS,
            "history",
            "month_no",
            (col("level") * col("factor")).alias("expected"),
        )
    )


def _find_undisrupted_months(monthly: DataFrame, months: int) -> list[int]:
    """Return the month numbers below ``months`` that had no market-wide disruption."""
    quantity_by_month = dict(
        monthly.groupBy("month_no").agg(F.sum("quantity")).collect()
    )
    totals = [quantity_by_month.get(month_no, 0) for month_no in range(months)]
    medians = [
        statistics.median_high(totals[month_no % 12 :: 12])
        for month_no in range(months)
    ]
    return [
        month_no
        for month_no in range(months)
        if medians[month_no] / _DISRUPTION_THRESHOLD
        <= totals[month_no]
        <= medians[month_no] * _DISRUPTION_THRESHOLD
    ]


def _seasons(training: DataFrame, normal_months: Sequence[int]) -> DataFrame:
    """Estimate each label's ``season``: twelve positive seasonal factors around 1, indexed by ``month_no % 12``."""
    year_counts = [
        sum(month_no % 12 == index for month_no in normal_months) for index in range(12)
    ]
    seasonal_totals = training.groupBy(
        "commodity_label", (col("month_no") % 12).alias("month_no")
    ).agg(F.sum("quantity").alias("quantity"), F.sum("num_rows").alias("num_rows"))
    monthly_means = transform(
        lit(year_counts),
        lambda count, i: try_divide(coalesce(try_element_at("sums", i), lit(0)), count),
    )
    overall_mean = array_sum(array_compact("means")) / sum(
        count > 0 for count in year_counts
    )
    seasonal_factors = transform(
        "means", lambda mean: (try_divide(mean, "overall") - 1) * col("belief") + 1
    )
    return (
        seasonal_totals.groupBy("commodity_label")
        .agg(
            by_month("quantity").alias("sums"),
            _shrinkage_weight(_SEASON_SHRINKAGE_ROWS).alias("belief"),
        )
        .withColumn("means", monthly_means)
        .withColumn("overall", overall_mean)
        .select("commodity_label", seasonal_factors.alias("season"))
    )


def _estimate_growth_rates(
    training: DataFrame, normal_months: Sequence[int]
) -> DataFrame:
    """Estimate each partner state's monthly ``growth`` rate from how its volume is distributed across years.

    Time is centred within each calendar month, so that an autumn peak is not mistaken for a trend.
    """
    peer_months = {
        month: [other for other in normal_months if (other - month) % 12 == 0]
        for month in normal_months
    }
    time_offsets = [
        month - statistics.fmean(peers) for month, peers in peer_months.items()
    ]
    offset = element_at(
        map_from_arrays(lit(normal_months), lit(time_offsets)), col("month_no")
    )
    raw_growth = try_divide(
        F.sum(offset * col("quantity")), F.sum(F.pow(offset, 2) * col("quantity"))
    )
    return training.groupBy("state").agg(
        (raw_growth * _shrinkage_weight(_TREND_SHRINKAGE_ROWS)).alias("growth")
    )


def _selection_bias_rows(training: DataFrame) -> Column:
    """Estimate the discount, between 0 and 1, to subtract from each series' row count for selection bias.

    A series is observed only if it traded, so training data overstates how often rare series trade. This is the
    absolute discount of Ney, Essen and Kneser (1994), computed from the numbers of series with one and two rows.
    """
    num_singletons = count_if(col("num_rows") == 1)
    num_doubletons = count_if(col("num_rows") == 2)
    row_counts = training.groupBy(*SERIES_DIMENSIONS).agg(
        F.sum("num_rows").alias("num_rows")
    )
    return row_counts.agg(
        num_singletons / (num_singletons + num_doubletons * 2 + 1)
    ).scalar()


def _shrinkage_weight(prior_rows: int) -> Column:
    return F.sum("num_rows") / (F.sum("num_rows") + prior_rows)
